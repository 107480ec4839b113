import os

import pytest


@pytest.fixture(scope="session")
def word_tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR isn't set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture()
def documents(spark):
    """Documents from (doc_id, text) pairs, with a source and a column that no operator asks for."""

    def make(rows):
        rows = [(i, t, None if i is None or i % 3 == 0 else f"s{i % 3}", "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")

    return make
