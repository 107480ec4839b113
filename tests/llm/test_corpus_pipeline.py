"""Each stage of the corpus pipeline on small tables of its own."""

import pytest
from pyspark.sql import functions as F

pipeline = pytest.importorskip("corpus_pipeline")


def prose(seed, n):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 997}" for i in range(n))


@pytest.fixture()
def docs(spark):
    """Documents whose further columns are named like those that operators add."""
    rows = [(i, prose(i, 60), f"s{i % 5 // 4}") for i in range(60)]
    rows += [(100, prose(3, 60).upper(), "s0"), (101, prose(4, 60) + " end", "s1"), (102, None, None), (103, "", "s0")]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return made.withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in ("size", "taken", "score", "copies", "_id")})


def whole(rows):
    return all(r[c] == f"{c}{r.doc_id}" for r in rows for c in ("size", "taken", "score", "copies", "_id"))


def test_classifier_keeps_columns(spark, docs, tmp_path):
    docs.select("doc_id", F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = pipeline.drop_poor(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert len(rows) == 64 and whole(rows)


def test_copies_go(spark, docs):
    rows = pipeline.drop_copies(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {*range(60), 101, 102} and whole(rows)


def test_near_copies_go(spark, docs):
    rows = pipeline.drop_near_copies(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {*range(60), 102, 103} and whole(rows)


def test_mix_repeats_small_sources_only(spark, docs):
    mixed = pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    taken = {i: sum(r.doc_id == i for r in rows) for i in range(60)}
    assert whole(rows) and min(taken.values()) == 1 and max(taken.values()) <= 3
    assert sum(taken[i] for i in range(60) if i % 5 == 4) > 12
