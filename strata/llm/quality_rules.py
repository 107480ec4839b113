"""Quality rules: text statistics with fixed limits, and a log-likelihood ratio.

Each text's tokens and token pairs are hashed into buckets. Two multinomials over the
buckets, one of trusted documents and one of the whole raw corpus, give each bucket a
log-likelihood ratio. A document's mean ratio says whether it reads more like the
trusted texts; documents below a fixed threshold go, always the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import among, collect_vector, sorted_ids, text_or_empty
from strata.llm.text import AS_IS, WORDS, WORDS_AND_SYMBOLS, Tokens, mix, ngrams, slices, tokenise

LINES = np.ones(256, np.uint8)
LINES[10] = 0
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return np.diff(sums[offsets])


def _keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts."""
    return mix(hashes + np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)) * np.uint64(0x9E3779B97F4A7C15))


def text_statistics(texts: pa.Array, window: int = 8) -> dict[str, np.ndarray]:
    """Per text: n_words; word_chars, the characters in words; n_symbols, markup and
    currency signs; n_dup_lines, lines with a word that repeat an earlier line; and
    n_repeat_words, words inside a run of ``window`` words that the text has twice."""
    words = tokenise(texts, WORDS, AS_IS)
    in_word = WORDS[words.data] == 1
    out = {"n_words": np.diff(words.first)}
    out["word_chars"] = _per_text(in_word & ((words.data & 0xC0) != 0x80), words.offsets)
    out["n_symbols"] = _per_text(SYMBOLS[words.data], words.offsets)

    lines = tokenise(texts, LINES, AS_IS)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    filled = filled[lines.ends] > filled[lines.starts]
    _, earliest = np.unique(_keys(lines.hashes, lines.first), return_index=True)
    repeats = filled.copy()
    repeats[earliest] = False
    out["n_dup_lines"] = _per_text(repeats, lines.first)

    runs, first = ngrams(words, window)
    _, inverse, counts = np.unique(_keys(runs, first), return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[inverse] > 1)
    # The run's first word: texts with fewer words than a run have one run and no repeat.
    start = repeated + (words.first[:-1] - first[:-1])[np.searchsorted(first, repeated, "right") - 1]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(cover, start, 1)
    np.add.at(cover, start + window, -1)
    out["n_repeat_words"] = _per_text(np.cumsum(cover)[:-1] > 0, words.first)
    return out


def _buckets(tokens: Tokens, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all tokens and token pairs, and the text each belongs to."""
    pairs, first = ngrams(tokens, 2)
    rows = np.concatenate([tokens.rows(), np.repeat(np.arange(len(first) - 1), np.diff(first))])
    return (np.concatenate([tokens.hashes, pairs]) % np.uint64(buckets)).astype(np.int64), rows


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int) -> np.ndarray:
    """Each bucket's log-likelihood ratio between trusted documents and all documents.

    Both are counted in one reading of the texts, which stay where they are: only the
    trusted ids are sorted and shared."""
    ranges = sorted_ids(trusted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, files = np.zeros((2, buckets)), {}
        for batch in batches:
            for part in slices(batch):
                at, rows = _buckets(tokenise(part["text"], WORDS_AND_SYMBOLS), buckets)
                sums[0] += np.bincount(at, minlength=buckets)
                sums[1] += np.bincount(at[among(part["doc_id"], ranges, files)[rows]], minlength=buckets)
        chunks = np.array_split(sums.ravel(), 32)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(32), pa.int32()), "values": [c.tobytes() for c in chunks]})

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    raw, target = np.split(collect_vector(texts.mapInArrow(count, "chunk int, values binary")), 2)
    if not len(raw) or not target.sum():
        return np.zeros(buckets)
    # The corpus is the prior of the trusted texts: few of them give ratios near 0.
    corpus = (raw + 1) / (raw.sum() + buckets)
    return np.log((target + buckets * corpus) / (target.sum() + buckets)) - np.log(corpus)


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, *, threshold: float = -0.15, buckets: int = 1 << 16) -> DataFrame:
    """Measure every text and decide whether it stays.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``trusted`` has the
    doc_id of all documents known to be good, however many. Returns per row: doc_id, the statistics of ``text_statistics``, base_failed (under 20 words,
    or over 30 % of the words repeated), log_ratio (mean per token and token pair) and
    kept (not base_failed, and log_ratio at least ``threshold``). A null text has no words
    and fails. Without trusted documents every ratio is 0."""
    ratios = log_ratios(docs, trusted, buckets)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = text_statistics(part["text"])
                failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
                at, rows = _buckets(tokenise(part["text"], WORDS_AND_SYMBOLS), buckets)
                ratio = np.bincount(rows, ratios[at], part.num_rows) / np.maximum(np.bincount(rows, minlength=part.num_rows), 1)
                columns = [part["doc_id"], *(pa.array(found[c], pa.int64()) for c in _STATISTICS), pa.array(failed), pa.array(ratio), pa.array(~failed & (ratio >= threshold))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *_STATISTICS, "base_failed", "log_ratio", "kept"])

    schema = f"doc_id long, {', '.join(f'{c} long' for c in _STATISTICS)}, base_failed boolean, log_ratio double, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(measure, schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality rules over the ``documents`` table; the trusted documents are all those
    that ``labels`` marks as good."""
    trusted = spark.read.parquet(f"{base}/labels.parquet").where("quality = 1")
    return apply_quality_rules(spark.read.parquet(f"{base}/documents.parquet"), trusted)
