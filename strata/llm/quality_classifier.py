"""Score document quality by a small network over random-indexing word vectors.

Every token bucket has a fixed sparse random index vector. A bucket's word vector is
the sum of its neighbours' index vectors over the whole corpus, so words used alike get
like vectors. A document is described by the mean and spread of its words' vectors; a
two-layer network turns that into a probability, whose temperature is set on labelled
documents the network didn't learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.labels import labelled_sample
from strata.llm.shared import collect_vector, learns_from, text_or_empty
from strata.llm.text import WORDS_AND_SYMBOLS, slices, tokenise

BUCKETS, WIDTH, NONZERO, CHUNKS = 1 << 15, 32, 4, 16


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the non-zero entries of each bucket's index vector."""
    draw = np.random.default_rng(1)
    return draw.integers(0, WIDTH, (BUCKETS, NONZERO)), draw.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenise(texts, WORDS_AND_SYMBOLS)
    return (tokens.hashes % np.uint64(BUCKETS)).astype(np.int64), tokens.first


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One unit vector per bucket, from the neighbours on both sides of all its tokens."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, sign = index_vectors()
        sums = np.zeros(BUCKETS * WIDTH)
        for batch in batches:
            for part in slices(batch):
                at, first = _buckets(part["text"])
                near = np.ones(max(len(at) - 1, 0), bool)
                near[first[(first > 0) & (first < len(at))] - 1] = False
                left, right = at[:-1][near], at[1:][near]
                for word, other in ((left, right), (right, left)):
                    for k in range(NONZERO):
                        sums += np.bincount(word * WIDTH + place[other, k], sign[other, k], len(sums))
        values = [part.astype("<f4").tobytes() for part in np.split(sums, CHUNKS)]
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(CHUNKS), pa.int32()), "values": values})

    vectors = collect_vector(docs.select(text_or_empty().alias("text")).mapInArrow(add, "chunk int, values binary"), "<f4")
    vectors = vectors.reshape(-1, WIDTH) if len(vectors) else np.zeros((BUCKETS, WIDTH), np.float32)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return (vectors - vectors.mean(axis=0)).astype(np.float32)


def describe(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and mean square of each text's word vectors; zeros for a text without words."""
    at, first = _buckets(texts)
    counts = np.diff(first)
    out = np.zeros((len(counts), 2 * WIDTH), np.float32)
    filled = counts > 0
    if filled.any():
        found = vectors[at]
        out[filled, :WIDTH] = np.add.reduceat(found, first[:-1][filled])
        found *= found
        out[filled, WIDTH:] = np.add.reduceat(found, first[:-1][filled])
    return out / np.maximum(counts, 1)[:, None]


@dataclass
class Network:
    """Two layers on standardised features; ``temperature`` divides the log odds."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x) / self.temperature, -60, 60)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """Fit on four fifths of the rows and set the temperature on the rest. With one class
    or no rows, the score is the share of label 1 (0.5 without rows)."""
    draw = np.random.default_rng(2)
    width = x.shape[1]
    layers = [draw.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden), draw.normal(0, hidden**-0.5, hidden), np.zeros(())]
    if len(set(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        return Network(np.zeros(width), np.ones(width), [np.zeros((width, hidden)), np.zeros(hidden), np.zeros(hidden), np.log(share / (1 - share))])
    net = Network(x.mean(axis=0), x.std(axis=0) + 1e-6, layers)
    held = np.arange(len(y)) % 5 == 4
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    inputs, labels = ((x - net.mean) / net.scale)[~held], y[~held]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(labels), 512)
        a, b, c, d = net.layers
        z, want = inputs[rows], labels[rows]
        h = np.tanh(z @ a + b)
        error = (1 / (1 + np.exp(-np.clip(h @ c + d, -60, 60))) - want) / len(rows)
        back = np.outer(error, c) * (1 - h * h)
        for k, slope in enumerate([z.T @ back + decay * a, back.sum(axis=0), h.T @ error + decay * c, error.sum()]):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            net.layers[k] = net.layers[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        odds, sign = net.log_odds(x[held]), 2 * y[held] - 1
        tried = np.geomspace(0.25, 8, 41)
        net.temperature = float(tried[np.argmin([np.logaddexp(0, -sign * odds / t).mean() for t in tried])])
    return net


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` (1 from 0.5 on) to
    all rows of ``docs``, replacing columns of these names.

    Word vectors come from all of ``docs``. The network learns from at most
    ``most_labelled`` rows of ``labels`` (doc_id, quality 0 or 1). Only the text decides a
    score; null and empty texts share one. An empty table gives no rows."""
    vectors = word_vectors(docs)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values = [row.astype("<f4").tobytes() for row in describe(part["text"], vectors)]
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "quality": part["quality"], "x": values})

    sample = F.broadcast(labelled_sample(labels, most_labelled).select(F.col("doc_id").cast("long"), F.col("quality").cast("int")))
    known = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).join(sample, "doc_id")
    rows = sorted(tuple(r) for r in known.mapInArrow(features, "doc_id long, quality int, x binary").collect())
    x = np.array([np.frombuffer(r[2], "<f4") for r in rows], float).reshape(-1, 2 * WIDTH)
    net = fit(x, np.array([r[1] for r in rows], float))

    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                p = net.probability(describe(part["text"], vectors))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(p), pa.array((p >= 0.5).astype(np.int32))], [*part.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{schema}, score double, predicted int")


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of the ``documents`` table. The third of the ids whose CRC-32 leaves
    1 modulo 3 is held out: its labels are never learnt from."""
    labels = spark.read.parquet(f"{base}/labels.parquet").where(learns_from("doc_id", 3, 1))
    scored = score_quality(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), labels)
    return scored.select("doc_id", (~learns_from("doc_id", 3, 1)).alias("held_out"), "score", "predicted")
