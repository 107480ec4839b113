"""Exact duplicates by sorting the texts.

The normalised texts are range-partitioned by sampled splitters and sorted within
each partition, so equal texts become neighbours, which are compared in full. The
range key ends with the document's id: a text with very many copies spreads over
several partitions, and the runs that touch a partition's border are joined up
afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import stored, text_or_empty

_RUNS = "doc_id long, keep_id long, group_size long, text_sha256 string, leads boolean, at_border boolean, part int"


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.ascii_lower(batch["text"]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], text], ["doc_id", "text"])


def _rows(ids: pa.Array, texts: list[bytes], starts: np.ndarray, border: bool, part: int) -> pa.RecordBatch:
    """One row per document of whole runs; ``starts`` has each run's first row."""
    sizes = np.diff([*starts, len(ids)])
    run = np.repeat(np.arange(len(starts)), sizes)
    leads = np.zeros(len(ids), bool)
    leads[starts] = True
    digests = pa.array([hashlib.sha256(t).hexdigest() for t in texts])
    columns = [ids, ids.take(pa.array(starts[run])), pa.array(sizes[run]), digests.take(pa.array(run)), pa.array(leads), pa.array(np.full(len(ids), border)), pa.array(np.full(len(ids), part, np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "keep_id", "group_size", "text_sha256", "leads", "at_border", "part"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare neighbours. The last run stays open until its end is seen; only its
    ids and one text are held. A partition's first and last runs are at its border."""
    part = TaskContext.get().partitionId()
    open_ids: list[pa.Array] = []
    open_text: bytes | None = None
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch["doc_id"], batch["text"]
        new = np.ones(len(ids), bool)
        new[0] = open_text is None or texts[0].as_py() != open_text
        if len(ids) > 1:
            new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        if not len(starts):
            open_ids.append(ids)
            continue
        if open_text is not None:
            yield _rows(pa.concat_arrays([*open_ids, ids[: starts[0]]]), [open_text], np.array([0]), first, part)
            first = False
        if len(starts) > 1:
            if first:
                yield _rows(ids[starts[0] : starts[1]], [texts[int(starts[0])].as_py()], np.array([0]), True, part)
                first, starts = False, starts[1:]
            if len(starts) > 1:
                whole = [texts[int(s)].as_py() for s in starts[:-1]]
                yield _rows(ids[starts[0] : starts[-1]], whole, starts[:-1] - starts[0], False, part)
        open_ids, open_text = [ids[starts[-1] :]], texts[int(starts[-1])].as_py()
    if open_text is not None:
        yield _rows(pa.concat_arrays(open_ids), [open_text], np.array([0]), True, part)


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: doc_id, keep_id (the ``smallest`` or ``largest`` id of its group),
    group_size, kept and text_sha256 (of the normalised text). A null text equals an
    empty one; a null id is kept only if its group has no other; of repeated rows one
    is kept. An empty table gives no rows."""
    smallest = keep == "smallest"
    order = F.col("doc_id").asc_nulls_last() if smallest else F.col("doc_id").desc_nulls_last()
    lowered = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(_lower, "doc_id long, text binary")
    # Columns, as a sort computes its expressions again for every comparison.
    keyed = lowered.select("doc_id", "text", F.substring("text", 1, 32).alias("start"), F.xxhash64("text").alias("hash"))
    sorted_texts = keyed.repartitionByRange("start", "hash", order).sortWithinPartitions("start", "hash", "text", order)
    runs = stored(sorted_texts.select("doc_id", "text").mapInArrow(_runs, _RUNS))
    # At most two runs of each partition.
    joined = runs.where("at_border and leads").groupBy("text_sha256").agg((F.min if smallest else F.max)("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size"), F.min("part").alias("first_part"))
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("leads") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates of the ``documents`` table, the newest (largest) id staying."""
    return exact_duplicates(spark.read.parquet(f"{base}/documents.parquet"), keep="largest")
