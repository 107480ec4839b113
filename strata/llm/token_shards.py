"""Write token ids to binary shards in training order.

Documents are tokenised and cut into sequences of one length. A keyed Feistel
permutation, walked until it falls inside the range, gives each sequence its slot in
the training order without any global shuffle list. Each task then writes the shards
of its range of slots. All records have the same size, so a reader finds any slot by
arithmetic, reads on sequentially and resumes where it stopped.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import map_shared, scratch_folder, stored, text_or_empty, write_shared
from strata.llm.text import mix, slices
from strata.llm.vocabulary import load

_CUT = "part int, number long, ids binary, doc_ids array<long>"
_WRITTEN = "slot long, shard int, position long, ids_crc32 long, doc_ids array<long>"


def permute(index: np.ndarray, size: int, key: int, rounds: int = 6) -> np.ndarray:
    """A keyed one-to-one map of 0 .. size - 1 onto itself."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + mix(np.array([key], np.uint64)))
    out, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[walking] = left << half | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def _cut(tokenizer: str, end_id: int, length: int, dtype: str):
    """Join the documents of a task and cut them; the last sequence is filled with end ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pack, part = load(tokenizer), zstandard.ZstdCompressor(level=3), TaskContext.get().partitionId()
        held, owners, number = np.empty(0, dtype), [], 0

        def emit(ids: np.ndarray, owners: list[tuple[int, int]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            first = 0
            for start in range(0, len(ids), length):
                while owners[first][1] <= start:
                    first += 1
                last = first
                while last < len(owners) - 1 and owners[last][1] < start + length:
                    last += 1
                rows.append((part, number, pack.compress(ids[start : start + length].tobytes()), [o for o, _ in owners[first : last + 1]]))
                number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64())))], ["part", "number", "ids", "doc_ids"])

        for batch in batches:
            for rows in slices(batch):
                found = [np.frombuffer(i, "<u4") for i in words.encode(rows["text"].to_pylist())]
                pieces = [held]
                end = len(held)
                for doc_id, ids in zip(rows["doc_id"].to_pylist(), found):
                    pieces += [ids.astype(dtype), np.array([end_id], dtype)]
                    end += len(ids) + 1
                    owners.append((doc_id, end))  # a document and where it ends
                held = np.concatenate(pieces)
                whole = len(held) // length * length
                if whole:
                    yield emit(held[:whole], owners)
                    held, owners = held[whole:], [(o, e - whole) for o, e in owners if e > whole]
        if len(held):
            yield emit(np.concatenate([held, np.full(length - len(held), end_id, dtype)]), owners)

    return cut


def _write(folder: str, stride: int, per_shard: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            shard, written = row["shard"], []

            def records() -> Iterator[bytes]:
                nonlocal row
                while row is not None and row["shard"] == shard:
                    ids = unpack.decompress(row["ids"])
                    written.append((row["slot"], shard, row["slot"] % per_shard * stride, zlib.crc32(ids), row["doc_ids"]))
                    yield ids
                    row = next(rows, None)

            write_shared(shard_file(folder, shard), records())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*written), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())))], ["slot", "shard", "position", "ids_crc32", "doc_ids"])

    return write


def shard_file(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:07d}.bin"


def write_training_order(docs: DataFrame, folder: str, tokenizer: str, *, key: int = 0, end_id: int = 2, length: int = 2048, per_shard: int = 8192) -> DataFrame:
    """Write the tokens of ``docs`` (doc_id, text; null: empty) below ``folder``, a new
    folder that executors share, and describe them in ``order.json``.

    Returns one row per sequence: slot (its place in the training order), shard, position
    (its first byte there), ids_crc32 (of its bytes) and doc_ids (whose tokens it has, in
    order). Each document is followed by ``end_id``. Ids take two bytes where the
    vocabulary allows, else four, little-endian. Repeated rows are written as often as they
    occur. An empty table gives no rows and no shards."""
    dtype = "<u2" if load(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    cut = stored(texts.mapInArrow(_cut(tokenizer, end_id, length, dtype), _CUT))
    # One row per task that cut documents.
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = cut.groupBy("part").count().select("part", before.alias("before"), "count")
    total = parts.agg(F.sum("count")).first()[0] or 0
    shards = max(1, -(-total // per_shard))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    placed = cut.join(F.broadcast(parts), "part").select(slot(F.col("before") + F.col("number")).alias("slot"), "ids", "doc_ids")
    placed = placed.withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    ranges = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("slot")
    written = stored(ranges.mapInArrow(_write(folder, length * np.dtype(dtype).itemsize, per_shard), _WRITTEN))
    write_shared(f"{folder}/order.json", iter([json.dumps({"sequences": total, "length": length, "dtype": dtype, "per_shard": per_shard}).encode()]))
    return written


def read_from(folder: str, slot: int = 0) -> Iterator[np.ndarray]:
    """The sequences of a training order from ``slot`` on, one after the other."""
    order = json.loads(bytes(map_shared(f"{folder}/order.json", "u1")))
    while slot < order["sequences"]:
        shard, first = divmod(slot, order["per_shard"])
        records = map_shared(shard_file(folder, shard), order["dtype"]).reshape(-1, order["length"])[first:]
        yield from records
        slot += len(records)


def write_document_order(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table as token shards in a new folder below the checkpoint folder.
    ``tokenizers`` is the folder of tokenizer files, by default that of TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return write_training_order(spark.read.parquet(f"{base}/documents.parquet"), scratch_folder(spark), tokenizer)
