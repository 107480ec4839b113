"""The trie of conversations that begin alike.

A node is a sequence of turns that some conversation begins with, known by a digest of
all of them. A count-min sketch of the digests tells where conversations are surely on
their own: where it counts one, the rest of the conversation is a chain of nodes that can
be written down at once. Only prefixes that may be shared are shuffled and grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.shared import stored, text_or_empty

_STEPS = "conv_id long, depth long, parent binary, node binary, next binary, chars long"
_ROOT = bytes(16)
#: Counters of one part of the sketch.
_CHUNK = 1 << 20


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation and depth, from turns in order. A row without a turn only
    names a conversation. Each row waits for the next one, whose digest it carries."""
    held: tuple | None = None
    rows: list[tuple] = []
    for batch in batches:
        for conv, real, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if held is None or conv != held[0]:
                if held:
                    rows.append((*held[:4], None, held[4]))
                held = (conv, 0, None, _ROOT, 0)
            if real:
                role_bytes = role.encode()
                node = hashlib.blake2b(b"%b%d:%b%b" % (held[3], len(role_bytes), role_bytes, text.encode()), digest_size=16).digest()
                rows.append((*held[:4], node, held[4]))
                held = (conv, held[1] + 1, held[3], node, len(text))
        yield _steps(rows)
        rows = []
    if held:
        yield _steps([(*held[:4], None, held[4])])


def _steps(rows: list[tuple]) -> pa.RecordBatch:
    fields = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent", pa.binary()), ("node", pa.binary()), ("next", pa.binary()), ("chars", pa.int64())]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


def _counters(nodes: pa.Array, width: int) -> np.ndarray:
    """Where each digest is counted: one counter in each of the sketch's two rows."""
    words = np.frombuffer(b"".join(nodes.to_pylist()), "<u8").reshape(-1, 2)
    return (words % np.uint64(width)).astype(np.int64) + [0, width]


def _sketch(steps: DataFrame, width: int) -> np.ndarray:
    """Count-min sketch of all nodes below the root. Counters stop at two, as only
    "one" or "more" matters. Tasks' counters are added up in two levels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 * width, np.uint8)
        for batch in batches:
            for counter in _counters(batch["node"], width).T:
                found, times = np.unique(counter, return_counts=True)
                sums[found] = np.minimum(sums[found] + times, 2)
        lane = TaskContext.get().partitionId() % 64
        for chunk in range(0, 2 * width, _CHUNK):
            part = sums[chunk : chunk + _CHUNK]
            if part.any():
                yield row(chunk, lane, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for chunk, lane, part in zip(*(c.to_pylist() for c in batch.columns)):
                part = np.frombuffer(part, np.uint8)
                sums[chunk, lane] = np.minimum(sums.get((chunk, lane), 0) + part, 2)
        for (chunk, lane), part in sums.items():
            yield row(chunk, lane, part)

    def row(chunk: int, lane: int, part: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([lane]), pa.array([part.tobytes()])], ["chunk", "lane", "part"])

    kind = "chunk long, lane long, part binary"
    lanes = steps.where("depth > 0").select("node").mapInArrow(count, kind).repartition("chunk", "lane").mapInArrow(add, kind)
    total = np.zeros(2 * width, np.uint8)
    for r in lanes.withColumn("lane", F.lit(0)).repartition("chunk").mapInArrow(add, kind).collect():
        total[r.chunk : r.chunk + _CHUNK] = np.frombuffer(r.part, np.uint8)
    return total


def _screened(steps: DataFrame, most_counters: int) -> DataFrame:
    """``steps`` with two flags: ``alone`` where the sketch proves that no other
    conversation reaches the node, ``tail`` where it does so for the next one."""
    width = 1 << min(max(10, (4 * steps.count()).bit_length()), most_counters.bit_length() - 2)
    sketch = steps.sparkSession.sparkContext.broadcast(_sketch(steps, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = []
            for column in ("node", "next"):
                nodes = batch[column]
                alone = sketch.value[_counters(nodes.fill_null(_ROOT), width)].min(1) == 1
                flags.append(pa.array(alone & nodes.is_valid().to_numpy(zero_copy_only=False)))
            flags[0] = pa.array(flags[0].to_numpy(zero_copy_only=False) & (batch["depth"].to_numpy() > 0))
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], [*batch.schema.names, "alone", "tail"])

    return steps.mapInArrow(screen, f"{_STEPS}, alone boolean, tail boolean")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending.

    A node where very many end is shared out: tasks write runs of its ids as text, and
    only these texts pass through the one task that has to hash them in order."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            starts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()), pa.array(texts, pa.string())], ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if own == node:
                    running.update(b"," + ids.encode())
                else:
                    if running:
                        done.append((node, running.hexdigest()))
                    node, running = own, hashlib.sha256(ids.encode())
            yield result(done)
        if running:
            yield result([(node, running.hexdigest())])

    def result(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        nodes, digests = zip(*done) if done else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])

    order = ["node", "conv_id"]
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, others: DataFrame | None = None, most_counters: int = 1 << 26) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns go by ``turn``, null first, then role and text; a null role or text is empty.
    ``others`` (conv_id) may name conversations without turns. Rows without a conv_id are
    left out. Returns one row per node: conv_id (the smallest conversation that begins so),
    depth, parent_conv_id (its parent's conv_id; null at the root), n_convs, n_children,
    n_leaves (nodes without children in its subtree, itself included), saved_tokens (over
    its subtree, the characters of each node's last text times the conversations but one
    that share it) and ends_sha256 (of the ids of the conversations that end here, ascending
    and joined by commas). Without conversations there are no rows.

    The sketch has at most ``most_counters`` counters of a byte, which are broadcast. With
    many more prefixes than counters fewer are proved to be alone, and more are shuffled."""
    rows = turns.select(F.col("conv_id").cast("long"), F.lit(True).alias("real"), "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    if others is not None:
        rows = rows.unionByName(others.select(F.col("conv_id").cast("long"), F.lit(False).alias("real"), *(F.lit(None).cast(t).alias(c) for c, t in rows.dtypes[2:])))
    order = ["conv_id", "real", F.asc_nulls_first("turn"), "role", "text"]
    in_order = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions(*order)
    steps = stored(in_order.select("conv_id", "real", "role", "text").mapInArrow(_digests, _STEPS))
    steps = stored(_screened(steps, most_counters))

    # Past the first proof, a conversation's own nodes may still look shared: the sketch errs that way.
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("depth")) - 1
    maybe = stored(steps.where("not alone").withColumn("astray", F.col("depth") != place))
    alone = steps.where("alone").unionByName(maybe.where("astray").drop("astray"))
    shared = maybe.where("not astray")

    same = [F.first(c).alias(c) for c in ("depth", "parent", "chars")]
    nodes = stored(shared.groupBy("node").agg(F.min("conv_id").alias("conv_id"), *same, F.count("*").alias("n_convs"), F.count_if("tail").alias("tails")))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    nodes = stored(nodes.join(children, "node", "left").withColumn("n_children", F.col("tails") + F.coalesce("children", F.lit(0))))

    # A node's worth is put down once, at its smallest conversation. Summed up from a conversation's
    # end, and then over the conversations of a node, that gives the sums over its subtree.
    worth = nodes.select("node", "conv_id", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(below)
    sums = shared.join(worth, ["node", "conv_id"], "left").select("node", total(F.coalesce("saved", F.lit(0))).alias("saved"), total(F.coalesce("leaf", F.lit(0)) + F.col("tail").cast("long")).alias("leaves"))
    sums = sums.groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    heads = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.sha2(F.lit(""), 256)
    grouped = nodes.join(sums, "node").join(_end_digests(shared.where("next is null")), "node", "left").join(heads, "parent", "left")
    single = alone.join(heads, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    one = lambda c: F.lit(c).cast("long")
    single = single.select(
        "conv_id", "depth", "parent_conv_id", one(1).alias("n_convs"), F.col("next").isNotNull().cast("long").alias("n_children"), one(1).alias("n_leaves"),
        one(0).alias("saved_tokens"), F.when(F.col("next").isNull(), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    return grouped.select(*single.columns[:-1], F.coalesce("ends_sha256", nothing).alias("ends_sha256")).unionByName(single)
