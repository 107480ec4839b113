"""Which of several intervals is in force at a point in time."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through each key's days in order. Open intervals wait in a heap, the latest
    start on top; an ended one is dropped when it gets there."""
    key, heap = None, []
    for batch in batches:
        ids, found = [], []
        for own, day, is_point, id_, end in zip(*(c.to_pylist() for c in batch.columns)):
            if own != key:
                key, heap = own, []
            if not is_point:
                heappush(heap, (-day, -id_, end))
                continue
            while heap and heap[0][2] is not None and heap[0][2] <= day:
                heappop(heap)
            ids.append(id_)
            found.append(-heap[0][1] if heap else None)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.int64())], ["point", "interval"])


def in_force(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each point to the interval of its key that holds its day.

    ``points`` has key, day and id; ``intervals`` has key, day (its first), end (the day
    after its last, null while it is open) and id. Returns one row per point: point and
    interval, their ids. Of several intervals the one that starts last is taken, then the
    greatest id; without one, and for a point without a day or key, interval is null. One
    pass over the sorted rows finds all matches, so a key with many points and intervals
    costs no more than its rows."""
    day = lambda c: F.unix_date(c).cast("long")
    spans = intervals.where("key is not null and day is not null")
    rows = points.select("key", day("day").alias("day"), F.lit(True).alias("is_point"), F.col("id").cast("long"), F.lit(None).cast("long").alias("end"))
    rows = rows.unionByName(spans.select("key", day("day").alias("day"), F.lit(False).alias("is_point"), F.col("id").cast("long"), day("end").alias("end")))
    # Null days come first, when no interval is open yet.
    return rows.repartition("key").sortWithinPartitions("key", "day", "is_point").mapInArrow(_sweep, "point long, interval long")
