"""Global orderings without single-partition windows.

``row_number()`` or ``rank()`` over a window with no ``partitionBy`` moves every
row into one task. The operators here reach the same numbers in parallel:

* :func:`dense_index` range-partitions the rows by the ordering, numbers rows
  inside each partition, and adds the row counts of all earlier partitions
  (a table with one row per partition, so always small enough to broadcast).
  The tagged rows are checkpointed once so both uses see the same split.
* :func:`prefix_sum` does the same for a weighted running total.
* :func:`rank_descending` counts rows per distinct score (map-side combined),
  turns the counts into "rows with a strictly higher score" with
  :func:`prefix_sum`, and joins that small table back on the score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.util import as_col

_PART = "_strata_part"
_POS = "_strata_pos"
_OFF = "_strata_offset"
_W = "_strata_weight"


def _num_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _partition_offsets(tagged: DataFrame, weight: Column) -> DataFrame:
    """Sum of ``weight`` over all partitions before each partition.

    The input has one row per partition id at most after the aggregate, so the
    window below runs over a table whose size is the partition count.
    """
    totals = tagged.groupBy(_PART).agg(F.sum(weight).alias(_W))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_PART, F.coalesce(F.sum(_W).over(before), F.lit(0)).cast("long").alias(_OFF))


def _ranged(df: DataFrame, cols: list[Column], partitions: int) -> DataFrame:
    """Range-partition and sort by ``cols``, tag each row with its partition and
    position in it, and checkpoint the result.

    The range partitioner samples its bounds per plan (the sample is seeded by
    the RDD id), so two plans over the same input can split it differently.
    Materialising the tagged rows once, in the session's checkpoint folder,
    guarantees that partition sizes and row positions come from the same split,
    and survives the loss of an executor.
    """
    ranged = df.repartitionByRange(partitions, *cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumn("_strata_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright("_strata_mid", 33).alias(_PART),
        F.col("_strata_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias(_POS),
    ).drop("_strata_mid")
    return tagged.checkpoint(eager=True)


def dense_index(
    df: DataFrame, order: Sequence[str | Column], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... following ``order``.

    ``order`` should identify rows uniquely; rows that tie get distinct but
    arbitrary numbers. Runs as one range shuffle, one checkpoint, and a
    broadcast of one row per partition.
    """
    cols = [as_col(c) for c in order]
    tagged = _ranged(df, cols, _num_partitions(df, partitions))
    offsets = _partition_offsets(tagged, F.lit(1))
    out = tagged.join(F.broadcast(offsets), _PART, "left")
    return out.withColumn(name, (F.coalesce(F.col(_OFF), F.lit(0)) + F.col(_POS) + 1).cast("long")).drop(
        _PART, _POS, _OFF
    )


def prefix_sum(
    df: DataFrame,
    order: Sequence[str | Column],
    weight: str | Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = total ``weight`` of all rows strictly before each row in ``order``.

    ``order`` must identify rows uniquely (use it on a pre-aggregated table).
    """
    cols = [as_col(c) for c in order]
    w = as_col(weight)
    tagged = _ranged(df, cols, _num_partitions(df, partitions))
    offsets = _partition_offsets(tagged, w)
    within = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_strata_local", F.coalesce(F.sum(w).over(within), F.lit(0)))
    out = local.join(F.broadcast(offsets), _PART, "left")
    return out.withColumn(name, (F.coalesce(F.col(_OFF), F.lit(0)) + F.col("_strata_local")).cast("long")).drop(
        _PART, _POS, _OFF, "_strata_local"
    )


def rank_descending(df: DataFrame, score: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly larger ``score``.

    Ties share a rank and leave gaps (1, 1, 3), like SQL ``rank()`` ordered by
    the score descending. Rows with a null score get a null rank.
    """
    counts = df.filter(F.col(score).isNotNull()).groupBy(score).agg(F.count(F.lit(1)).alias("_strata_n"))
    ranked = prefix_sum(counts, [F.col(score).desc()], "_strata_n", "_strata_before", partitions)
    ranks = ranked.select(score, (F.col("_strata_before") + 1).cast("long").alias(name))
    return df.join(ranks, score, "left")


def number_by(df: DataFrame, order: Sequence[str | Column], name: str, partitions: int | None = None) -> DataFrame:
    """Position 1, 2, ... in ``order`` (a unique ordering); alias of :func:`dense_index`."""
    return dense_index(df, order, name, partitions)


def number_runs(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Number each key's runs of neighbouring rows with equal ``values``: 1, 2, ...

    Neighbours follow ``order``, which identifies a key's rows; two nulls are equal, and
    values that come back later are a new run. The rows are range-partitioned, so a key with
    very many of them is shared out. Each partition compares its first row with the last one
    of the partition before, and run numbers go on from those of the key's earlier partitions.
    """
    cols = [F.col(key), *(F.col(c) for c in order)]
    row = F.struct(key, *values)
    tagged = _ranged(df, cols, _num_partitions(df, partitions)).withColumn("_strata_row", row)
    last = tagged.groupBy(_PART).agg(F.max_by("_strata_row", _POS).alias("_strata_last"))
    # One row per partition, so these two windows hold small tables only.
    last = last.select(_PART, F.lag("_strata_last").over(Window.orderBy(_PART)).alias("_strata_border"))
    previous = F.coalesce(F.lag("_strata_row").over(Window.partitionBy(_PART).orderBy(_POS)), F.when(F.col(_POS) == 0, F.col("_strata_border")))
    marked = tagged.join(F.broadcast(last), _PART).withColumn("_strata_new", (~F.col("_strata_row").eqNullSafe(previous)).cast("int"))
    runs = marked.groupBy(_PART, key).agg(F.sum("_strata_new").alias(_W))
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(_PART, key, F.coalesce(F.sum(_W).over(earlier), F.lit(0)).alias(_OFF))
    within = Window.partitionBy(_PART, key).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn(name, F.sum("_strata_new").over(within)).join(runs, [_PART, key])
    return numbered.withColumn(name, F.col(name) + F.col(_OFF)).select(*df.columns, name)
