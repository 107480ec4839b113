"""Repeatable oversampling of a stratum."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import dense_index


def oversample(df: DataFrame, predicate: Column, fraction: float, seed: int = 42) -> DataFrame:
    """Every row once, plus ``round(fraction * n)`` (halves up) distinct rows
    drawn without replacement from the ``n`` rows matching ``predicate``.

    The draw orders the matching rows by a seeded hash of their content and
    keeps the first k, so the same input always gives the same output, on any
    partitioning. Identical rows are separate rows: they sit next to each other
    in that order and each can be drawn once.

    The hashes are counted in 4,096 ranges. All rows of the ranges before the
    k-th row are drawn and all after it are not, so only the range that holds the
    k-th row is sorted.
    """
    cols = [F.col(c) for c in df.columns]
    keyed = df.where(predicate).withColumn("_strata_h", F.xxhash64(F.lit(seed), *cols))
    keyed = keyed.withColumn("_strata_range", F.shiftright("_strata_h", 52))
    ranges = keyed.groupBy("_strata_range").agg(F.count(F.lit(1)).alias("_strata_n"))
    # These windows hold one row per range.
    every = Window.partitionBy()
    before = Window.orderBy("_strata_range").rowsBetween(Window.unboundedPreceding, -1)
    k = F.round(F.sum("_strata_n").over(every).cast("decimal(38,0)") * F.lit(Decimal(str(fraction))), 0).cast("long")
    ranges = ranges.select("_strata_range", "_strata_n", (k - F.coalesce(F.sum("_strata_n").over(before), F.lit(0))).alias("_strata_left"))
    ranges = ranges.where("_strata_left > 0").checkpoint(eager=True)
    whole = keyed.join(F.broadcast(ranges.where("_strata_left >= _strata_n")), "_strata_range", "left_semi")
    cut = keyed.join(F.broadcast(ranges.where("_strata_left < _strata_n")), "_strata_range")
    cut = dense_index(cut, [F.col("_strata_h"), *cols], "_strata_i").where("_strata_i <= _strata_left")
    return df.unionByName(whole.select(*df.columns)).unionByName(cut.select(*df.columns))
