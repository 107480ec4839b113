"""Dashboard and report measures: counts, shares, distributions, KPIs.

Every measure groups first (partial aggregation on the map side) and only then
computes totals, so the work that touches raw rows is one shuffle of
pre-aggregated counts. Totals are windows over the aggregated table (one row
per group) or scalar subqueries, never a join of every row against a total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.util import as_col


def value_counts(df: DataFrame, column: str, value_name: str, count_name: str) -> DataFrame:
    """Rows per non-null value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias(value_name))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def group_share(df: DataFrame, group: str | Column, measure: str) -> DataFrame:
    """Rows per non-null group and their percentage of all grouped rows.

    Output: ``measure, value (text), count, percentage``; null groups count in
    neither the numerator nor the denominator. Empty input gives no rows.
    """
    g = as_col(group)
    counts = df.select(g.alias("_strata_g")).where(F.col("_strata_g").isNotNull()).groupBy("_strata_g").agg(
        F.count(F.lit(1)).alias("count")
    )
    # The total is a window over the aggregated table, which has one row per
    # group (the size of the result itself), so the input is read only once.
    every_group = Window.partitionBy()
    return counts.select(
        F.lit(measure).alias("measure"),
        F.col("_strata_g").cast("string").alias("value"),
        F.col("count").cast("long").alias("count"),
        (F.col("count").cast("double") * 100.0 / F.sum("count").over(every_group)).alias("percentage"),
    )


def share_within(df: DataFrame, within: str | Column, group: str | Column, measure: str) -> DataFrame:
    """Rows per (within, group) and the percentage of its ``within`` total.

    Rows with a null ``within`` or ``group`` are left out. Output:
    ``within, measure, value (text), count, percentage``.
    """
    w, g = as_col(within), as_col(group)
    counts = (
        df.select(w.alias("_strata_w"), g.alias("_strata_g"))
        .where(F.col("_strata_w").isNotNull() & F.col("_strata_g").isNotNull())
        .groupBy("_strata_w", "_strata_g")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    per = Window.partitionBy("_strata_w")
    return counts.select(
        F.col("_strata_w").alias("within"),
        F.lit(measure).alias("measure"),
        F.col("_strata_g").cast("string").alias("value"),
        F.col("count").cast("long").alias("count"),
        (F.col("count").cast("double") * 100.0 / F.sum("count").over(per)).alias("percentage"),
    )


def count_of_counts(df: DataFrame, entity: str, label: str) -> DataFrame:
    """Rows per entity, then entities per row count.

    Output: ``kind`` (the label), ``events`` (rows per entity) and ``entities``
    (how many entities have exactly that many rows).
    """
    per_entity = df.groupBy(entity).agg(F.count(F.lit(1)).alias("_strata_n"))
    return per_entity.groupBy("_strata_n").agg(F.count(F.lit(1)).alias("entities")).select(
        F.lit(label).alias("kind"), F.col("_strata_n").cast("int").alias("events"), F.col("entities").cast("long")
    )


def flag_membership(left: DataFrame, right: DataFrame, key: str, yes: str = "Yes", no: str = "No") -> DataFrame:
    """Distinct keys of ``left``, each flagged by presence among the keys of ``right``."""
    lk = left.select(F.col(key).alias("_strata_k")).distinct()
    rk = right.select(F.col(key).alias("_strata_r")).distinct().withColumn("_strata_hit", F.lit(True))
    joined = lk.join(rk, lk["_strata_k"].eqNullSafe(rk["_strata_r"]), "left")
    return joined.select(
        F.col("_strata_k").alias(key),
        F.when(F.col("_strata_hit"), F.lit(yes)).otherwise(F.lit(no)).alias("flag"),
    )


def common_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct keys present in both inputs (exact, null-safe comparison)."""
    lk = left.select(F.col(key)).distinct()
    rk = right.select(F.col(key).alias("_strata_r")).distinct()
    return lk.join(rk, lk[key].eqNullSafe(rk["_strata_r"]), "left_semi")


def overlap_share(left: DataFrame, right: DataFrame, key: str, measure: str) -> DataFrame:
    """Count and percentage of distinct left keys found (Yes) and not found (No)
    on the right. A class with no keys has no row."""
    return group_share(flag_membership(left, right, key), "flag", measure)


def domain_counts(
    df: DataFrame, column: str, domain: Sequence[str], value_name: str, count_name: str
) -> DataFrame:
    """Counts in a fixed category order, zero-filled; values outside the domain
    (and nulls) are not counted. Output: ``position, value_name, count_name``;
    no rows when the input is empty.

    One pass: rows are counted per distinct value, every count row is paired
    with each domain entry (a fixed, short list), and the pairs are summed per
    entry. An empty input has no count rows, hence no output rows.
    """
    counts = df.groupBy(F.col(column).alias("_strata_v")).agg(F.count(F.lit(1)).alias("_strata_n"))
    entries = F.array(*[F.struct(F.lit(i + 1).alias("p"), F.lit(v).alias("v")) for i, v in enumerate(domain)])
    paired = counts.select("_strata_v", "_strata_n", F.explode(entries).alias("_strata_d"))
    hit = F.when(F.col("_strata_v") == F.col("_strata_d.v"), F.col("_strata_n")).otherwise(F.lit(0))
    return paired.groupBy(
        F.col("_strata_d.p").cast("int").alias("position"), F.col("_strata_d.v").alias(value_name)
    ).agg(F.sum(hit).cast("long").alias(count_name))


def flag_rates(df: DataFrame, flags: Sequence[tuple[str, str]], label_name: str = "flag") -> DataFrame:
    """Percent of rows where each flag column is true; null and false count as
    not true but stay in the denominator. One aggregate over the input, then an
    unpivot of the single result row. Empty input gives no rows."""
    aggs = [F.count(F.lit(1)).alias("_strata_rows")]
    for i, (_, column) in enumerate(flags):
        aggs.append(F.count_if(F.col(column)).alias(f"_strata_f{i}"))
    one = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(label).alias(label_name), F.col(f"_strata_f{i}").alias("_strata_t")) for i, (label, _) in enumerate(flags)])
    )
    return (
        one.where(F.col("_strata_rows") > 0)
        .select("_strata_rows", stacked.alias("_strata_s"))
        .select(
            F.col(f"_strata_s.{label_name}").alias(label_name),
            (F.col("_strata_s._strata_t").cast("double") * 100.0 / F.col("_strata_rows")).alias("percentage"),
        )
    )


def value_range(df: DataFrame, column: str, empty_low: float, empty_high: float) -> DataFrame:
    """One row ``lo, hi``: the minimum and maximum of a column, or the given
    defaults when it has no values."""
    return df.agg(
        F.coalesce(F.min(column).cast("double"), F.lit(float(empty_low))).alias("lo"),
        F.coalesce(F.max(column).cast("double"), F.lit(float(empty_high))).alias("hi"),
    )


def _bin_lower(lo: Column, width: Column, b: Column) -> Column:
    return lo + (b - 1) * width


def _bin_upper(lo: Column, width: Column, b: Column) -> Column:
    return lo + b * width


def equal_width_histogram(
    df: DataFrame, column: str, bins: int, empty_low: float, empty_high: float, count_name: str = "count"
) -> DataFrame:
    """Counts over ``bins`` equal-width bins between the observed min and max.

    Bin i holds values v with lo + (i-1)w <= v < lo + iw; the maximum goes to the
    last bin; when max = min every value goes to bin 1. Always ``bins`` rows:
    ``bin, lower, upper, <count_name>`` with zeros for empty bins. Without values
    the range is [empty_low, empty_high].
    """
    values = df.select(F.col(column).cast("double").alias("_strata_v")).where(F.col("_strata_v").isNotNull())
    stats = value_range(values, "_strata_v", empty_low, empty_high)
    lo = stats.select("lo").scalar()
    hi = stats.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    v = F.col("_strata_v")
    guess = F.least(F.greatest(F.floor(F.try_divide(v - lo, width)).cast("int") + 1, F.lit(1)), F.lit(bins))
    # The division can land one bin off at a boundary; settle membership on
    # the stated bounds lo + (i-1)w <= v < lo + iw.
    b0 = F.col("_strata_b0")
    down = F.when((b0 > 1) & (v < _bin_lower(lo, width, b0)), b0 - 1).otherwise(b0)
    b1 = F.col("_strata_b1")
    up = F.when((b1 < bins) & (v >= _bin_upper(lo, width, b1)), b1 + 1).otherwise(b1)
    binned = (
        values.select("_strata_v", F.when(hi == lo, F.lit(1)).otherwise(guess).alias("_strata_b0"))
        .select("_strata_v", F.when(hi == lo, F.lit(1)).otherwise(down).alias("_strata_b1"))
        .select(F.when(hi == lo, F.lit(1)).otherwise(up).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("_strata_n"))
    )
    grid_width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = stats.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi").select(
        "bin",
        _bin_lower(F.col("lo"), grid_width, F.col("bin")).alias("lower"),
        _bin_upper(F.col("lo"), grid_width, F.col("bin")).alias("upper"),
    )
    return grid.join(binned, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        "lower",
        "upper",
        F.coalesce(F.col("_strata_n"), F.lit(0)).cast("long").alias(count_name),
    )


def kpi_row(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """One row of named aggregates, or no row when the input is empty."""
    return df.agg(F.count(F.lit(1)).alias("_strata_rows"), *[c.alias(n) for n, c in aggregates.items()]).where(
        F.col("_strata_rows") > 0
    ).drop("_strata_rows")


def top_values(df: DataFrame, column: str, k: int, value_name: str, count_name: str) -> DataFrame:
    """The ``k`` most frequent non-null values, ties broken by value ascending."""
    counts = value_counts(df, column, value_name, count_name)
    return counts.orderBy(F.col(count_name).desc(), F.col(value_name).asc()).limit(k)
