"""Origin-destination matrices over a fixed label list.

The matrix is kept long (``origin, destination, n``) for as long as possible:
counting is a map-side-combined aggregate whose output is at most labels²
rows, and the dense grid comes from the label list itself, which is a small
dimension. Only the wide form, with a column per label, limits their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most columns a wide matrix may have.
MAX_LABELS = 10_000


def label_list(labels: DataFrame, column: str, max_labels: int = MAX_LABELS) -> DataFrame:
    """One row holding the sorted distinct non-null labels as an array.

    Fails the job when there are more than ``max_labels`` labels, so the array
    handed to every task has a proven bound.
    """
    arr = F.array_sort(F.collect_set(F.col(column)))
    # At most max_labels + 1 distinct labels ever reach the set, so the check
    # below fails fast instead of gathering an oversized list first.
    bounded = labels.where(F.col(column).isNotNull()).select(column).distinct().limit(max_labels + 1)
    return bounded.agg(arr.alias("labels")).select(
        F.when(
            F.size("labels") > max_labels,
            F.raise_error(F.lit(f"label list exceeds {max_labels} entries")),
        )
        .otherwise(F.col("labels"))
        .cast("array<string>")
        .alias("labels")
    )


def pair_grid(labels: DataFrame, column: str) -> DataFrame:
    """Every ordered pair (origin, destination) of labels, the diagonal included.

    The grid is the label dimension exploded twice, not a product of data rows. It
    has no limit of its own: the grid itself is larger than the array by a factor
    of the number of labels.
    """
    one = labels.agg(F.array_sort(F.collect_set(column)).alias("labels"))
    # Shared out by origin, so that many tasks make the destinations.
    return one.select(F.explode("labels").alias("origin"), "labels").repartition("origin").select(
        "origin", F.explode("labels").alias("destination")
    )


def pair_counts(rows: DataFrame, origin: str, destination: str, labels: DataFrame, column: str) -> DataFrame:
    """Rows per (origin, destination) for pairs whose both ends are labels.

    Rows naming an unlisted value are dropped before the shuffle by a semi join
    against the bounded label list.
    """
    names = labels.select(F.col(column).alias("_strata_l")).where(F.col("_strata_l").isNotNull()).distinct()
    kept = rows.select(F.col(origin).alias("origin"), F.col(destination).alias("destination"))
    kept = kept.join(names, kept["origin"] == names["_strata_l"], "left_semi")
    kept = kept.join(names, kept["destination"] == names["_strata_l"], "left_semi")
    return kept.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("n"))


def densify(grid: DataFrame, counts: DataFrame, value: str = "n") -> DataFrame:
    """Put counts on the grid: absent cells become 0, keys outside it are dropped."""
    return grid.join(counts, ["origin", "destination"], "left").select(
        "origin", "destination", F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value)
    )


def zero_diagonal(df: DataFrame, value: str = "n") -> DataFrame:
    """Force cells with origin = destination to 0."""
    return df.withColumn(value, F.when(F.col("origin") == F.col("destination"), F.lit(0)).otherwise(F.col(value)).cast("long"))


def to_wide(long: DataFrame, labels: list[str], value: str = "n") -> DataFrame:
    """One row per origin and one column per label, in the given order.

    ``labels`` names the output columns, so it is a bounded list taken from the
    label dimension (never from the data rows).
    """
    wide = long.groupBy("origin").pivot("destination", labels).agg(F.first(value))
    return wide.select("origin", *[F.coalesce(F.col(f"`{z}`"), F.lit(0)).cast("long").alias(z) for z in labels]).orderBy("origin")


def cell_intensity(long: DataFrame, value: str = "n") -> DataFrame:
    """Mark each cell 'at_least_half' when value >= max / 2, else 'below_half'."""
    top = long.agg(F.max(value)).scalar()
    return long.withColumn(
        "intensity",
        F.when(F.col(value).cast("double") >= top.cast("double") / 2.0, F.lit("at_least_half")).otherwise(
            F.lit("below_half")
        ),
    )
