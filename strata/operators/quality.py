"""Data-quality checks: unique and not-null tests, and a constraint gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """Raised before writing when a load breaks a key or required column."""


def _require(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise ValueError(f"column {column!r} does not exist; available: {df.columns}")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur on more than one row: ``value, occurrences``."""
    _require(df, column)
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """One row ``value = null, occurrences = n`` when n > 0 rows are null; else none."""
    _require(df, column)
    return (
        df.agg(F.count_if(F.col(column).isNull()).alias("occurrences"))
        .where(F.col("occurrences") > 0)
        .select(F.lit(None).cast(df.schema[column].dataType).alias("value"), "occurrences")
    )


def key_tests(df: DataFrame, column: str) -> DataFrame:
    """Both tests on one column as ``test, value, occurrences``; empty means pass."""
    unique = check_unique(df, column).select(F.lit("unique").alias("test"), "value", "occurrences")
    not_null = check_not_null(df, column).select(F.lit("not_null").alias("test"), "value", "occurrences")
    return unique.unionByName(not_null)


def constraint_report(df: DataFrame, not_null: Sequence[str], unique: Sequence[str]) -> DataFrame:
    """Violation counts, one row per constraint: ``check_name, column_name, violations``.

    Computed in one pass for the not-null checks and one aggregate per unique
    column; every constraint has a row, with 0 when clean.
    """
    for c in [*not_null, *unique]:
        _require(df, c)
    parts = []
    if not_null:
        nn = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in not_null]))
        parts.append(
            nn.select(stacked.alias("s")).select(
                F.lit("not_null").alias("check_name"), F.col("s.c").alias("column_name"), F.col("s.v").cast("long").alias("violations")
            )
        )
    for c in unique:
        dup = check_unique(df, c).agg(F.count(F.lit(1)).alias("violations"))
        parts.append(dup.select(F.lit("unique").alias("check_name"), F.lit(c).alias("column_name"), F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolation` when any constraint has violations."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['check_name']}({r['column_name']})={r['violations']}" for r in bad)
        raise ConstraintViolation(f"constraint violations: {detail}")


def is_empty(df: DataFrame) -> bool:
    """True when the frame has no rows (stops a run before any sink is touched)."""
    return df.isEmpty()
