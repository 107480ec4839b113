"""Keyed de-duplication that keeps a chosen row per key.

"First arrival wins" is expressed as ``min(struct(order..., payload...))`` per
key instead of ``row_number()`` over a window partitioned by the key. The
aggregate is combined on the map side, so a key that holds a third of all rows
is reduced to one row per task before the shuffle, instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg, keep: Sequence[str] | None, where: Column | None
) -> DataFrame:
    keys = list(keys)
    payload = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    ordered = [F.col(c).alias(f"_strata_o{i}") for i, c in enumerate(order)]
    packed = F.struct(*ordered, *[F.col(c) for c in payload])
    if where is not None:
        # Selecting inside the aggregate (nulls are ignored) instead of with a
        # filter keeps the optimizer from pushing the predicate below the
        # projection and re-evaluating expensive expressions (JSON parsing) in it.
        packed = F.when(where, packed)
    picked = df.groupBy(*keys).agg(agg(packed).alias("_strata_row"))
    if where is not None:
        picked = picked.where(F.col("_strata_row").isNotNull())
    return picked.select(*keys, *[F.col(f"_strata_row.{c}").alias(c) for c in payload])


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending).

    ``order`` should be non-null and unique within a key (an arrival sequence).
    Only rows satisfying ``where`` take part; keys without such a row are absent.
    Output columns: the keys, then ``keep`` (default: all other columns).
    """
    return _pick(df, keys, order, F.min, keep, where)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (ascending)."""
    return _pick(df, keys, order, F.max, keep, where)


def any_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, whichever comes first: for copies that are all alike. Cheaper than
    choosing by an order, as nothing is compared."""
    return df.dropDuplicates(list(keys))


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """The rows satisfying ``condition``, projected to ``columns``.

    Written as an outer generator followed by a filter on its output, rather
    than a filter on the input: the optimizer can neither push the condition
    below the projection nor infer a pushed-down filter from the generator,
    so a condition computed from expensive expressions (JSON parsing) is
    evaluated once, in the same projection as the output columns.
    """
    packed = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    picked = df.select(F.explode_outer(packed).alias("_strata_r")).where(F.col("_strata_r").isNotNull())
    return picked.select(*[F.col(f"_strata_r.{c}").alias(c) for c in columns])
