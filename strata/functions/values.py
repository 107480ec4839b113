"""Value cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.util import as_col


def fill_null(c, label) -> Column:
    """Replace null with a constant label."""
    return F.coalesce(as_col(c), F.lit(label))


def true_as_one(c) -> Column:
    """1 when the flag is true, else 0 (null and false alike)."""
    return F.when(as_col(c), F.lit(1)).otherwise(F.lit(0))


def number_or_zero(c) -> Column:
    """The value as a number, true being 1; null and what isn't a number count as 0."""
    return F.coalesce(as_col(c).try_cast("double"), F.lit(0.0))


def lookup(c, mapping: dict[str, str]) -> Column:
    """Exact-text lookup in a literal map; unknown or null keys give null."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), as_col(c))
