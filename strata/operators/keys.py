"""Key maintenance: new-key detection, continuing surrogate ids and upserts.

Plain Parquet has no ``MERGE``; these operators compute the merged table as a
pure function of the old table and the batch, so the caller can write it to a
new location and switch readers over (see :mod:`strata.sources.sinks`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import dense_index


def max_or_zero(df: DataFrame, column: str) -> Column:
    """Scalar subquery: the largest value of ``column`` in ``df``, 0 when empty."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0)).cast("long")


def new_keys(batch: DataFrame, stored: DataFrame, batch_key: str, stored_key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not among the stored keys (an anti join).

    Stored keys are de-duplicated first, so a stored key repeated many times
    costs one row on the build side. They are checkpointed: Spark splits the rows of a
    very common batch key over several tasks only if both sides of the join come
    straight from a shuffle. A null batch key never matches.
    """
    keys = stored.select(F.col(stored_key).alias("_strata_key")).where(F.col("_strata_key").isNotNull()).distinct()
    keys = keys.checkpoint(eager=True)
    return batch.join(keys, batch[batch_key] == keys["_strata_key"], "left_anti")


def assign_ids(
    df: DataFrame, order: Sequence[str | Column], id_col: str, start_after: Column | int = 0
) -> DataFrame:
    """Add ``id_col`` = start_after + 1, + 2, ... following ``order``."""
    base = F.lit(start_after) if isinstance(start_after, int) else start_after
    numbered = dense_index(df, order, "_strata_idx")
    return numbered.withColumn(id_col, (base + F.col("_strata_idx")).cast("long")).drop("_strata_idx")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    id_col: str,
    value_cols: Sequence[str],
    new_order: Sequence[str | Column],
) -> DataFrame:
    """Insert-or-update by ``key``, keeping surrogate ids.

    * A key in both: keeps the target's ``id_col``; every column of
      ``value_cols`` takes the update's value, nulls included.
    * A key only in the target: unchanged.
    * A key only in the updates: ``id_col`` continues from the target's
      largest id, numbered in ``new_order`` over the new keys.

    Both inputs must have one row per key. Nothing is deleted. Output columns:
    ``id_col, key, *value_cols`` typed as in the target. The updates are checkpointed,
    as old and new keys both need them.
    """
    updates = updates.checkpoint(eager=True)
    cols = [id_col, key, *value_cols]
    tgt = target.select(*cols)
    types = {f.name: f.dataType for f in tgt.schema.fields}
    u = updates.select(key, *[F.col(c).alias(f"_strata_u_{c}") for c in value_cols], F.lit(True).alias("_strata_hit"))
    kept = tgt.join(u, key, "left").select(
        id_col,
        key,
        *[
            F.when(F.col("_strata_hit"), F.col(f"_strata_u_{c}")).otherwise(F.col(c)).cast(types[c]).alias(c)
            for c in value_cols
        ],
    )
    fresh = updates.join(tgt.select(key), key, "left_anti")
    fresh = assign_ids(fresh, new_order, id_col, max_or_zero(tgt, id_col))
    fresh = fresh.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])
    return kept.unionByName(fresh)


def replace_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Whole-row insert-or-replace by ``key``: rows of ``source`` replace target
    rows with the same key (nulls included) and new keys are inserted."""
    incoming = source.select(F.col(key).alias("_strata_key")).distinct()
    kept = target.join(incoming, target[key].eqNullSafe(incoming["_strata_key"]), "left_anti")
    return kept.unionByName(source, allowMissingColumns=True)
