"""Schema-generic reshaping: flatten nested structs, and select configured leaves.

All of these inspect ``df.schema`` while the plan is built and emit a single
projection, so they cost nothing at run time beyond the expressions they add.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _leaves(schema: StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out: list[tuple[str, ...]] = []
    for f in schema.fields:
        path = (*prefix, f.name)
        if isinstance(f.dataType, StructType):
            out.extend(_leaves(f.dataType, path))
        else:
            out.append(path)
    return out


def select_leaves(df: DataFrame, types: Mapping[str, str | None]) -> DataFrame:
    """Project the nested leaves that ``types`` names, in its order, in one step.

    A leaf is named by its path, lower-cased and joined with ``_``
    (``attributes.ageGroup`` is ``attributes_agegroup``). Values are cast to the given
    type, bad ones becoming null; None keeps a leaf's own type. A leaf that the schema
    lacks gives nulls of its type. Two leaves of one name are an error."""
    leaves = defaultdict(list)
    for path in _leaves(df.schema):
        leaves["_".join(path).lower().translate({ord("."): "_", ord(" "): "_"})].append(path)
    columns = []
    for name, kind in types.items():
        paths = leaves.get(name, [])
        if len(paths) > 1:
            raise ValueError(f"several leaves are named {name}: {paths}")
        value = F.col(".".join(f"`{part}`" for part in paths[0])) if paths else F.lit(None).cast(kind or "string")
        columns.append((value.try_cast(kind) if kind and paths else value).alias(name))
    return df.select(*columns)


def ensure_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each column of ``types`` that ``df`` lacks, as nulls of its type."""
    return df.withColumns({name: F.lit(None).cast(kind) for name, kind in types.items() if name not in df.columns})


def drop_if_present(df: DataFrame, *columns: str) -> DataFrame:
    return df.drop(*[c for c in columns if c in df.columns])
