"""Named Parquet tables in a folder: ``<base>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan one table; ``columns`` projects early so the reader prunes the rest."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, base: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """One lazy scan per table name, keyed by name."""
    return {n: read_table(spark, base, n) for n in names}


def read_json_array_file(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Records of files that each hold one JSON array of objects (a fallback
    set or a saved API response); scales with the number of files."""
    reader = spark.read.option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Every table of a catalog database, one lazy scan each, keyed by name."""
    return {t.name: spark.table(f"`{database}`.`{t.name}`") for t in spark.catalog.listTables(database)}


def table_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, columns, rows`` for each table; counting is distributed,
    the column count comes from the schema."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(len(df.columns)).cast("int").alias("columns"), F.col("rows").cast("long")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, rows`` for each table."""
    return table_inventory(tables).select("table_name", "rows")
