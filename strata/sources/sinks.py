"""Sinks: replace, append and publish tables on plain files.

Plain Parquet, JSON and CSV folders have no transactions, so publication uses
Spark's file commit protocol: a job's files become visible together when the
job commits. Snapshots that readers must never see half-written go to a fresh
versioned folder, followed by a one-row commit record; readers follow only
commit records (:func:`latest_version`), so a failed or stopped write is
simply ignored. Old versions are kept; removing
them is a retention decision left to the operator.
"""

from __future__ import annotations

import io
import uuid
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.scratch import checkpoint_folder


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by: list[str] | None = None) -> None:
    """Write Parquet to a new folder (``mode="append"`` adds files to an
    existing one). Nothing is ever deleted; replacing is done by publishing a
    new snapshot version (:func:`publish_snapshot`)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_csv(df: DataFrame, root: str) -> str | None:
    """A small, final report (such as the wide matrix) published as a new CSV
    snapshot with a header line, in a single file."""
    return publish_snapshot(df.coalesce(1), root, fmt="csv", skip_empty=False, options={"header": True})


def new_version_name(now: datetime | None = None) -> str:
    """A sortable, unique version folder name: UTC time then a random suffix."""
    t = (now or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S%fZ")
    return f"v={t}-{uuid.uuid4().hex[:8]}"


COMMIT_SCHEMA = "version STRING, path STRING, committed_at TIMESTAMP"


def record_commit(spark: SparkSession, folder: str, row: tuple, schema: str) -> None:
    """Write a one-row commit record, without a Spark job, so that many cost little. It is
    written under a name that readers skip and then renamed: it is wholly there or absent."""
    names = [column.split()[0] for column in schema.split(",")]
    record = io.BytesIO()
    pq.write_table(pa.Table.from_pylist([dict(zip(names, row))]), record)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hidden, final = path(f"{folder}/_record"), path(f"{folder}/record.parquet")
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(final):
        raise FileExistsError(str(final))
    out = fs.create(hidden, True)
    try:
        out.write(record.getvalue())
    finally:
        out.close()
    if not fs.rename(hidden, final):
        raise OSError(f"could not write the commit record {final}")


def read_commits(spark: SparkSession, folder: str, schema: str) -> DataFrame | None:
    """All commit records under ``folder`` (any depth), or None when there are none yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def publish_snapshot(
    df: DataFrame,
    root: str,
    fmt: str = "parquet",
    skip_empty: bool = True,
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> str | None:
    """Write ``df`` as a new version under ``root`` and return its path.

    The data goes to ``root/data/<version>``; afterwards a commit record is
    written to ``root/commits/<version>``. Readers only follow commit records,
    so they keep seeing the previous version until both writes are done. With
    ``skip_empty`` an empty frame writes nothing and the previous snapshot stays.
    ``fmt="text"`` writes one line per row of a single string column, which is
    how JSON Lines that are already JSON text are published unchanged.
    """
    if skip_empty and df.isEmpty():
        return None
    version = new_version_name()
    path = f"{root.rstrip('/')}/data/{version}"
    writer = df.write.mode("error").format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    record_commit(
        df.sparkSession,
        f"{root.rstrip('/')}/commits/{version}",
        (version, path, datetime.now(timezone.utc)),
        COMMIT_SCHEMA,
    )
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version under ``root`` (or None)."""
    commits = read_commits(spark, f"{root.rstrip('/')}/commits", COMMIT_SCHEMA)
    if commits is None:
        return None
    row = commits.orderBy(F.col("version").desc()).select("path").first()
    return row["path"] if row else None


def read_snapshot(spark: SparkSession, root: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """The newest committed snapshot under ``root``, or None when there is none."""
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def ensure_table(spark: SparkSession, database: str, table: str, schema: str, folder: str) -> None:
    """Create a namespace and an empty typed table in it, unless they exist. The versions
    of the table's rows will lie below ``folder``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({schema}) USING parquet LOCATION '{folder}/v=empty'")


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds the current version of a table."""
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return detail["data_type"]


def stage_version(df: DataFrame, name: str) -> str:
    """Write ``df``, typed as the catalog table ``name``, beside the table's current version
    and return its path. The table doesn't change, so the rows can be checked first."""
    spark = df.sparkSession
    path = f"{table_folder(spark, name).rsplit('/', 1)[0]}/{new_version_name()}"
    df.select(*(F.col(f.name).cast(f.dataType) for f in spark.table(name).schema)).write.parquet(path)
    return path


def switch_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let a catalog table's name stand for the version at ``path``. Queries that already
    read the version before go on with it, as its files stay."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the whole content of a catalog table, by nothing if ``df`` is empty."""
    return switch_table(df.sparkSession, name, stage_version(df, name))


def publish_table(df: DataFrame, database: str, table: str, root: str) -> DataFrame:
    """Make ``df`` the content of a catalog table, created below ``root`` if it is absent."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    ensure_table(df.sparkSession, database, table, schema, f"{root.rstrip('/')}/{table}")
    return replace_table(df, f"`{database}`.`{table}`")


def publish_anew(df: DataFrame, table: str) -> DataFrame:
    """Publish ``df`` in a namespace of its own, below the session's checkpoint folder."""
    root = scratch_folder(df.sparkSession, table)
    return publish_table(df, root.rsplit("/", 1)[1].replace("-", "_"), table, root)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint directory (the cluster's
    shared folder) for jobs that must write and read back intermediate tables."""
    return f"{checkpoint_folder(spark).rstrip('/')}/strata-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back, so that later steps don't repeat
    its work and read only the columns that they use."""
    path = scratch_folder(df.sparkSession, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
