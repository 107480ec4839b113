"""Listings jobs that write: the daily load and the raw JSON snapshot.

Folder layout under a warehouse root::

    raw/data/v=.../run_id=R/     JSON Lines of each run's records, as landed
    silver/data/v=.../run_id=R/  each run's flat, de-duplicated listings (Parquet)
    gold/data/v=...              gold listings, one row per id
    runs/data/v=...              one row per run with records: source and load time
    */commits/v=...              commit records; readers follow only these

The replay of many runs is written in one commit per table: per-run
snapshots are partitions of one version, so a stopped job leaves the previous
versions current and nothing half-written visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedupe import first_per_key
from strata.plans import listings as L
from strata.sources.sinks import publish_snapshot, publish_table, read_snapshot, scratch_folder
from strata.sources.tables import read_table


def _p(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def run_listings_load(spark: SparkSession, pages: DataFrame, runs: DataFrame, root: str) -> DataFrame:
    """Replay every finished animals run into the warehouse at ``root``.

    Per run: its raw records as a JSON Lines snapshot, its flat silver rows
    (first record per id within the run) as Parquet, and a run-log row with
    its source (live or mock) and load time; runs without records write
    nothing. Gold replaces rows by id run after run. Returns the gold table
    as published.
    """
    records = L.listing_run_records(pages, runs).checkpoint(eager=True)
    publish_snapshot(records.select("run_id", "record"), _p(root, "raw"), fmt="text", partition_by=["run_id"])
    flat = L.flatten_records(records)
    per_run = first_per_key(flat, ["run_id", "id"], ["seq"], keep=L.LISTING_FIELDS)
    publish_snapshot(per_run.select("run_id", *L.LISTING_FIELDS), _p(root, "silver"), partition_by=["run_id"])
    log = records.groupBy("run_id", "started_at", "finished_at").agg(
        F.max("source").alias("source"), F.count(F.lit(1)).alias("records")
    )
    publish_snapshot(log, _p(root, "runs"))
    publish_snapshot(L.listings_gold(records).select(*L.LISTING_FIELDS), _p(root, "gold"))
    gold = read_snapshot(spark, _p(root, "gold"))
    return gold if gold is not None else spark.createDataFrame([], L.GOLD_SCHEMA)


def load_full_listings(pages: DataFrame, runs: DataFrame, database: str, root: str) -> DataFrame:
    """Replay every finished animals run with no field list set, and publish the table
    gold_listings_full in ``database``: one row per id with every field of the feed."""
    records = L.listing_run_records(pages, runs).checkpoint(eager=True)
    return publish_table(L.listings_gold(records, fields=[]), database, "gold_listings_full", root)


def write_raw_snapshot(records: DataFrame, root: str) -> DataFrame:
    """Publish the latest run's records as a JSON Lines snapshot under ``root``.

    Records are written as landed (explicit nulls kept), in ``seq`` order (a
    global sort, so file order follows ``seq`` without gathering the run in
    one task). With no records nothing is written and the previous snapshot
    stays current. Returns the published rows: ``seq, id, record``.
    """
    latest = L.latest_raw_snapshot(records)
    publish_snapshot(latest.orderBy("seq").select("record"), root, fmt="text")
    return latest


def q_listings_daily_load(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_folder(spark, "listings")
    return run_listings_load(spark, read_table(spark, base, "animal_pages"), read_table(spark, base, "load_runs"), root)


def q_listings_full_record_load(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_folder(spark, "listings-full")
    return load_full_listings(read_table(spark, base, "animal_pages"), read_table(spark, base, "load_runs"), root.rsplit("/", 1)[1].replace("-", "_"), root)


def q_listing_raw_snapshot(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_folder(spark, "listings-raw")
    records = L.listing_run_records(read_table(spark, base, "animal_pages"), read_table(spark, base, "load_runs"))
    return write_raw_snapshot(records.checkpoint(eager=True), root)
