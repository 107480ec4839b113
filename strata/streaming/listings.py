"""Maintain the gold listings while listing pages and run records arrive as streams.

Runs are applied in (started_at, run_id) order once finished and decided (see
:mod:`strata.streaming.landing`). Applying runs replaces gold rows by id with
each run's first record per id and publishes a new gold snapshot, then writes
an application record per run; on restart applied runs are skipped, and runs
whose snapshot was published but not recorded are re-applied, which gives
the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import replace_rows
from strata.plans.listings import GOLD_SCHEMA, LISTING_FIELDS, listing_run_records, listings_gold
from strata.sources.pages import in_order_prefix, page_flags, walk_bounds, walk_decided
from strata.sources.sinks import publish_snapshot, read_commits, read_snapshot, scratch_folder
from strata.streaming.landing import staged_pages, staged_runs
from strata.streaming.sources import stage, table_stream

def ready_listing_runs(pages: DataFrame, runs: DataFrame, final: bool) -> DataFrame:
    animal_runs = runs.where((F.col("dataset") == "animals") & F.col("finished_at").isNotNull())
    if final:
        return animal_runs.select("run_id")
    live = pages.where(F.col("run_id").isNotNull()).join(animal_runs.select("run_id"), "run_id", "left_semi")
    flags = page_flags(live, "$.data", "$.links.next", ["run_id"])
    bounds = walk_bounds(flags, animal_runs)
    decided = walk_decided(flags, bounds)
    # A run whose walk stops early (a failed page) is decided as soon as that
    # page is in; one with a missing page 1 falls back only once nothing more can come.
    return in_order_prefix(animal_runs, decided)


def _applied(spark: SparkSession, root: str) -> set:
    """Runs with a committed application record."""
    commits = read_commits(spark, f"{root}/applied", "run_id BIGINT")
    return set() if commits is None else {r["run_id"] for r in commits.collect()}


def current_gold(spark: SparkSession, root: str) -> DataFrame:
    gold = read_snapshot(spark, f"{root}/gold", schema=GOLD_SCHEMA)
    return gold if gold is not None else spark.createDataFrame([], GOLD_SCHEMA)


def apply_runs(spark: SparkSession, pages: DataFrame, runs: DataFrame, ready: DataFrame, root: str) -> None:
    """Apply the ready runs not applied yet, as one commit.

    Replacing whole rows by id run after run leaves, per id, the first record
    of the last run carrying it, so a batch of consecutive runs can be applied
    at once with the same result. The new gold snapshot is published first,
    then one application record per run (in a single write).
    """
    done = _applied(spark, root)
    pending = runs.join(ready, "run_id", "left_semi").select("run_id").collect()
    pending_ids = [r["run_id"] for r in pending if r["run_id"] not in done]
    if not pending_ids:
        return
    records = listing_run_records(pages, runs.where(F.col("run_id").isin(pending_ids)))
    rows = listings_gold(records).select(*LISTING_FIELDS)
    if not rows.isEmpty():
        publish_snapshot(replace_rows(current_gold(spark, root), rows, "id").select(*LISTING_FIELDS), f"{root}/gold")
    spark.createDataFrame([(r,) for r in pending_ids], "run_id BIGINT").coalesce(1).write.mode("error").parquet(
        f"{root}/applied/batch={uuid.uuid4().hex}"
    )


def stream_listings_replace(spark: SparkSession, base: str, root: str, *, input_ended: bool = False) -> DataFrame:
    """Apply the runs that are ready, or all finished ones if ``input_ended`` says that
    no page is to come, and return the gold listings."""
    pages_schema = spark.read.parquet(f"{base.rstrip('/')}/animal_pages.parquet").schema
    runs_schema = spark.read.parquet(f"{base.rstrip('/')}/load_runs.parquet").schema
    pages_path, runs_path = f"{root}/staged/animal_pages", f"{root}/staged/load_runs"

    stage(table_stream(spark, base, "load_runs"), runs_path, f"{root}/checkpoints/load_runs").awaitTermination()

    def apply_ready(epoch_id: int) -> None:
        pages = staged_pages(spark, pages_path, pages_schema)
        runs = staged_runs(spark, runs_path, runs_schema)
        apply_runs(spark, pages, runs, ready_listing_runs(pages, runs, final=False), root)

    stage(
        table_stream(spark, base, "animal_pages"),
        pages_path,
        f"{root}/checkpoints/animal_pages",
        apply_ready,
        key="page_id",
        partition_by=["run_id"],
    ).awaitTermination()
    pages = staged_pages(spark, pages_path, pages_schema)
    runs = staged_runs(spark, runs_path, runs_schema)
    apply_runs(spark, pages, runs, ready_listing_runs(pages, runs, final=input_ended), root)
    return current_gold(spark, root)


def q_stream_listings_replace(spark: SparkSession, base: str) -> DataFrame:
    return stream_listings_replace(spark, base, scratch_folder(spark, "listings-stream"), input_ended=True)
