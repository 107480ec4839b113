"""Running origin-destination counts over a stream of trips.

Trips arrive in any order and in any micro-batches; a trip recorded days late
still counts (no watermark, nothing dropped). The running counts live in the
streaming state store, keyed by (origin, destination) after the zone filter,
so state is bounded by zones². Each micro-batch publishes the complete counts
as a new committed snapshot; the checkpoint makes a restart continue without
counting any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.matrix import densify, pair_grid, zero_diagonal
from strata.plans.flows import trips_silver
from strata.sources.sinks import publish_snapshot, read_snapshot, scratch_folder
from strata.sources.tables import read_table
from strata.streaming.sources import table_stream


def running_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Streaming aggregate: cleaned trips between listed zones, counted per pair."""
    names = zones.select(F.col("zone_name").alias("_strata_z")).where(F.col("_strata_z").isNotNull()).distinct()
    kept = trips_silver(trips)
    kept = kept.join(names, kept["origin"] == names["_strata_z"], "left_semi")
    kept = kept.join(names, kept["destination"] == names["_strata_z"], "left_semi")
    return kept.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("n"))


def start_od_counts(counts: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the complete running counts after every micro-batch."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        publish_snapshot(batch, sink, skip_empty=False)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_matrix(spark: SparkSession, sink: str, zones: DataFrame) -> DataFrame:
    """The latest published counts on the full zone grid, diagonal zero."""
    counts = read_snapshot(spark, sink, schema="origin STRING, destination STRING, n BIGINT")
    if counts is None:
        counts = spark.createDataFrame([], "origin STRING, destination STRING, n BIGINT")
    dense = zero_diagonal(densify(pair_grid(zones, "zone_name"), counts, "n"), "n")
    return dense.select("origin", "destination", F.col("n").alias("trips"))


def q_stream_od_counts(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_folder(spark, "od-stream")
    zones = read_table(spark, base, "zones")
    query = start_od_counts(running_counts(table_stream(spark, base, "trips"), zones), f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return current_matrix(spark, f"{root}/counts", zones)
