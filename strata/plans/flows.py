"""Trip flows: trip records -> cleaned trips -> zero-filled origin-destination matrix.

Counting is one map-side-combined aggregate over the cleaned trips, after a
semi join against the zone list, so a hub zone that draws a large share of all
trips costs one partial count per task. The dense grid is built from the zone
list (a small dimension with a checked size), and the wide form is produced
last, from at most zones² long rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedupe import any_per_key
from strata.operators.matrix import cell_intensity, densify, label_list, pair_counts, pair_grid, to_wide, zero_diagonal
from strata.operators.sampling import oversample
from strata.sources.sinks import publish_anew, publish_csv, publish_snapshot, publish_table, scratch_folder
from strata.sources.tables import read_table

# The zone that draws the most inbound trips, and the share of its trips that
# the oversampling step appends again.
HUB_ZONE = "Corrowby"
HUB_FRACTION = 0.6
SAMPLE_SEED = 42


def trips_silver(trips: DataFrame) -> DataFrame:
    """Trips with both ends present and different (exact text); repeats kept."""
    return trips.where(
        F.col("origin").isNotNull() & F.col("destination").isNotNull() & (F.col("origin") != F.col("destination"))
    )


def od_matrix_long(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per ordered zone pair: ``origin, destination, trips`` (0 when
    none, 0 on the diagonal), counted over the cleaned trips."""
    counts = pair_counts(trips_silver(trips), "origin", "destination", zones, "zone_name")
    dense = zero_diagonal(densify(pair_grid(zones, "zone_name"), counts, "n"), "n")
    return dense.select("origin", "destination", F.col("n").alias("trips"))


def zone_names(zones: DataFrame) -> list[str]:
    """The sorted zone names (bounded by the label-list size check)."""
    row = label_list(zones, "zone_name").first()
    return list(row["labels"]) if row and row["labels"] else []


def od_matrix_wide(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per origin zone and one count column per zone, both alphabetical."""
    return to_wide(od_matrix_long(trips, zones), zone_names(zones), "trips")


def od_cell_intensity(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each matrix cell marked 'at_least_half' or 'below_half' of the largest cell."""
    return cell_intensity(od_matrix_long(trips, zones), "trips")


def hub_oversample(trips: DataFrame, hub: str = HUB_ZONE, fraction: float = HUB_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Every trip, plus a repeatable sample of ``fraction`` of the trips ending at ``hub``."""
    predicate: Column = F.col("destination") == F.lit(hub)
    return oversample(trips, predicate, fraction, seed)


def flow_matrix_build(trips: DataFrame, zones: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The matrix job: long rows returned; with ``out_dir`` it also publishes the
    cleaned trips as a Parquet snapshot and the wide matrix as a CSV snapshot
    (header, origin first), each replacing the previous version for readers."""
    long = od_matrix_long(trips, zones)
    if out_dir is not None:
        publish_snapshot(trips_silver(trips), f"{out_dir.rstrip('/')}/silver_trips", skip_empty=False)
        publish_csv(to_wide(long, zone_names(zones), "trips"), f"{out_dir.rstrip('/')}/od_matrix_csv")
    return long


def validated_trips(trips: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trips between two different listed zones, and the unusable ones, whose origin or
    destination isn't a zone's exact name. Repeated scans of a trip count once in both."""
    names = zones.where("zone_name is not null").select(F.col("zone_name").alias("_strata_zone"), F.lit(True).alias("_strata_known")).distinct()
    checked = any_per_key(trips, ["trip_id"])
    for end in ("origin", "destination"):
        known = names.select(F.col("_strata_zone").alias(end), F.col("_strata_known").alias(f"_strata_{end}"))
        checked = checked.join(known, end, "left")
    usable = F.coalesce(F.col("_strata_origin") & F.col("_strata_destination"), F.lit(False))
    good = checked.where(usable & (F.col("origin") != F.col("destination")))
    return good.select(trips.columns), checked.where(~usable).select(trips.columns)


def flows_by_hour(counted: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per hour of day (UTC) and ordered pair of zones, zeros included, and their
    percentage of all: hour, origin, destination, trips, percentage."""
    # Whole hours since 1970, so the session's time zone doesn't matter.
    hour = F.pmod(F.floor(F.unix_seconds("started_at") / 3600), F.lit(24)).cast("int")
    counts = counted.groupBy(hour.alias("hour"), "origin", "destination").agg(F.count(F.lit(1)).alias("trips"))
    hours = pair_grid(zones, "zone_name").select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), "origin", "destination")
    total = counted.agg(F.count(F.lit(1))).scalar()
    trips = F.coalesce("trips", F.lit(0))
    share = F.when(total > 0, 100.0 * trips / total).otherwise(F.lit(0.0))
    return hours.join(counts, ["hour", "origin", "destination"], "left").select("hour", "origin", "destination", trips.alias("trips"), share.alias("percentage"))


def build_flows_by_hour(trips: DataFrame, zones: DataFrame, database: str, root: str) -> DataFrame:
    """Validate trips and publish three tables in ``database``: rejected_trips,
    counted_trips (one row per trip) and flows_by_hour, which is returned."""
    good, unusable = validated_trips(trips, zones)
    publish_table(unusable, database, "rejected_trips", root)
    counted = publish_table(good, database, "counted_trips", root)
    return publish_table(flows_by_hour(counted, zones), database, "flows_by_hour", root)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def q_trips_silver(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(trips_silver(_t(spark, base, "trips")), "silver_trips")


def q_od_matrix_long(spark: SparkSession, base: str) -> DataFrame:
    return od_matrix_long(_t(spark, base, "trips"), _t(spark, base, "zones"))


def q_od_matrix_wide(spark: SparkSession, base: str) -> DataFrame:
    return od_matrix_wide(_t(spark, base, "trips"), _t(spark, base, "zones"))


def q_od_cell_intensity(spark: SparkSession, base: str) -> DataFrame:
    return od_cell_intensity(_t(spark, base, "trips"), _t(spark, base, "zones"))


def q_hub_trip_oversample(spark: SparkSession, base: str) -> DataFrame:
    return hub_oversample(_t(spark, base, "trips"))


def q_flow_matrix_build(spark: SparkSession, base: str) -> DataFrame:
    return flow_matrix_build(_t(spark, base, "trips"), _t(spark, base, "zones"), scratch_folder(spark, "flows"))


def q_validated_flows_by_hour(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_folder(spark, "hourly-flows")
    return build_flows_by_hour(_t(spark, base, "trips"), _t(spark, base, "zones"), root.rsplit("/", 1)[1].replace("-", "_"), root)
