"""Shelter listings: landed listing pages -> raw records -> flat silver -> gold by id -> dashboard measures.

Each finished load run takes the records of its pages up to the first failed
or missing page; when page 1 itself failed, the run falls back to the fixed
fallback ("mock") set. Records are flattened to one column per attribute,
names lower-cased, cut to the configured fields and de-duplicated by id.
Gold replaces rows by id run after run, so the final gold row of an id is its
first record in the last run that carried it: one aggregate per id, however
many runs and repeats there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import json as J
from strata.functions.dates import parse_iso_utc_timestamp
from strata.functions.util import as_col
from strata.functions.values import fill_null, number_or_zero
from strata.operators.dedupe import first_per_key, last_per_key
from strata.operators.measures import domain_counts, flag_rates, group_share, kpi_row, top_values, value_counts
from strata.operators.shape import ensure_columns, select_leaves
from strata.plans.catalogue import as_of_literal
from strata.sources.pages import page_flags, page_offsets, page_records, walk_bounds
from strata.sources.sinks import publish_anew
from strata.sources.tables import read_table

FALLBACK_SOURCE = "mock"
LIVE_SOURCE = "live"

# Shape of a listing record as the API sends it; every leaf is read as text
# and typed after flattening, so one odd value never blanks a whole record.
_ATTRIBUTES = [
    "name",
    "ageGroup",
    "ageString",
    "sex",
    "breedPrimary",
    "breedString",
    "coatLength",
    "sizeGroup",
    "indoorOutdoor",
    "activityLevel",
    "newPeopleReaction",
    "pictureThumbnailUrl",
    "pictureCount",
    "isAdoptionPending",
    "isSpecialNeeds",
    "isCatsOk",
    "isDogsOk",
    "isKidsOk",
    "isHouseTrained",
    "updatedDate",
]
# Attributes that the configured fields leave out.
_MORE_ATTRIBUTES = ["descriptionText", "qualities"]


def record_schema(attributes: Sequence[str]) -> str:
    """Schema of a record whose leaves are text. A list or object in a leaf's place is
    read as its JSON text."""
    return "type STRING, id STRING, attributes STRUCT<{}>".format(", ".join(f"`{a.replace('`', '``')}`: STRING" for a in attributes))


RECORD_SCHEMA = record_schema(_ATTRIBUTES)

# The configured silver fields, in order.
LISTING_FIELDS = [
    "id",
    "attributes_name",
    "attributes_agestring",
    "attributes_agegroup",
    "attributes_sex",
    "attributes_breedprimary",
    "attributes_breedstring",
    "attributes_coatlength",
    "attributes_sizegroup",
    "attributes_indooroutdoor",
    "attributes_activitylevel",
    "attributes_newpeoplereaction",
    "attributes_picturethumbnailurl",
    "attributes_picturecount",
    "attributes_isadoptionpending",
    "attributes_isspecialneeds",
    "attributes_iscatsok",
    "attributes_isdogsok",
    "attributes_iskidsok",
    "attributes_ishousetrained",
    "attributes_updateddate",
]
FIELD_TYPES = {
    "attributes_picturecount": "bigint",
    "attributes_isadoptionpending": "boolean",
    "attributes_isspecialneeds": "boolean",
    "attributes_iscatsok": "boolean",
    "attributes_isdogsok": "boolean",
    "attributes_iskidsok": "boolean",
    "attributes_ishousetrained": "boolean",
}

GOLD_SCHEMA = ", ".join(f"{f} {FIELD_TYPES.get(f, 'string')}" for f in LISTING_FIELDS)

# Dashboard settings.
AGE_GROUP_ORDER = ["Baby", "Young", "Adult", "Senior"]
FILTER_ALL = "All"
DEFAULT_FILTERS = {"age": "Adult", "sex": "Female", "activity": "All"}
FACETS = ["attributes_agegroup", "attributes_sex", "attributes_activitylevel"]
UNKNOWN_SEX = "Unknown"
TOP_BREEDS = 10
COMPATIBILITY_FLAGS = [
    ("OK with kids", "attributes_iskidsok"),
    ("OK with cats", "attributes_iscatsok"),
    ("OK with dogs", "attributes_isdogsok"),
    ("Housetrained", "attributes_ishousetrained"),
    ("Special Needs", "attributes_isspecialneeds"),
]


def _animal_runs(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("dataset") == "animals") & F.col("finished_at").isNotNull()).select(
        "run_id", "started_at", "finished_at"
    )


def _live_flags(pages: DataFrame, runs: DataFrame) -> DataFrame:
    live = pages.where(F.col("run_id").isNotNull()).join(_animal_runs(runs).select("run_id"), "run_id", "left_semi")
    return page_flags(live, "$.data", "$.links.next", ["run_id"])


def run_page_bounds(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per finished animals run: ``run_id, first_gap, end_page`` of its live pages."""
    return walk_bounds(_live_flags(pages, runs), _animal_runs(runs))


def listing_run_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Each finished run's records: ``run_id, started_at, finished_at, seq, source, record``.

    Live runs walk their pages from 1 and stop before the first missing or
    failed page and after a page without a next link. A run whose page 1 is
    missing or failed takes the fallback set instead (nothing when it is empty).
    """
    animal_runs = _animal_runs(runs)
    live = pages.where(F.col("run_id").isNotNull()).join(animal_runs.select("run_id"), "run_id", "left_semi")
    flags = page_flags(live, "$.data", "$.links.next", ["run_id"])
    bounds = walk_bounds(flags, animal_runs)
    walk_end = F.least(F.col("first_gap") - 1, F.coalesce(F.col("end_page"), F.col("first_gap") - 1))
    live_runs = bounds.where(F.col("first_gap") > 1).select("run_id", walk_end.alias("walk_end"))
    walked = flags.join(live_runs, "run_id").where((F.col("page_no") >= 1) & (F.col("page_no") <= F.col("walk_end")))
    offsets = page_offsets(walked.select("run_id", "page_no", "page_id", "n"), ["run_id"])
    live_records = page_records(live, offsets, "data", ["run_id"]).select(
        "run_id", "seq", F.lit(LIVE_SOURCE).alias("source"), "record"
    )

    fallback_pages = pages.where(F.col("source") == FALLBACK_SOURCE).withColumn("fallback_set", F.lit(FALLBACK_SOURCE))
    # All pages of the fallback set count, whatever their status or number; it is small and fixed.
    place = F.row_number().over(Window.partitionBy("fallback_set").orderBy("page_no", "page_id"))
    fb_pages = J.with_parsed(fallback_pages, "body", "_strata_v").select(
        "fallback_set", "page_id", place.alias("page_no"), F.coalesce(F.size(J.elements("_strata_v", "$.data")), F.lit(0)).alias("n")
    )
    fb_offsets = page_offsets(fb_pages, ["fallback_set"])
    fb_records = page_records(fallback_pages, fb_offsets, "data", ["fallback_set"]).select(
        "fallback_set", "seq", "record"
    )
    fallback_runs = bounds.where(F.col("first_gap") == 1).select("run_id", F.lit(FALLBACK_SOURCE).alias("fallback_set"))
    fallback_records = fallback_runs.join(fb_records, "fallback_set").select(
        "run_id", "seq", F.lit(FALLBACK_SOURCE).alias("source"), "record"
    )
    return live_records.unionByName(fallback_records).join(animal_runs, "run_id")


def feed_attributes(records: DataFrame) -> list[str]:
    """The attributes of a record: the known ones, then all others that some record has.
    Names that differ in case only are one field, spelled as the known or least one."""
    names = F.explode(F.json_object_keys(F.get_json_object("record", "$.attributes"))).alias("name")
    found = records.select(names).groupBy(F.lower("name").alias("lower")).agg(F.min("name").alias("name")).collect()
    known = [*_ATTRIBUTES, *_MORE_ATTRIBUTES]
    others = {r["name"] for r in found if r["lower"] not in {k.lower() for k in known}}
    return [*known, *sorted(others)]


def flatten_records(records: DataFrame, fields: Sequence[str] = LISTING_FIELDS, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Raw record JSON -> one typed column per configured field.

    The record's other columns (run and order keys) are carried along in front.
    Nested leaves are named by their path (``attributes.ageGroup`` becomes
    ``attributes_agegroup``); keys outside the configured fields are dropped.
    """
    carry = [c for c in records.columns if c != "record"]
    # Parsed through a generator so that no pushed-down filter re-parses the text.
    one = F.array(F.struct(F.from_json("record", schema).alias("_strata_r")))
    parsed = records.select(*carry, F.inline_outer(one))
    return select_leaves(parsed.select(*carry, "_strata_r.*"), {**dict.fromkeys(carry), **{f: FIELD_TYPES.get(f) for f in fields}})


def listings_flatten_select(records: DataFrame) -> DataFrame:
    """First record per id over all runs in (started_at, run_id, seq) order."""
    flat = flatten_records(records)
    return first_per_key(flat, ["id"], ["started_at", "run_id", "seq"], keep=LISTING_FIELDS)


def listings_gold(records: DataFrame, fields: Sequence[str] = LISTING_FIELDS) -> DataFrame:
    """Gold after replacing rows by id run after run: per id, its first record
    in the last run (by started_at, run_id) that carried it.

    Without ``fields`` every field that the feed sends is kept, those beyond the
    configured ones as text: a list or object as its JSON text."""
    schema = RECORD_SCHEMA
    if not fields:
        attributes = feed_attributes(records)
        schema = record_schema(attributes)
        more = (f"attributes_{a}".lower().translate({ord("."): "_", ord(" "): "_"}) for a in attributes)
        fields = ["type", *LISTING_FIELDS, *(f for f in more if f not in LISTING_FIELDS)]
    flat = flatten_records(records, fields, schema).withColumn("_strata_neg_seq", -F.col("seq"))
    return last_per_key(flat, ["id"], ["started_at", "run_id", "_strata_neg_seq"], keep=fields).select(*fields)


def filter_listings(gold: DataFrame, age: str = "Adult", sex: str = "Female", activity: str = "All") -> DataFrame:
    """Optional exact-equality filters; ``All`` turns one off; null never matches."""
    out = gold
    for column, value in (("attributes_agegroup", age), ("attributes_sex", sex), ("attributes_activitylevel", activity)):
        if value != FILTER_ALL:
            out = out.where(F.col(column) == F.lit(value))
    return out


def facet_values(gold: DataFrame, facets: Sequence[str] = FACETS) -> DataFrame:
    """Distinct non-null values of each facet column: ``facet, value``."""
    stacked = gold.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets])).alias("s")
    ).select("s.facet", "s.value")
    return stacked.where(F.col("value").isNotNull()).distinct()


def listing_kpis(gold: DataFrame) -> DataFrame:
    return kpi_row(
        gold,
        {
            "total_cats": F.count(F.lit(1)),
            "unique_breeds": F.count_distinct(F.col("attributes_breedprimary")),
            "special_needs": F.count_if(F.col("attributes_isspecialneeds")),
            "with_pictures": F.count_if(F.coalesce(F.col("attributes_picturecount"), F.lit(0)) > 0),
        },
    ).select(*[F.col(c).cast("long").alias(c) for c in ["total_cats", "unique_breeds", "special_needs", "with_pictures"]])


def age_group_counts(gold: DataFrame) -> DataFrame:
    return domain_counts(gold, "attributes_agegroup", AGE_GROUP_ORDER, "age_group", "cats")


def sex_split(gold: DataFrame) -> DataFrame:
    shares = group_share(gold, F.coalesce(F.col("attributes_sex"), F.lit(UNKNOWN_SEX)), "sex")
    return shares.select(F.col("value").alias("sex"), F.col("count").alias("cats"), "percentage")


def activity_counts(gold: DataFrame) -> DataFrame:
    return value_counts(gold, "attributes_activitylevel", "activity_level", "cats").select(
        "activity_level", F.col("cats").cast("long")
    )


def top_breeds(gold: DataFrame, k: int = TOP_BREEDS) -> DataFrame:
    return top_values(gold, "attributes_breedprimary", k, "breed", "cats")


def compatibility_rates(gold: DataFrame) -> DataFrame:
    return flag_rates(gold, COMPATIBILITY_FLAGS, "flag")


# Columns the dashboard needs, whatever fields gold was loaded with.
DASHBOARD_COLUMNS = {
    **dict.fromkeys([*FACETS, "attributes_breedprimary"], "string"),
    **dict.fromkeys([*(column for _, column in COMPATIBILITY_FLAGS), "attributes_picturecount"], "int"),
}


def measures_by_filter(gold: DataFrame) -> DataFrame:
    """Every dashboard measure for every setting of the three filters that some listing meets.

    Output: age, sex, activity (a value, or ``All``), measure, item, amount, percentage.
    Measures are those of the unfiltered dashboard: KPIs, age groups, sexes, activity
    levels, top breeds and flag rates. Listings are counted once, per combination of facet
    values and item; all settings are then summed up from these counts. A dashboard column
    that gold lacks counts as null; a flag or picture count that isn't a number as 0."""
    gold = ensure_columns(gold, DASHBOARD_COLUMNS)
    age, sex, activity = (F.col(c) for c in FACETS)
    entry = lambda measure, item, amount=F.lit(1): F.struct(F.lit(measure).alias("measure"), as_col(item).alias("item"), amount.cast("long").alias("amount"))
    is_set = lambda column: number_or_zero(column) > 0
    entries = [
        entry("listing_kpis", F.lit("total_cats")),
        entry("listing_kpis", F.lit("special_needs"), is_set("attributes_isspecialneeds")),
        entry("listing_kpis", F.lit("with_pictures"), is_set("attributes_picturecount")),
        *(entry("listing_age_groups", F.lit(g), F.coalesce(age == g, F.lit(False))) for g in AGE_GROUP_ORDER),
        entry("listing_sex_split", fill_null(sex, UNKNOWN_SEX)),
        entry("listing_activity_counts", activity),
        entry("listing_top_breeds", "attributes_breedprimary"),
        *(entry("listing_flag_rates", F.lit(label), is_set(column)) for label, column in COMPATIBILITY_FLAGS),
    ]
    setting = ["age", "sex", "activity"]
    counts = gold.select(age.alias("age"), sex.alias("sex"), activity.alias("activity"), F.inline(F.array(*entries))).where("item is not null")
    counts = counts.groupBy(*setting, "measure", "item").agg(F.sum("amount").alias("amount"))
    for facet in setting:
        values = F.array_distinct(F.array_compact(F.array(F.lit(FILTER_ALL), facet)))
        counts = counts.withColumn(facet, F.explode(values))
    counts = counts.groupBy(*setting, "measure", "item").agg(F.sum("amount").alias("amount")).checkpoint(eager=True)

    breeds = counts.where("measure = 'listing_top_breeds'")
    place = F.row_number().over(Window.partitionBy(*setting).orderBy(F.desc("amount"), "item"))
    top = breeds.withColumn("place", place).where(F.col("place") <= TOP_BREEDS).drop("place")
    totals = counts.where("item = 'total_cats' and measure = 'listing_kpis'").select(*setting, F.col("amount").alias("total"))
    distinct = totals.join(breeds.groupBy(*setting).agg(F.count(F.lit(1)).alias("breeds")), setting, "left")
    distinct = distinct.select(*setting, F.lit("listing_kpis").alias("measure"), F.lit("unique_breeds").alias("item"), F.coalesce("breeds", F.lit(0)).alias("amount"))
    rows = counts.where("measure != 'listing_top_breeds'").unionByName(top).unionByName(distinct).join(totals, setting)
    share = F.when(F.col("measure").isin("listing_sex_split", "listing_flag_rates"), F.col("amount") * 100.0 / F.col("total"))
    amount = F.when(F.col("measure") != "listing_flag_rates", F.col("amount"))
    return rows.select(*setting, "measure", "item", amount.alias("amount"), share.alias("percentage"))


def parse_updated(gold: DataFrame) -> DataFrame:
    return gold.select("id", "attributes_updateddate", parse_iso_utc_timestamp(F.col("attributes_updateddate")).alias("updated_at"))


def listing_availability(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """When each listing was first and last seen live, and whether it is still offered.

    Output: id, first_seen and last_seen (start times of its first and last run), runs and
    still_listed, which is false once a later complete run lacked the listing. A run is
    complete when its walk ended at a page with records and without a next link, so failed,
    stopped and fallback runs never take a listing away. Records without an id are left out."""
    key = F.struct("started_at", "run_id")
    live = J.with_parsed(listing_run_records(pages, runs).where(F.col("source") == LIVE_SOURCE), "record", "_strata_r")
    seen = live.select(J.get(F.col("_strata_r"), "$.id", "string").alias("id"), key.alias("run")).where("id is not null").distinct()
    complete = _live_flags(pages, runs).join(run_page_bounds(pages, runs), "run_id").where("page_no = end_page and end_page < first_gap and n > 0")
    last_complete = _animal_runs(runs).join(complete.select("run_id"), "run_id", "left_semi").agg(F.max(key)).scalar()
    listings = seen.groupBy("id").agg(F.min("run").alias("first"), F.max("run").alias("last"), F.count(F.lit(1)).alias("runs"))
    gone = F.coalesce(last_complete > F.col("last"), F.lit(False))
    return listings.select("id", F.col("first.started_at").alias("first_seen"), F.col("last.started_at").alias("last_seen"), "runs", (~gone).alias("still_listed"))


def latest_raw_snapshot(records: DataFrame) -> DataFrame:
    """Records of the latest run (by started_at, run_id) that has any:
    ``seq, id, record``."""
    latest = records.agg(F.max(F.struct("started_at", "run_id")).alias("k")).scalar()
    chosen = J.with_parsed(records.where(F.struct("started_at", "run_id") == latest), "record", "_strata_r")
    return chosen.select("seq", J.get(F.col("_strata_r"), "$.id", "string").alias("id"), "record")


def approx_listings_per_age_group(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listing ids per raw ``attributes.ageGroup`` over live records."""
    v = F.col("_strata_r")
    live = J.with_parsed(records.where(F.col("source") == LIVE_SOURCE), "record", "_strata_r").select(
        J.get(v, "$.attributes.ageGroup", "string").alias("age_group"), J.get(v, "$.id", "string").alias("id")
    )
    return live.groupBy("age_group").agg(F.approx_count_distinct("id", rsd).cast("long").alias("listings"))


def load_freshness(runs: DataFrame, pages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per dataset: last load time, its source, age in hours and fresh/stale/missing.

    An animals run is 'mock' when its page 1 is missing or failed, else 'live';
    other datasets are 'live'. When several runs share the last load time,
    'live' wins. Stale means strictly more than 24 hours old.
    """
    bounds = run_page_bounds(pages, runs).select("run_id", (F.col("first_gap") > 1).alias("page1_good"))
    per_run = runs.join(bounds, "run_id", "left").select(
        "dataset",
        "finished_at",
        F.when(F.col("dataset") != "animals", F.lit(True)).otherwise(F.coalesce(F.col("page1_good"), F.lit(False))).alias("is_live"),
    )
    last = per_run.groupBy("dataset").agg(F.max("finished_at").alias("last_loaded"))
    at_last = per_run.join(last, "dataset").where(F.col("finished_at") == F.col("last_loaded"))
    source = at_last.groupBy("dataset").agg(F.max(F.col("is_live").cast("int")).alias("_strata_live"))
    out = last.join(source, "dataset", "left")
    age = (F.unix_micros(as_of_literal(as_of)) - F.unix_micros(F.col("last_loaded"))).cast("double") / 3.6e9
    return out.select(
        "dataset",
        "last_loaded",
        F.when(F.col("last_loaded").isNull(), F.lit(None))
        .when(F.col("_strata_live") == 1, F.lit(LIVE_SOURCE))
        .otherwise(F.lit(FALLBACK_SOURCE))
        .cast("string")
        .alias("source"),
        F.when(F.col("last_loaded").isNotNull(), age).alias("age_hours"),
        F.when(F.col("last_loaded").isNull(), F.lit("missing"))
        .when(age > 24.0, F.lit("stale"))
        .otherwise(F.lit("fresh"))
        .alias("state"),
    )


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _records(spark: SparkSession, base: str) -> DataFrame:
    return listing_run_records(_t(spark, base, "animal_pages"), _t(spark, base, "load_runs"))


def _gold(spark: SparkSession, base: str) -> DataFrame:
    return listings_gold(_records(spark, base))


def _dashboard(spark: SparkSession, base: str) -> DataFrame:
    return filter_listings(_gold(spark, base), FILTER_ALL, FILTER_ALL, FILTER_ALL)


def q_listing_pages_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    return _records(spark, base).select("run_id", "seq", "source", "record")


def q_listings_flatten_select(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(listings_flatten_select(_records(spark, base)), "silver_listings")


def q_listings_daily_load(spark: SparkSession, base: str) -> DataFrame:
    return _gold(spark, base)


def q_listings_filtered(spark: SparkSession, base: str) -> DataFrame:
    return filter_listings(_gold(spark, base), **DEFAULT_FILTERS)


def q_listing_facet_values(spark: SparkSession, base: str) -> DataFrame:
    return facet_values(_gold(spark, base))


def q_listing_kpis(spark: SparkSession, base: str) -> DataFrame:
    return listing_kpis(_dashboard(spark, base))


def q_listing_age_groups(spark: SparkSession, base: str) -> DataFrame:
    return age_group_counts(_dashboard(spark, base))


def q_listing_sex_split(spark: SparkSession, base: str) -> DataFrame:
    return sex_split(_dashboard(spark, base))


def q_listing_activity_counts(spark: SparkSession, base: str) -> DataFrame:
    return activity_counts(_dashboard(spark, base))


def q_listing_top_breeds(spark: SparkSession, base: str) -> DataFrame:
    return top_breeds(_dashboard(spark, base))


def q_listing_flag_rates(spark: SparkSession, base: str) -> DataFrame:
    return compatibility_rates(_dashboard(spark, base))


def q_listings_filter_facets_all(spark: SparkSession, base: str) -> DataFrame:
    return measures_by_filter(_gold(spark, base))


def q_listings_parse_updated(spark: SparkSession, base: str) -> DataFrame:
    return parse_updated(_gold(spark, base))


def q_listing_raw_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return latest_raw_snapshot(_records(spark, base))


def q_listing_availability(spark: SparkSession, base: str) -> DataFrame:
    return listing_availability(_t(spark, base, "animal_pages"), _t(spark, base, "load_runs"))


def q_approx_distinct_listings(spark: SparkSession, base: str) -> DataFrame:
    return approx_listings_per_age_group(_records(spark, base))


def q_load_freshness(spark: SparkSession, base: str) -> DataFrame:
    return load_freshness(_t(spark, base, "load_runs"), _t(spark, base, "animal_pages"))
