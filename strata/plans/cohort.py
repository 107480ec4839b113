"""Care cohort: children's-care return tables -> cleaned tables -> cohort measures.

Cleaning is driven by the columns a table has: a leftover ``index`` column is
dropped, every known date column gets a parsed ``<column>_dt`` companion,
``ETHNIC`` codes map to groups and ``DOB`` yields an age and an age band at
the collection end. Lenient cleaning turns bad values into nulls; strict
cleaning fails the job, naming the column.

Every measure is an aggregate over the cleaned rows (counts combine on the
map side), with percentages taken against a scalar subquery or a window over
the already-aggregated counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import (
    age_band,
    age_years,
    business_days,
    days_between,
    dmy_date_is_bad,
    parse_dmy_date,
    parse_dmy_date_strict,
)
from strata.functions.values import lookup
from strata.operators.dedupe import first_per_key, last_per_key
from strata.operators.intervals import in_force
from strata.operators.measures import common_keys, count_of_counts, group_share, overlap_share, share_within
from strata.sources.sinks import publish_anew
from strata.sources.tables import read_table, table_inventory

CARE_TABLES = ["cla_header", "cla_episodes", "cla_missing"]

# Columns that hold day/month/year dates wherever they appear.
DATE_COLUMNS = [
    "DOB",
    "DATE_INT",
    "DATE_MATCH",
    "DECOM",
    "DEC",
    "MC_DOB",
    "MIS_START",
    "MIS_END",
    "DATE_PLACED",
    "DATE_PLACED_CEASED",
    "DATE_PERM",
    "REVIEW",
    "DUC",
]

# Ethnicity codes of the return and the group each belongs to.
ETHNIC_GROUPS = {
    "WBRI": "White",
    "WIRI": "White",
    "WIRT": "White",
    "WROM": "White",
    "WOTH": "White",
    "MWBC": "Mixed",
    "MWBA": "Mixed",
    "MWAS": "Mixed",
    "MOTH": "Mixed",
    "AIND": "Asian",
    "APKN": "Asian",
    "ABAN": "Asian",
    "AOTH": "Asian",
    "BCRB": "Black",
    "BAFR": "Black",
    "BOTH": "Black",
    "CHNE": "Chinese",
    "OOTH": "Other",
    "REFU": "Refused",
    "NOBT": "Not Obtained",
}

# Ages are taken at the end of the collection year.
COLLECTION_END = date(2014, 3, 31)

# Age bands: an age below each cut point gets the label at the same position.
AGE_CUT_POINTS = [1, 5, 10, 16]
AGE_LABELS = [
    "a) Under 1 year",
    "b) 1 to 4 years",
    "c) 5 to 9 years",
    "d) 10 to 16 years",
    "e) 16 years and over",
]
AGE_ERROR_LABEL = "f) Age error"

# Measure labels, as the cohort report names them.
MEASURE_ETHNICITY = "Header - Ethnicities"
MEASURE_AGE_BAND = "Header - Age Buckets"
MEASURE_START_YEAR = "Measures starting per year"
MEASURE_PLACEMENTS = "Placements in a year"
MEASURE_OVERLAP = "CYP with episodes who have been missing"
MEASURE_EPISODES = "Number of Epsiodes"

DEFAULT_PLACE_CODES = ["U1", "U2", "U3"]


def clean_table(df: DataFrame, collection_end: date = COLLECTION_END, strict: bool = False) -> DataFrame:
    """Clean one care table according to the columns it has (one projection)."""
    cols = [F.col(c) for c in df.columns if c != "index"]
    for c in df.columns:
        if c in DATE_COLUMNS:
            parsed = parse_dmy_date_strict(F.col(c), c) if strict else parse_dmy_date(F.col(c))
            cols.append(parsed.alias(f"{c}_dt"))
    if "ETHNIC" in df.columns:
        group = lookup(F.col("ETHNIC"), ETHNIC_GROUPS)
        if strict:
            group = F.when(
                group.isNull(), F.raise_error(F.concat(F.lit("unknown ethnic code: "), F.coalesce(F.col("ETHNIC"), F.lit("null"))))
            ).otherwise(group).cast("string")
        cols.append(group.alias("ETHNICITY"))
    if "DOB" in df.columns:
        dob = parse_dmy_date_strict(F.col("DOB"), "DOB") if strict else parse_dmy_date(F.col("DOB"))
        age = age_years(dob, F.lit(collection_end))
        cols.append(age.alias("AGE"))
        cols.append(age_band(age, AGE_CUT_POINTS, AGE_LABELS, AGE_ERROR_LABEL).alias("AGE_BUCKETS"))
    return df.select(*cols)


def date_validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and date column, rows whose text is present but not a real
    day/month/year date. One aggregate per table, zero counts included."""
    parts = []
    for name, df in tables.items():
        present = [c for c in df.columns if c in DATE_COLUMNS]
        if not present:
            continue
        counts = df.agg(*[F.count_if(dmy_date_is_bad(F.col(c))).alias(c) for c in present])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("n")) for c in present]))
        parts.append(
            counts.select(stacked.alias("s")).select(
                F.lit(name).alias("table_name"), F.col("s.c").alias("column_name"), F.col("s.n").cast("long").alias("bad_values")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ethnic_code_validation(header: DataFrame) -> DataFrame:
    """ETHNIC values (null included) that are not a known code, with row counts."""
    known = list(ETHNIC_GROUPS)
    unknown = header.where(F.col("ETHNIC").isNull() | ~F.col("ETHNIC").isin(known))
    return unknown.groupBy(F.col("ETHNIC").alias("ethnic")).agg(F.count(F.lit(1)).alias("header_rows"))


def episodes_by_place_codes(episodes: DataFrame, codes: Sequence[str] = DEFAULT_PLACE_CODES) -> DataFrame:
    """Episodes whose placement code equals one of ``codes`` exactly."""
    return episodes.where(F.col("PLACE").isin(list(codes)))


def preview(df: DataFrame, n: int = 10, sex: str = "1") -> DataFrame:
    """A few rows with ``SEX`` equal to the given code, in no particular order."""
    return df.where(F.col("SEX") == F.lit(sex)).limit(n)


def header_by_ethnicity(header: DataFrame) -> DataFrame:
    return group_share(clean_table(header), "ETHNICITY", MEASURE_ETHNICITY)


def header_by_age_band(header: DataFrame) -> DataFrame:
    return group_share(clean_table(header), "AGE_BUCKETS", MEASURE_AGE_BAND)


def episodes_starting_per_year(episodes: DataFrame) -> DataFrame:
    return group_share(clean_table(episodes), F.year("DECOM_dt"), MEASURE_START_YEAR)


def placements_by_year(episodes: DataFrame) -> DataFrame:
    shares = share_within(clean_table(episodes), F.year("DECOM_dt"), F.col("PLACE"), MEASURE_PLACEMENTS)
    return shares.select(F.col("within").cast("int").alias("year"), "measure", "value", "count", "percentage")


def episodes_missing_overlap(episodes: DataFrame, missing: DataFrame) -> DataFrame:
    return overlap_share(episodes, missing, "CHILD", MEASURE_OVERLAP)


def children_on_both(episodes: DataFrame, missing: DataFrame) -> DataFrame:
    return common_keys(episodes, missing, "CHILD")


def episodes_per_child(episodes: DataFrame) -> DataFrame:
    return count_of_counts(episodes, "CHILD", MEASURE_EPISODES).select(
        F.col("kind").alias("event_type"), "events", F.col("entities").alias("children")
    )


def missing_durations(missing: DataFrame) -> DataFrame:
    """Missing spells with parsed dates, calendar days and business days."""
    start = parse_dmy_date(F.col("MIS_START"))
    end = parse_dmy_date(F.col("MIS_END"))
    return missing.select(
        "index",
        "CHILD",
        start.alias("MIS_START_dt"),
        end.alias("MIS_END_dt"),
        days_between(start, end).alias("days"),
        business_days(start, end).alias("MISSING_DURATION"),
    )


def missing_duration_summary(missing: DataFrame) -> DataFrame:
    """Count and percentage of missing spells per business-day length; spells without a
    length are left out."""
    shares = group_share(missing_durations(missing), "MISSING_DURATION", "missing_duration")
    return shares.select(F.col("value").cast("int").alias("MISSING_DURATION"), "count", "percentage")


def missing_spell_placements(missing: DataFrame, episodes: DataFrame) -> DataFrame:
    """The episode, and so the placement, that each missing spell started from.

    An episode is in force from its start to the day before its end. Of several, the one
    that started last counts, then the greatest index. Spells without a start date or an
    episode in force have nulls; every spell has one row."""
    spells = missing.select("index", "CHILD", parse_dmy_date("MIS_START").alias("MIS_START_dt"))
    spans = episodes.select(F.col("CHILD").alias("key"), parse_dmy_date("DECOM").alias("day"), parse_dmy_date("DEC").alias("end"), F.col("index").alias("id"))
    found = in_force(spells.select(F.col("CHILD").alias("key"), F.col("MIS_START_dt").alias("day"), F.col("index").alias("id")), spans)
    matched = spells.join(found.select(F.col("point").alias("index"), F.col("interval").alias("episode_index")), "index", "left")
    places = episodes.select(F.col("index").alias("episode_index"), "PLACE")
    return matched.join(places, "episode_index", "left").select("index", "CHILD", "MIS_START_dt", "episode_index", "PLACE")


def looked_after_at_year_end(episodes: DataFrame, header: DataFrame, collection_end: date = COLLECTION_END) -> DataFrame:
    """Children looked after at each year's end (the day and month of ``collection_end``),
    up to that date: year, age_band, place, children.

    A child counts once a year, by its latest episode in force that day (by start, then
    index). The age is taken that day from the birth date in the child's first header row.
    Each episode is paired with the year ends it covers, and no others."""
    start, end = parse_dmy_date("DECOM"), parse_dmy_date("DEC")
    spans = episodes.select("CHILD", "PLACE", "index", start.alias("start"), F.least(F.date_sub(end, 1), F.lit(collection_end)).alias("last"))
    year_end = lambda year: F.make_date(year, F.lit(collection_end.month), F.lit(collection_end.day))
    first = F.year("start") + (year_end(F.year("start")) < F.col("start")).cast("int")
    final = F.year("last") - (year_end(F.year("last")) > F.col("last")).cast("int")
    years = F.when(first <= final, F.sequence(first, final))
    covered = spans.where("start is not null").select("CHILD", "PLACE", "index", "start", F.explode(years).alias("year"))
    latest = last_per_key(covered, ["CHILD", "year"], ["start", "index"], keep=["PLACE"])
    born = first_per_key(header.select("CHILD", "index", parse_dmy_date("DOB").alias("DOB_dt")), ["CHILD"], ["index"], keep=["DOB_dt"])
    band = age_band(age_years("DOB_dt", year_end(F.col("year"))), AGE_CUT_POINTS, AGE_LABELS, AGE_ERROR_LABEL)
    counted = latest.join(born, "CHILD", "left").groupBy("year", band.alias("age_band"), F.col("PLACE").alias("place"))
    return counted.agg(F.count(F.lit(1)).alias("children"))


def clean_missing(missing: DataFrame) -> DataFrame:
    """Missing spells, cleaned, with their length in business days."""
    return clean_table(missing).withColumn("MISSING_DURATION", business_days("MIS_START_dt", "MIS_END_dt"))


def cohort_measures(header: DataFrame, episodes: DataFrame, missing: DataFrame) -> DataFrame:
    """All cohort measures as one long table: ``measure, year, value, count, percentage``."""
    no_year = F.lit(None).cast("int").alias("year")
    cols = ["measure", "year", "value", "count", "percentage"]
    simple = (
        header_by_ethnicity(header)
        .unionByName(header_by_age_band(header))
        .unionByName(episodes_starting_per_year(episodes))
        .unionByName(episodes_missing_overlap(episodes, missing))
        .select("measure", no_year, "value", "count", "percentage")
    )
    placements = placements_by_year(episodes).select(*cols)
    per_child = episodes_per_child(episodes).select(
        F.col("event_type").alias("measure"),
        no_year,
        F.col("events").cast("string").alias("value"),
        F.col("children").alias("count"),
        F.lit(None).cast("double").alias("percentage"),
    )
    return simple.unionByName(placements).unionByName(per_child)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def q_cohort_table_inventory(spark: SparkSession, base: str) -> DataFrame:
    return table_inventory({n: _t(spark, base, n) for n in CARE_TABLES})


def q_cohort_clean_header(spark: SparkSession, base: str) -> DataFrame:
    return clean_table(_t(spark, base, "cla_header"))


def q_cohort_clean_episodes(spark: SparkSession, base: str) -> DataFrame:
    return clean_table(_t(spark, base, "cla_episodes"))


def q_cohort_clean_missing(spark: SparkSession, base: str) -> DataFrame:
    return clean_table(_t(spark, base, "cla_missing"))


def q_date_validation_report(spark: SparkSession, base: str) -> DataFrame:
    return date_validation_report({n: _t(spark, base, n) for n in CARE_TABLES})


def q_ethnic_code_validation(spark: SparkSession, base: str) -> DataFrame:
    return ethnic_code_validation(_t(spark, base, "cla_header"))


def q_episodes_by_place_codes(spark: SparkSession, base: str) -> DataFrame:
    return episodes_by_place_codes(_t(spark, base, "cla_episodes"))


def q_preview_rows(spark: SparkSession, base: str) -> DataFrame:
    return preview(_t(spark, base, "cla_header"))


def q_header_by_ethnicity(spark: SparkSession, base: str) -> DataFrame:
    return header_by_ethnicity(_t(spark, base, "cla_header"))


def q_header_by_age_band(spark: SparkSession, base: str) -> DataFrame:
    return header_by_age_band(_t(spark, base, "cla_header"))


def q_missing_business_days(spark: SparkSession, base: str) -> DataFrame:
    return missing_durations(_t(spark, base, "cla_missing")).select(
        "index", "CHILD", "MIS_START_dt", "MIS_END_dt", "MISSING_DURATION"
    )


def q_missing_duration_summary(spark: SparkSession, base: str) -> DataFrame:
    return missing_duration_summary(_t(spark, base, "cla_missing"))


def q_missing_elapsed_days(spark: SparkSession, base: str) -> DataFrame:
    return missing_durations(_t(spark, base, "cla_missing")).select("index", "CHILD", "days")


def q_missing_spell_placements(spark: SparkSession, base: str) -> DataFrame:
    return missing_spell_placements(_t(spark, base, "cla_missing"), _t(spark, base, "cla_episodes"))


def q_looked_after_at_year_end(spark: SparkSession, base: str) -> DataFrame:
    return looked_after_at_year_end(_t(spark, base, "cla_episodes"), _t(spark, base, "cla_header"))


def q_episodes_per_child(spark: SparkSession, base: str) -> DataFrame:
    return episodes_per_child(_t(spark, base, "cla_episodes"))


def q_episodes_starting_per_year(spark: SparkSession, base: str) -> DataFrame:
    return episodes_starting_per_year(_t(spark, base, "cla_episodes"))


def q_placements_by_year(spark: SparkSession, base: str) -> DataFrame:
    return placements_by_year(_t(spark, base, "cla_episodes"))


def q_episodes_missing_overlap(spark: SparkSession, base: str) -> DataFrame:
    return episodes_missing_overlap(_t(spark, base, "cla_episodes"), _t(spark, base, "cla_missing"))


def q_children_on_both(spark: SparkSession, base: str) -> DataFrame:
    return children_on_both(_t(spark, base, "cla_episodes"), _t(spark, base, "cla_missing"))


def q_cohort_measures(spark: SparkSession, base: str) -> DataFrame:
    """All measures; the cleaned missing spells with their durations are published too."""
    missing = publish_anew(clean_missing(_t(spark, base, "cla_missing")), "silver_missing_spells")
    return cohort_measures(_t(spark, base, "cla_header"), _t(spark, base, "cla_episodes"), missing)
