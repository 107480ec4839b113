"""Game catalogue: landed API pages -> bronze -> typed silver -> ranked marts.

Bronze tables hold one row per landed record (``id`` landing sequence,
``api_id`` the API's id, ``raw_json``, ``ingested_at``); silver holds one typed
row per API id with a surrogate ``id`` that survives upserts; the marts rank
and number silver rows for the dashboard.

Scale notes: JSON is parsed once per row into a VARIANT; a game id that holds
a large share of bronze rows is reduced by map-side-combined aggregates
(first arrival per key, distinct pairs) before any shuffle; global ranks and
dense ids use range partitioning (:mod:`strata.operators.ordering`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import json as J
from strata.functions.dates import parse_iso_date
from strata.operators.dedupe import first_per_key, last_per_key, rows_where
from strata.operators.keys import assign_ids, max_or_zero, new_keys, upsert
from strata.operators.measures import equal_width_histogram
from strata.operators.ordering import number_by, number_runs, rank_descending
from strata.operators.quality import constraint_report, key_tests
from strata.sources.pages import page_flags, page_offsets, page_records, walk_bounds
from strata.sources.sinks import publish_anew, scratch_folder, write_parquet
from strata.sources.tables import read_table, row_counts

DEFAULT_AS_OF = datetime(2026, 7, 1, tzinfo=timezone.utc)

# Dashboard settings.
RELIABLE_MIN_RATINGS = 100  # ratings_count must be strictly above this
RATING_FLOOR = 4.0  # default minimum-rating filter is max(RATING_FLOOR, lowest rating)
HISTOGRAM_BINS = 20
TOP_PLATFORMS = 15

# What is read of a game's JSON. Variants keep the JSON type of their value.
GAME_FIELDS = (
    "id: variant, name: variant, rating: double, ratings_count: int, released: string, "
    "platforms: array<struct<platform: struct<id: variant>>>"
)
SILVER_GAME_COLUMNS = ["id", "api_id", "name", "rating", "ratings_count", "released", "updated_at"]
TOP_RATED_COLUMNS = ["api_id", "name", "rating", "ratings_count", "released", "rating_rank"]


def as_of_literal(as_of: datetime | None) -> Column:
    """A timestamp literal for load and update times (default 2026-07-01 UTC)."""
    value = as_of or DEFAULT_AS_OF
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value).cast("timestamp")


# ---------------------------------------------------------------------------
# Bronze -> typed rows


def parse_game_rows(bronze: DataFrame) -> DataFrame:
    """Type every bronze game row and name the first reason to reject it.

    Output: ``bronze_id, bronze_api_id, ingested_at, reason, api_id, name,
    name_or_null, rating, ratings_count, released, has_object, integer_id``
    and ``platform_ids``, one per platform element (null where it has no integer id).
    ``reason`` is checked in order: malformed_json (not a JSON object), missing_id (``id``
    absent or null), non_integer_id (``id`` not a JSON integer), null_name
    (``name`` present and null); null when the row is accepted. ``name`` is ''
    when the key is absent; ``released`` accepts yyyy-MM-dd and yyyyMMdd dates.
    """
    parsed = J.with_fields(
        bronze.select(
            F.col("id").alias("bronze_id"), F.col("api_id").alias("bronze_api_id"), "ingested_at", "raw_json"
        ),
        "raw_json",
        GAME_FIELDS,
        "_strata_g",
    )
    game = F.col("_strata_g")
    has_object = game.isNotNull()
    integer_id = J.is_integer(game["id"], "$")
    reason = (
        F.when(~has_object, F.lit("malformed_json"))
        .when(J.is_absent_or_null(game["id"], "$"), F.lit("missing_id"))
        .when(~integer_id, F.lit("non_integer_id"))
        .when(J.is_null_value(game["name"], "$"), F.lit("null_name"))
    )
    # Ids alone: the elements they come from hold far more, and steps store these rows.
    platform_ids = F.transform(game["platforms"], lambda e: J.integer_or_null(e["platform"]["id"], "$"))
    return parsed.select(
        "bronze_id",
        "bronze_api_id",
        "ingested_at",
        reason.alias("reason"),
        F.when(integer_id, J.get(game["id"], "$", "bigint")).alias("api_id"),
        F.when(has_object, J.default_if_absent(game["name"], "$", "string", "")).alias("name"),
        J.get(game["name"], "$", "string").alias("name_or_null"),
        game["rating"].alias("rating"),
        game["ratings_count"].alias("ratings_count"),
        parse_iso_date(game["released"]).alias("released"),
        has_object.alias("has_object"),
        integer_id.alias("integer_id"),
        F.when(integer_id, platform_ids).alias("platform_ids"),
    )


def game_json_quarantine(bronze: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Bronze game rows the silver load rejects: ``id, api_id, reason``.

    ``typed`` may pass rows already typed by :func:`parse_game_rows`."""
    typed = (typed if typed is not None else parse_game_rows(bronze)).select(
        F.col("bronze_id").alias("id"), F.col("bronze_api_id").alias("api_id"), "reason"
    )
    return rows_where(typed, F.col("reason").isNotNull(), ["id", "api_id", "reason"])


def first_accepted_games(bronze: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Accepted rows, one per JSON id: the one with the smallest bronze id."""
    typed = typed if typed is not None else parse_game_rows(bronze)
    return first_per_key(
        typed,
        ["api_id"],
        ["bronze_id"],
        keep=["bronze_id", "name", "rating", "ratings_count", "released"],
        where=F.col("reason").isNull(),
    )


def games_silver_upsert(
    bronze: DataFrame, silver: DataFrame, as_of: datetime | None = None, typed: DataFrame | None = None
) -> DataFrame:
    """Upsert typed bronze games into silver by API id.

    Existing keys keep their surrogate id and take the new values (nulls
    included); new keys get ids continuing from the largest silver id in order
    of their kept bronze id; silver keys absent from bronze are unchanged.
    """
    kept = first_accepted_games(bronze, typed).withColumn("updated_at", as_of_literal(as_of))
    merged = upsert(
        silver,
        kept,
        key="api_id",
        id_col="id",
        value_cols=["name", "rating", "ratings_count", "released", "updated_at"],
        new_order=["bronze_id"],
    )
    return merged.select(*SILVER_GAME_COLUMNS)


def games_silver_rebuild(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Silver games from bronze alone: ids 1, 2, ... in order of kept bronze id."""
    kept = first_accepted_games(bronze)
    numbered = assign_ids(kept, ["bronze_id"], "id")
    return numbered.select(
        "id", "api_id", "name", "rating", "ratings_count", "released", as_of_literal(as_of).alias("updated_at")
    )


def replay_silver_upserts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Final silver after upserting each landing batch (one ``ingested_at``) in
    ascending batch order, starting from ``silver``.

    Equivalent to the batch-by-batch loop: a key's values come from the last
    batch with an accepted row for it (first row by bronze id inside that
    batch) and ``updated_at`` is that batch's time; a key new to silver gets
    its id when its first batch is applied, so new ids follow (first batch,
    kept bronze id). Rows without a batch time form the last batch.
    """
    typed = parse_game_rows(bronze)
    batch_null = F.col("ingested_at").isNull().alias("batch_null")
    per_batch = first_per_key(
        typed.withColumn("batch_null", batch_null),
        ["api_id", "batch_null", "ingested_at"],
        ["bronze_id"],
        keep=["bronze_id", "name", "rating", "ratings_count", "released"],
        where=F.col("reason").isNull(),
    )
    latest = last_per_key(
        per_batch,
        ["api_id"],
        ["batch_null", "ingested_at"],
        keep=["name", "rating", "ratings_count", "released", "ingested_at"],
    ).withColumnRenamed("ingested_at", "updated_at")
    earliest = first_per_key(
        per_batch, ["api_id"], ["batch_null", "ingested_at", "bronze_id"], keep=["batch_null", "ingested_at", "bronze_id"]
    ).select(
        "api_id",
        F.col("batch_null").alias("first_null"),
        F.col("ingested_at").alias("first_batch"),
        F.col("bronze_id").alias("first_bronze_id"),
    )
    updates = latest.join(earliest, "api_id")
    merged = upsert(
        silver,
        updates,
        key="api_id",
        id_col="id",
        value_cols=["name", "rating", "ratings_count", "released", "updated_at"],
        new_order=["first_null", "first_batch", "first_bronze_id"],
    )
    return merged.select(*SILVER_GAME_COLUMNS)


def _typed_dimension(bronze: DataFrame) -> DataFrame:
    """Genres or platforms: accepted rows typed as ``bronze_id, api_id, name, slug``."""
    v = F.col("_strata_v")
    parsed = J.with_parsed(bronze.select(F.col("id").alias("bronze_id"), "raw_json"), "raw_json", "_strata_v")
    ok = J.is_object(F.col("raw_json"), v) & J.is_integer(v, "$.id") & ~J.is_null_value(v, "$.name")
    return parsed.where(ok).select(
        "bronze_id",
        J.get(v, "$.id", "bigint").alias("api_id"),
        J.default_if_absent(v, "$.name", "string", "").alias("name"),
        J.get(v, "$.slug", "string").alias("slug"),
    )


def dimension_silver(bronze: DataFrame) -> DataFrame:
    """Silver genres or platforms: first arrival per API id wins, surrogate ids
    1, 2, ... in order of the kept bronze id. Output ``id, api_id, name, slug``."""
    kept = first_per_key(_typed_dimension(bronze), ["api_id"], ["bronze_id"], keep=["bronze_id", "name", "slug"])
    return assign_ids(kept, ["bronze_id"], "id").select("id", "api_id", "name", "slug")


def _platform_pairs(bronze: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """(game_api_id, platform_api_id) for every platform element of every bronze
    row that is a JSON object with an integer id; repeats kept."""
    typed = typed if typed is not None else parse_game_rows(bronze)
    # The array of platform ids is null unless the row has an integer id. An outer
    # explode filtered on its output keeps the optimizer from pushing an
    # inferred "array not empty" filter below the JSON parse (parsing twice).
    pairs = typed.select(F.col("api_id").alias("game_api_id"), F.explode_outer("platform_ids").alias("platform_api_id"))
    return pairs.where(F.col("platform_api_id").isNotNull())


def game_platform_bridge(bronze: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Distinct game-platform pairs over all bronze rows, repeats and changed
    versions included."""
    return _platform_pairs(bronze, typed).distinct()


def approx_games_per_platform(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct games per platform id straight from bronze (HyperLogLog++,
    combined on the map side, so a hot game or platform costs nothing extra)."""
    return _platform_pairs(bronze).groupBy("platform_api_id").agg(
        F.approx_count_distinct("game_api_id", rsd).cast("long").alias("games")
    )


def catalogue_parquet_export(bronze: DataFrame) -> DataFrame:
    """Stateless typed export of games: one row per JSON id (any one of its rows,
    here the first landed), name null when absent, no surrogate ids."""
    typed = parse_game_rows(bronze)
    kept = first_per_key(
        typed,
        ["api_id"],
        ["bronze_id"],
        keep=["name_or_null", "rating", "ratings_count", "released"],
        where=F.col("integer_id"),
    )
    return kept.select(
        F.col("api_id").alias("id"), F.col("name_or_null").alias("name"), "rating", "ratings_count", "released"
    )


def dimension_parquet_export(bronze: DataFrame) -> DataFrame:
    """Stateless typed export of genres or platforms: ``id, name, slug``, one row per JSON id."""
    v = F.col("_strata_v")
    parsed = J.with_parsed(bronze.select(F.col("id").alias("bronze_id"), "raw_json"), "raw_json", "_strata_v")
    ok = parsed.where(J.is_object(F.col("raw_json"), v) & J.is_integer(v, "$.id")).select(
        "bronze_id",
        J.get(v, "$.id", "bigint").alias("id"),
        J.get(v, "$.name", "string").alias("name"),
        J.get(v, "$.slug", "string").alias("slug"),
    )
    return first_per_key(ok, ["id"], ["bronze_id"], keep=["name", "slug"])


VERSION_VALUES = ["name", "rating", "ratings_count", "released"]


def game_change_history(bronze: DataFrame) -> DataFrame:
    """Every version of each game's values, from all its accepted landings.

    Landings go by ingested_at, then bronze id; those without a time are left out. A
    version ends when a value changes, and one that returns is a new version. Output:
    api_id, version (1, 2, ...), the values, valid_from, valid_to (the next version's
    valid_from, null for the last) and landings, the rows that carried it."""
    accepted = F.col("reason").isNull() & F.col("ingested_at").isNotNull()
    landings = rows_where(parse_game_rows(bronze), accepted, ["api_id", "ingested_at", "bronze_id", *VERSION_VALUES])
    numbered = number_runs(landings, "api_id", ["ingested_at", "bronze_id"], VERSION_VALUES, "version")
    versions = numbered.groupBy("api_id", "version").agg(
        *(F.first(c).alias(c) for c in VERSION_VALUES), F.min("ingested_at").alias("valid_from"), F.count(F.lit(1)).alias("landings")
    )
    versions = versions.checkpoint(eager=True)
    following = versions.select("api_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["api_id", "version"], "left").select(
        "api_id", "version", *VERSION_VALUES, "valid_from", "valid_to", "landings"
    )


# ---------------------------------------------------------------------------
# Marts


def reliable_games(silver: DataFrame) -> DataFrame:
    """The rows the top-rated mart ranks: named, rated above 0, more than 100 ratings."""
    return silver.where(
        F.col("name").isNotNull()
        & (F.col("name") != "")
        & F.col("rating").isNotNull()
        & (F.col("rating") > 0)
        & F.col("ratings_count").isNotNull()
        & (F.col("ratings_count") > RELIABLE_MIN_RATINGS)
    ).select("api_id", "name", "rating", "ratings_count", "released")


def top_rated_games(silver: DataFrame) -> DataFrame:
    """Reliably rated, named games ranked by rating, descending; ties share a rank."""
    return rank_descending(reliable_games(silver), "rating", "rating_rank").select(*TOP_RATED_COLUMNS)


def labelled_members(dimension: DataFrame) -> DataFrame:
    """Dimension members with a name (not null, not '') and a slug (not null)."""
    return dimension.where(F.col("name").isNotNull() & (F.col("name") != "") & F.col("slug").isNotNull())


def labelled_summary(dimension: DataFrame, rank_name: str) -> DataFrame:
    """Labelled members numbered by name in binary order, ties by api_id."""
    kept = labelled_members(dimension)
    return number_by(kept.select("api_id", "name", "slug"), ["name", "api_id"], rank_name).select(
        "api_id", "name", "slug", rank_name
    )


def platform_popularity(platforms: DataFrame, bridge: DataFrame) -> DataFrame:
    """Games per silver platform through the bridge (0 when none), ranked by
    that count, descending. Pairs are counted before the join."""
    counts = bridge.groupBy("platform_api_id").agg(F.count(F.lit(1)).alias("game_count"))
    joined = platforms.join(counts, platforms["api_id"] == counts["platform_api_id"], "left").select(
        "api_id", "name", "slug", F.coalesce(F.col("game_count"), F.lit(0)).cast("long").alias("game_count")
    )
    return rank_descending(joined, "game_count", "popularity_rank").select(
        "api_id", "name", "slug", "game_count", "popularity_rank"
    )


def top_platforms(popularity: DataFrame, k: int = TOP_PLATFORMS) -> DataFrame:
    """The k platforms with the most games, ties by api_id (a top-k, not a sort)."""
    return popularity.orderBy(F.col("game_count").desc(), F.col("api_id").asc()).limit(k).select(
        "api_id", "name", "game_count"
    )


def catalogue_kpis(top_rated: DataFrame, genres: DataFrame, platforms: DataFrame) -> DataFrame:
    """One row: rows of the three marts (0 when empty)."""
    counts = (
        top_rated.select(F.lit("games").alias("k"))
        .unionByName(genres.select(F.lit("genres").alias("k")))
        .unionByName(platforms.select(F.lit("platforms").alias("k")))
    )
    wide = counts.groupBy().pivot("k", ["games", "genres", "platforms"]).agg(F.count(F.lit(1)))
    return wide.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["games", "genres", "platforms"]])


def rating_filter(top_rated: DataFrame, threshold: float | None = None, ratings: DataFrame | None = None) -> DataFrame:
    """Rows with rating >= threshold; by default max(4.0, lowest rating, 0.0 when empty).
    Ranks are not recomputed. ``ratings`` may give the mart's rows before ranking,
    which is all the default threshold needs."""
    if threshold is None:
        source = ratings if ratings is not None else top_rated
        lo = F.coalesce(source.agg(F.min("rating")).scalar(), F.lit(0.0))
        t = F.greatest(F.lit(RATING_FLOOR), lo)
    else:
        t = F.lit(float(threshold))
    return top_rated.where(F.col("rating") >= t)


def rating_histogram(top_rated: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Ratings of the mart over equal-width bins; range [0, 5] when empty."""
    return equal_width_histogram(top_rated, "rating", bins, 0.0, 5.0, "games")


def mart_key_tests(top_rated: DataFrame, key: str = "api_id") -> DataFrame:
    """Unique and not-null tests on the mart's key; failing values only."""
    return key_tests(top_rated, key).select("test", F.col("value").cast("long").alias("value"), "occurrences")


def silver_constraint_report(bronze: DataFrame) -> DataFrame:
    """Violations of not-null api_id, not-null name and unique api_id among the
    typed game rows (one per bronze row)."""
    typed = parse_game_rows(bronze).select(
        "api_id", F.when(F.col("has_object"), F.col("name")).alias("name")
    )
    return constraint_report(typed, not_null=["api_id", "name"], unique=["api_id"])


# ---------------------------------------------------------------------------
# Landing


def game_runs(runs: DataFrame) -> DataFrame:
    """Finished games runs: ``run_id, started_at, finished_at, max_records``."""
    return _game_runs(runs)


def _game_runs(runs: DataFrame) -> DataFrame:
    return runs.where((F.col("dataset") == "games") & F.col("finished_at").isNotNull()).select(
        "run_id", "started_at", "finished_at", "max_records"
    )


def landed_game_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Records each finished games run fetched, in arrival order, with run times.

    A run yields nothing unless its walk from page 1 reaches a last page
    (no next link) through good pages only; the run's cap keeps its first
    ``max_records`` records. Output: ``run_id, started_at, finished_at,
    page_no, pos, game_id, record``.
    """
    game_runs = _game_runs(runs)
    run_pages = pages.join(game_runs.select("run_id"), "run_id", "left_semi")
    flags = page_flags(run_pages, "$.results", "$.next", ["run_id"])
    bounds = walk_bounds(flags, game_runs)
    complete = bounds.where(F.col("end_page").isNotNull() & (F.col("end_page") < F.col("first_gap")))
    walked = flags.join(complete.select("run_id", "end_page"), "run_id").where(
        (F.col("page_no") >= 1) & (F.col("page_no") <= F.col("end_page"))
    )
    offsets = page_offsets(walked.select("run_id", "page_no", "page_id", "n"), ["run_id"])
    offsets = offsets.join(game_runs, "run_id").where(
        F.col("max_records").isNull() | (F.col("offset") < F.col("max_records"))
    )
    records = page_records(
        run_pages, offsets.select("run_id", "page_no", "page_id", "offset", "max_records", "started_at", "finished_at"), "results", ["run_id"]
    )
    records = records.where(F.col("max_records").isNull() | (F.col("seq") <= F.col("max_records")))
    records = J.with_parsed(records, "record", "_strata_r")
    return records.select(
        "run_id",
        "started_at",
        "finished_at",
        "page_no",
        "pos",
        J.integer_or_null(F.col("_strata_r"), "$.id").alias("game_id"),
        "record",
    )


def land_game_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, page_no, pos, game_id, record`` for every kept record."""
    return landed_game_records(pages, runs).select("run_id", "page_no", "pos", "game_id", "record")


def append_new_games(pages: DataFrame, runs: DataFrame, bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Bronze rows to append: landed records whose game id is not stored yet.

    All runs form one batch in arrival order; repeats inside the batch are all
    appended. Ids continue from the largest bronze id.
    """
    return append_landed(landed_game_records(pages, runs), bronze, as_of).drop("run_id")


def append_landed(landed: DataFrame, bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """:func:`append_new_games` over records already taken from the pages. Output adds ``run_id``."""
    batch = landed.where(F.col("game_id").isNotNull())
    fresh = new_keys(batch, bronze, "game_id", "api_id")
    numbered = assign_ids(fresh, ["started_at", "run_id", "page_no", "pos"], "id", max_or_zero(bronze, "id"))
    return numbered.select(
        "id", F.col("game_id").alias("api_id"), F.col("record").alias("raw_json"), as_of_literal(as_of).alias("ingested_at"), "run_id"
    )


def land_in_run_order(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Bronze rows appended when the landed runs go one at a time in
    (started_at, run_id) order, each skipping ids stored before it.

    Equivalent to the loop: a game id not stored yet is appended, with all its
    repeats, by the first run (in run order) that carries it, and by no later
    run. The first run per id is an aggregate, so a hot id costs one row per
    task. Ids continue from the largest stored id. Output adds ``run_id``.
    """
    batch = landed.where(F.col("game_id").isNotNull())
    fresh = new_keys(batch, stored, "game_id", "api_id")
    run_key = F.struct(F.col("started_at"), F.col("run_id"))
    first = fresh.groupBy("game_id").agg(F.min(run_key).alias("_strata_first"))
    owned = fresh.join(first, "game_id").where(run_key == F.col("_strata_first"))
    numbered = assign_ids(owned, ["started_at", "run_id", "page_no", "pos"], "id", max_or_zero(stored, "id"))
    return numbered.select(
        "id",
        F.col("game_id").alias("api_id"),
        F.col("record").alias("raw_json"),
        F.col("finished_at").alias("ingested_at"),
        "run_id",
    )


def replay_bronze_landing(pages: DataFrame, runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Bronze rows appended when runs land one at a time in (started_at, run_id)
    order, each run skipping ids stored before it."""
    return land_in_run_order(landed_game_records(pages, runs), bronze).drop("run_id")


def landing_report(landed: DataFrame, appended: DataFrame, runs: DataFrame) -> DataFrame:
    """Records each finished games run landed, inserted into bronze and skipped.
    ``appended`` has the inserted rows with their run."""
    count = lambda df, name: df.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
    report = _game_runs(runs).select("run_id").join(count(landed, "landed"), "run_id", "left").join(count(appended, "inserted"), "run_id", "left")
    report = report.fillna(0, ["landed", "inserted"])
    return report.select("run_id", "landed", "inserted", (F.col("landed") - F.col("inserted")).alias("skipped"))


def load_bronze(
    pages: DataFrame,
    runs: DataFrame,
    bronze: DataFrame,
    path: str,
    choose: Callable[[DataFrame, DataFrame], DataFrame] = land_in_run_order,
) -> tuple[DataFrame, DataFrame]:
    """Append what the finished games runs land to the bronze table at ``path``, as a
    partition of its own, and write the load's report, one row per run, to ``<path>_loads``.

    ``bronze`` has the rows stored so far. ``choose`` takes the landed records and those
    rows, and returns what to append: run after run, or all at once (:func:`append_landed`).
    Returns the appended rows and the report, as stored."""
    spark, load = pages.sparkSession, f"load={uuid.uuid4().hex}"
    # The choice and the report both read the records: walk the pages once.
    landed = landed_game_records(pages, runs).checkpoint(eager=True)
    write_parquet(choose(landed, bronze), f"{path}/{load}")
    appended = spark.read.parquet(f"{path}/{load}")
    write_parquet(landing_report(landed, appended, runs), f"{path}_loads/{load}")
    return appended.drop("run_id"), spark.read.parquet(f"{path}_loads/{load}")


# ---------------------------------------------------------------------------
# Queries over a folder of tables


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def q_game_json_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(game_json_quarantine(_t(spark, base, "bronze_games")), "silver_rejected_games")


def q_games_silver_upsert(spark: SparkSession, base: str) -> DataFrame:
    q_game_json_quarantine(spark, base)
    return publish_anew(games_silver_upsert(_t(spark, base, "bronze_games"), _t(spark, base, "silver_games")), "silver_games")


def q_games_silver_rebuild(spark: SparkSession, base: str) -> DataFrame:
    q_game_json_quarantine(spark, base)
    return publish_anew(games_silver_rebuild(_t(spark, base, "bronze_games")), "silver_games")


def q_replay_silver_upserts(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(replay_silver_upserts(_t(spark, base, "bronze_games"), _t(spark, base, "silver_games")), "silver_games")


def q_game_change_history(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(game_change_history(_t(spark, base, "bronze_games")), "silver_game_history")


def q_genres_silver(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(dimension_silver(_t(spark, base, "bronze_genres")), "silver_genres")


def q_platforms_silver(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(dimension_silver(_t(spark, base, "bronze_platforms")), "silver_platforms")


def q_game_platform_bridge(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(game_platform_bridge(_t(spark, base, "bronze_games")), "silver_game_platforms")


def q_silver_constraint_report(spark: SparkSession, base: str) -> DataFrame:
    return silver_constraint_report(_t(spark, base, "bronze_games"))


def q_top_rated_games(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(top_rated_games(_t(spark, base, "silver_games")), "gold_top_rated_games")


def q_mart_key_tests(spark: SparkSession, base: str) -> DataFrame:
    return mart_key_tests(q_top_rated_games(spark, base))


def q_genre_summary(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(labelled_summary(q_genres_silver(spark, base), "genre_rank"), "gold_genre_summary")


def q_platform_summary(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(labelled_summary(q_platforms_silver(spark, base), "platform_rank"), "gold_platform_summary")


def q_platform_popularity(spark: SparkSession, base: str) -> DataFrame:
    return publish_anew(platform_popularity(q_platforms_silver(spark, base), q_game_platform_bridge(spark, base)), "gold_platform_game_counts")


def q_top_platforms_by_games(spark: SparkSession, base: str) -> DataFrame:
    return top_platforms(q_platform_popularity(spark, base))


def q_catalogue_kpis(spark: SparkSession, base: str) -> DataFrame:
    # Ranking and numbering add no rows, so the counts are taken before them.
    return catalogue_kpis(
        reliable_games(_t(spark, base, "silver_games")),
        labelled_members(q_genres_silver(spark, base)),
        labelled_members(q_platforms_silver(spark, base)),
    )


def q_rating_filter_default(spark: SparkSession, base: str) -> DataFrame:
    silver = _t(spark, base, "silver_games")
    return rating_filter(top_rated_games(silver), ratings=reliable_games(silver))


def q_rating_filter_threshold(spark: SparkSession, base: str, threshold: float = 3.5) -> DataFrame:
    return rating_filter(top_rated_games(_t(spark, base, "silver_games")), threshold)


def _load(spark: SparkSession, base: str, choose: Callable[[DataFrame, DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """A load into a new bronze folder beside the stored table."""
    path = f"{scratch_folder(spark, 'bronze-load')}/bronze_games"
    return load_bronze(*(_t(spark, base, n) for n in ("game_pages", "load_runs", "bronze_games")), path, choose)


def q_bronze_load_report(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, land_in_run_order)[1]


def q_rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    # The histogram needs the mart's ratings only, not their ranks.
    return rating_histogram(reliable_games(_t(spark, base, "silver_games")))


def q_land_game_pages(spark: SparkSession, base: str) -> DataFrame:
    return land_game_pages(_t(spark, base, "game_pages"), _t(spark, base, "load_runs"))


def q_append_new_games(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, append_landed)[0]


def q_replay_bronze_landing(spark: SparkSession, base: str) -> DataFrame:
    return _load(spark, base, land_in_run_order)[0]


def q_catalogue_parquet_export(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_parquet_export(_t(spark, base, "bronze_games"))


def q_approx_distinct_games_per_platform(spark: SparkSession, base: str) -> DataFrame:
    return approx_games_per_platform(_t(spark, base, "bronze_games"))


def q_layer_row_counts(spark: SparkSession, base: str) -> DataFrame:
    names = ["bronze_games", "bronze_genres", "bronze_platforms", "silver_games", "game_pages"]
    return row_counts({n: read_table(spark, base, n) for n in names})
