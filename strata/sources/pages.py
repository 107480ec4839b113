"""Landed API pages: from one row per fetched page to ordered records.

A load run fetches pages 1, 2, 3, ... and follows the envelope's "next" link.
What a run yields depends on how far its walk got: a page may be missing, may
have failed (non-200 status, or a body that is not a JSON object), or may be
the last one (no "next"). The walk is computed with joins and aggregates over
a page-level table (one small row per page, bodies dropped), so no step
gathers a whole run into one task, however large a run is:

* the first gap of a run is the smallest page number p >= 1 that is not a good
  page: ``p = 1`` or ``p = q + 1`` for a good page q (an anti join), minimum per run;
* the end of a run is the smallest good page number without a "next";
* record positions within a run come from a two-level running total of page
  sizes (per bucket of pages, then inside each bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import json as J
from strata.operators.dedupe import first_per_key


def page_flags(pages: DataFrame, records_path: str, next_path: str, keys: list[str]) -> DataFrame:
    """One row per page, body dropped: ``*keys, page_no, page_id, good, last, n``.

    ``good``: status 200 and a JSON-object body. ``last``: good and the next
    link is absent or null. ``n``: number of records (0 when the array is absent).
    A page landed twice (same ``page_id``) counts once; when a page number
    was landed twice, the first landed copy wins.
    """
    parsed = J.with_parsed(pages.select(*keys, "page_id", "page_no", "status", "body"), "body", "_strata_v")
    good = (F.col("status") == 200) & J.is_object(F.col("body"), F.col("_strata_v"))
    flags = parsed.select(
        *keys,
        "page_id",
        "page_no",
        good.alias("good"),
        (good & J.is_absent_or_null(F.col("_strata_v"), next_path)).alias("last"),
        F.when(good, F.coalesce(F.size(J.elements(F.col("_strata_v"), records_path)), F.lit(0))).otherwise(F.lit(0)).alias("n"),
    )
    return first_per_key(flags, [*keys, "page_no"], ["page_id"], keep=["page_id", "good", "last", "n"])


def walk_bounds(flags: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: ``run_id, first_gap, end_page``.

    ``first_gap`` is the smallest page number >= 1 that is missing or not good
    (the walk cannot pass it); ``end_page`` the smallest good page without a
    next link (null when none). Both come out of one aggregation over the gap
    candidates and the last pages.
    """
    good = flags.where(F.col("good") & (F.col("page_no") >= 1)).select("run_id", "page_no")
    after_good = good.select("run_id", (F.col("page_no") + 1).alias("page_no"))
    first = runs.select("run_id", F.lit(1).alias("page_no"))
    gaps = after_good.unionByName(first).join(good, ["run_id", "page_no"], "left_anti").select(
        "run_id", "page_no", F.lit(True).alias("_strata_gap")
    )
    ends = flags.where(F.col("last") & (F.col("page_no") >= 1)).select(
        "run_id", "page_no", F.lit(False).alias("_strata_gap")
    )
    bounds = gaps.unionByName(ends).groupBy("run_id").agg(
        F.min(F.when(F.col("_strata_gap"), F.col("page_no"))).alias("first_gap"),
        F.min(F.when(~F.col("_strata_gap"), F.col("page_no"))).alias("end_page"),
    )
    return runs.select("run_id").join(bounds, "run_id", "left")


# Pages per bucket in the two-level running total of page sizes.
PAGE_BUCKET = 1024


def page_offsets(flags: DataFrame, keys: list[str], bucket: int = PAGE_BUCKET) -> DataFrame:
    """Records before each page within its group of ``keys``, in page order.

    A two-level running total: pages are grouped in buckets of ``bucket``
    consecutive page numbers; a window over the bucket totals of a group (one
    row per bucket) gives each bucket's start, and a window inside each
    (group, bucket) gives the rest. No window holds more than ``bucket`` pages
    or one row per bucket, however many pages a run has.
    """
    b = F.floor(F.col("page_no") / F.lit(bucket)).alias("_strata_bucket")
    pages = flags.select("*", b)
    totals = pages.groupBy(*keys, "_strata_bucket").agg(F.sum("n").alias("_strata_bn"))
    runs_before = Window.partitionBy(*keys).orderBy("_strata_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_strata_bucket", F.coalesce(F.sum("_strata_bn").over(runs_before), F.lit(0)).alias("_strata_start"))
    in_bucket = Window.partitionBy(*keys, "_strata_bucket").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    local = pages.withColumn("_strata_local", F.coalesce(F.sum("n").over(in_bucket), F.lit(0)))
    carried = [c for c in flags.columns if c not in (*keys, "page_no", "n")]
    return local.join(starts, [*keys, "_strata_bucket"], "left").select(
        *keys, "page_no", *carried, "n", (F.col("_strata_start") + F.col("_strata_local")).cast("long").alias("offset")
    )


def _element(records_field: str, i: Column) -> Column:
    return F.coalesce(F.to_json(F.get(J.elements(J.parse("body"), f"$.{records_field}"), i)), F.lit("null"))


def page_records(pages: DataFrame, chosen: DataFrame, records_field: str, keys: list[str]) -> DataFrame:
    """Explode the records of the chosen pages.

    ``chosen`` has ``*keys, page_no, page_id, offset`` (plus any extra columns,
    carried along); bodies are fetched by the unique ``page_id``. Output: the
    chosen columns plus ``pos`` (1-based index in the page), ``seq`` (offset +
    pos) and ``record``, the record's JSON text as landed (numbers keep their
    written form, e.g. ``5.0``).
    """
    joined = chosen.join(pages.select("page_id", "body"), "page_id", "inner")
    extra = [c for c in chosen.columns if c not in (*keys, "page_no", "page_id")]
    texts = F.from_json(F.col("body"), f"STRUCT<`{records_field}`: ARRAY<STRING>>").getField(records_field)
    # Read as text, an object stays as written, but a string loses its quotes and null its name.
    records = F.transform(texts, lambda text, i: F.when(text.startswith("{"), text).otherwise(_element(records_field, i)))
    exploded = joined.select(
        *keys,
        "page_no",
        *extra,
        F.posexplode_outer(records).alias("_strata_p", "record"),
    )
    # Outer explode plus a filter on its output: no inferred filter is pushed
    # below the body parse, so each body is parsed once.
    return exploded.where(F.col("_strata_p").isNotNull()).select(
        *keys,
        "page_no",
        *extra,
        (F.col("_strata_p") + 1).cast("int").alias("pos"),
        (F.col("offset") + F.col("_strata_p") + 1).cast("long").alias("seq"),
        "record",
    )


def walk_decided(flags: DataFrame, bounds: DataFrame) -> DataFrame:
    """Runs whose walk can no longer change as more pages arrive: ``run_id, decided``.

    A walk is decided when it reached a last page through good pages, or when
    the page at its first gap has arrived and failed. A gap where no page has
    arrived yet may still be filled by a late page, so it is not decided.
    """
    failed = flags.where(~F.col("good")).select("run_id", F.col("page_no").alias("first_gap"), F.lit(True).alias("_strata_failed"))
    joined = bounds.join(failed, ["run_id", "first_gap"], "left")
    complete = F.col("end_page").isNotNull() & (F.col("end_page") < F.col("first_gap"))
    return joined.select("run_id", (complete | F.coalesce(F.col("_strata_failed"), F.lit(False))).alias("decided"))


def in_order_prefix(runs: DataFrame, decided: DataFrame) -> DataFrame:
    """The runs, in (started_at, run_id) order, up to but not including the first
    undecided one: later runs must wait for it. ``runs`` is one row per run
    (a small table), so the ordering window is cheap."""
    flagged = runs.select("run_id", "started_at").join(decided, "run_id", "left").withColumn(
        "_strata_blocked", F.when(F.coalesce(F.col("decided"), F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    )
    w = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("_strata_b", F.sum("_strata_blocked").over(w)).where(F.col("_strata_b") == 0).select("run_id")
