"""Queries whose result is not fixed by SQL, checked against brute force."""

from __future__ import annotations

import json
import os
import uuid
from collections import Counter

from pyspark.sql import functions as F

from strata.plans import catalogue as C
from strata.plans import cohort as CO
from strata.plans import flows as FL
from strata.plans import listings as L
from strata.sources.tables import read_table
from strata.streaming import od_counts as SO


def test_approx_games_per_platform_within_five_percent(spark, sf001):
    approx = {r["platform_api_id"]: r["games"] for r in C.q_approx_distinct_games_per_platform(spark, sf001).collect()}
    exact = {
        r["platform_api_id"]: r["n"]
        for r in C.q_game_platform_bridge(spark, sf001).groupBy("platform_api_id").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_approx_listings_per_age_group_within_five_percent(spark, sf001):
    approx = {r["age_group"]: r["listings"] for r in L.q_approx_distinct_listings(spark, sf001).collect()}
    records = L.q_listing_pages_with_fallback(spark, sf001).where("source = 'live'").collect()
    groups: dict = {}
    for r in records:
        rec = json.loads(r["record"])
        group = (rec.get("attributes") or {}).get("ageGroup")
        groups.setdefault(group, set()).add(rec.get("id"))
    assert set(approx) == set(groups)
    for k, ids in groups.items():
        assert abs(approx[k] - len(ids)) <= 0.05 * len(ids), (k, approx[k], len(ids))


def test_hub_oversample_size_subset_and_repeatable(spark, sf001):
    trips = read_table(spark, sf001, "trips")
    rows = Counter(tuple(r) for r in trips.collect())
    out1 = Counter(tuple(r) for r in FL.q_hub_trip_oversample(spark, sf001).collect())
    out2 = Counter(tuple(r) for r in FL.hub_oversample(trips.repartition(5)).collect())
    n = sum(c for r, c in rows.items() if r[2] == "Corrowby")
    extra = out1 - rows
    assert sum(extra.values()) == int(n * 0.6 + 0.5)
    assert all(r[2] == "Corrowby" and c <= rows[r] for r, c in extra.items())
    assert out1 == out2


def test_parquet_export_one_row_per_id_from_its_rows(spark, sf001):
    export = C.q_catalogue_parquet_export(spark, sf001).collect()
    ids = [r["id"] for r in export]
    assert len(ids) == len(set(ids))
    bronze = read_table(spark, sf001, "bronze_games").collect()
    names: dict = {}
    for b in bronze:
        try:
            obj = json.loads(b["raw_json"])
        except ValueError:
            continue
        if isinstance(obj, dict) and type(obj.get("id")) is int:
            names.setdefault(obj["id"], set()).add(obj.get("name"))
    assert set(ids) == set(names)
    assert all(r["name"] in names[r["id"]] for r in export)


def test_preview_rows(spark, sf001):
    rows = CO.q_preview_rows(spark, sf001).collect()
    assert len(rows) == 10 and all(r["SEX"] == "1" for r in rows) and len({r["index"] for r in rows}) == 10


def test_od_stream_restart_does_not_double_count(spark, sf001, scratch):
    root = os.path.join(scratch, f"od-{uuid.uuid4().hex[:6]}")
    zones = read_table(spark, sf001, "zones")
    for _ in range(2):
        SO.start_od_counts(SO.running_counts(SO.table_stream(spark, sf001, "trips"), zones), f"{root}/counts", f"{root}/ck").awaitTermination()
    got = Counter(tuple(r) for r in SO.current_matrix(spark, f"{root}/counts", zones).collect())
    assert got == Counter(tuple(r) for r in FL.q_od_matrix_long(spark, sf001).collect())
