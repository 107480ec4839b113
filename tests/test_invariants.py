"""Invariants over whole tables, plus property checks on random inputs."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.dates import business_days
from strata.plans import catalogue as C
from strata.plans import cohort as CO
from strata.plans import flows as FL
from strata.plans import listings as L
from strata.sources.tables import read_table


def test_shares_sum_to_100(spark, sf001):
    for df in (CO.q_header_by_ethnicity(spark, sf001), CO.q_header_by_age_band(spark, sf001), L.q_listing_sex_split(spark, sf001)):
        assert abs(sum(r["percentage"] for r in df.collect()) - 100.0) < 1e-9
    per_year = CO.q_placements_by_year(spark, sf001).groupBy("year").agg(F.sum("percentage").alias("p")).collect()
    assert all(abs(r["p"] - 100.0) < 1e-9 for r in per_year)


def test_matrix_sums_to_kept_trips(spark, sf001):
    zones = [r["zone_name"] for r in read_table(spark, sf001, "zones").collect()]
    kept = FL.q_trips_silver(spark, sf001).where(F.col("origin").isin(zones) & F.col("destination").isin(zones)).count()
    assert FL.q_od_matrix_long(spark, sf001).agg(F.sum("trips")).first()[0] == kept
    wide = FL.q_od_matrix_wide(spark, sf001)
    assert sum(sum(r[z] for z in zones) for r in wide.collect()) == kept


def test_results_do_not_depend_on_partitioning(spark, sf001):
    bronze = read_table(spark, sf001, "bronze_games")
    silver = read_table(spark, sf001, "silver_games")
    a = Counter(tuple(r) for r in C.games_silver_upsert(bronze, silver).collect())
    b = Counter(tuple(r) for r in C.games_silver_upsert(bronze.repartition(13), silver.repartition(3)).collect())
    assert a == b
    top = Counter(tuple(r) for r in C.top_rated_games(silver).collect())
    assert top == Counter(tuple(r) for r in C.top_rated_games(silver.repartition(11)).collect())


def test_surrogate_ids_survive_upserts(spark, sf001):
    silver = read_table(spark, sf001, "silver_games")
    before = {r["api_id"]: r["id"] for r in silver.collect()}
    after = {r["api_id"]: r["id"] for r in C.q_games_silver_upsert(spark, sf001).collect()}
    assert all(after[k] == v for k, v in before.items())
    new = sorted(v for k, v in after.items() if k not in before)
    assert new == list(range(max(before.values()) + 1, max(before.values()) + 1 + len(new)))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "fn",
    [C.q_top_rated_games, C.q_platform_popularity, C.q_land_game_pages, L.q_listing_kpis, FL.q_od_matrix_wide, CO.q_cohort_measures],
)
def test_plans_stay_on_the_jvm(spark, sf001, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-400, 400), st.integers(-400, 400)), min_size=1, max_size=40))
def test_business_days_property(spark, offsets):
    base = date(2014, 3, 31)
    pairs = [(base + timedelta(days=a), base + timedelta(days=b)) for a, b in offsets]
    got = [r["n"] for r in spark.createDataFrame(pairs, "s DATE, e DATE").select(business_days("s", "e").alias("n")).collect()]
    assert got == [int(np.busday_count(s, e)) for s, e in pairs]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=60))
def test_rank_and_first_arrival_property(spark, scores):
    from strata.operators.dedupe import first_per_key
    from strata.operators.ordering import rank_descending

    rows = [(i, float(s), i % 3) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id BIGINT, score DOUBLE, k BIGINT")
    got = {r["id"]: r["rk"] for r in rank_descending(df, "score", "rk", partitions=3).collect()}
    assert got == {i: 1 + sum(1 for t in scores if t > s) for i, s in enumerate(scores)}
    first = {r["k"]: r["id"] for r in first_per_key(df, ["k"], ["id"], keep=["id"]).collect()}
    assert first == {k: min(i for i, _, kk in rows if kk == k) for k in {r[2] for r in rows}}
