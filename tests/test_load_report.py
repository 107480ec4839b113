"""The report of a bronze load, the durations' shares and the chosen rating threshold."""

import pytest

from strata.plans import catalogue, cohort
from strata.sources.tables import read_table


def test_second_load_inserts_nothing(spark, sf001, tmp_path):
    pages, runs, bronze = (read_table(spark, sf001, t) for t in ("game_pages", "load_runs", "bronze_games"))
    path = str(tmp_path / "bronze")
    appended, report = catalogue.load_bronze(pages, runs, bronze, path)
    first = report.collect()
    stored = spark.read.parquet(path)
    assert sum(r.inserted for r in first) == stored.count() == appended.count() == catalogue.q_replay_bronze_landing(spark, sf001).count()
    assert sum(r.landed for r in first) == catalogue.q_land_game_pages(spark, sf001).count()
    assert all(r.landed == r.inserted + r.skipped for r in first)
    again = catalogue.load_bronze(pages, runs, bronze.unionByName(stored.select(bronze.columns)), path)[1].collect()
    assert {(r.run_id, r.landed) for r in again} == {(r.run_id, r.landed) for r in first}
    assert all(r.inserted == 0 for r in again)


def test_duration_shares_sum_to_the_whole(spark):
    spells = [(1, "a", "01/03/2021", "02/03/2021"), (2, "a", "01/03/2021", "02/03/2021"), (3, "b", "01/03/2021", "01/03/2021"), (4, "b", None, "01/03/2021")]
    missing = spark.createDataFrame(spells, "index long, CHILD string, MIS_START string, MIS_END string")
    found = {r.MISSING_DURATION: (r["count"], r.percentage) for r in cohort.missing_duration_summary(missing).collect()}
    assert found[1] == (2, pytest.approx(200 / 3)) and found[0] == (1, pytest.approx(100 / 3)) and len(found) == 2


def test_threshold_is_inclusive_and_keeps_ranks(spark, sf001):
    mart = {r.api_id: r for r in catalogue.q_top_rated_games(spark, sf001).collect()}
    chosen = sorted(r.rating for r in mart.values())[len(mart) // 2]
    kept = catalogue.q_rating_filter_threshold(spark, sf001, chosen).collect()
    assert {r.api_id: r for r in kept} == {i: r for i, r in mart.items() if r.rating >= chosen}
