"""Results over time on small rows made up for the tests, with expected rows written by hand."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime

from pyspark.sql import functions as F

from strata.operators.ordering import number_runs
from strata.plans import catalogue, cohort, flows, listings


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_missing_spells_take_the_episode_in_force(spark):
    episodes = spark.createDataFrame(
        [
            (1, "a", "01/01/2013", None, "U1"),
            (2, "a", "01/02/2013", "01/03/2013", "U2"),
            (3, "a", "01/02/2013", "10/02/2013", "U3"),
            (4, "b", "31/02/2013", None, "U4"),
            (5, "c", "05/05/2013", "01/06/2013", None),
        ],
        "index long, CHILD string, DECOM string, DEC string, PLACE string",
    )
    spells = [(1, "a", "31/12/2012"), (2, "a", "01/02/2013"), (3, "a", "10/02/2013"), (4, "a", "01/03/2013"), (5, "a", ""), (6, "b", "01/03/2013"), (7, "c", "05/05/2013"), (8, "d", "05/05/2013")]
    missing = spark.createDataFrame(spells, "index long, CHILD string, MIS_START string")
    found = {r["index"]: (r.episode_index, r.PLACE) for r in cohort.missing_spell_placements(missing, episodes).collect()}
    none = (None, None)
    assert found == {1: none, 2: (3, "U3"), 3: (2, "U2"), 4: (1, "U1"), 5: none, 6: none, 7: (5, None), 8: none}


def test_children_count_once_at_each_year_end(spark):
    episodes = spark.createDataFrame(
        [
            (1, "a", "31/03/2011", "31/03/2013", "U1"),
            (2, "a", "01/04/2011", None, "U2"),
            (3, "b", "01/04/2012", "31/03/2013", "U1"),
            (4, "c", "01/01/2014", None, None),
            (5, "d", "01/04/2014", None, "U1"),
        ],
        "index long, CHILD string, DECOM string, DEC string, PLACE string",
    )
    header = spark.createDataFrame([(2, "a", "01/01/2000"), (1, "a", "01/04/2010")], "index long, CHILD string, DOB string")
    found = _sorted(cohort.looked_after_at_year_end(episodes, header))
    assert found == _sorted(
        spark.createDataFrame(
            [(2011, "a) Under 1 year", "U1", 1), (2012, "b) 1 to 4 years", "U2", 1), (2013, "b) 1 to 4 years", "U2", 1), (2014, "b) 1 to 4 years", "U2", 1), (2014, "f) Age error", None, 1)],
            "year int, age_band string, place string, children long",
        )
    )


def test_runs_of_a_key_that_fills_several_partitions(spark):
    values = [None, None, 1, 1, 1, 2, None, 1] * 50
    rows = [("hot", i, v) for i, v in enumerate(values)] + [("cold", 0, 1), ("next", 0, 1)]
    want, run = {("cold", 0): 1, ("next", 0): 1}, 0
    for i, v in enumerate(values):
        run += i == 0 or v != values[i - 1]
        want["hot", i] = run
    df = spark.createDataFrame(rows, "k string, at int, v int")
    for partitions in (1, 7):
        assert {(r.k, r["at"]): r.run for r in number_runs(df, "k", ["at"], ["v"], "run", partitions).collect()} == want


def test_game_versions_and_their_spans(spark):
    day = lambda d: datetime(2026, 1, d)
    game = lambda rating, name="A": json.dumps({"id": 7, "name": name, "rating": rating})
    rows = [(1, game(4.0), day(1)), (2, game(4.0), day(2)), (3, game(4.5), day(3)), (4, game(4.0), day(3)), (5, game(4.0, "a"), None), (6, "{", day(4)), (9, game(3.0), day(1))]
    bronze = spark.createDataFrame([(i, 7, text, at) for i, text, at in rows], "id long, api_id long, raw_json string, ingested_at timestamp")
    found = [(r.version, r.rating, r.valid_from, r.valid_to, r.landings) for r in catalogue.game_change_history(bronze).orderBy("version").collect()]
    assert found == [(1, 4.0, day(1), day(1), 1), (2, 3.0, day(1), day(2), 1), (3, 4.0, day(2), day(3), 1), (4, 4.5, day(3), day(3), 1), (5, 4.0, day(3), None, 1)]


def test_only_complete_runs_take_listings_away(spark):
    day = lambda d: datetime(2026, 1, d)
    runs = spark.createDataFrame([(r, "animals", day(r), day(r)) for r in range(1, 6)], "run_id long, dataset string, started_at timestamp, finished_at timestamp")
    page = lambda ids, more=None: json.dumps({"data": [{"id": i} for i in ids], "links": {"next": more}})
    pages = [
        (1, 1, "live", 200, page(["a", "b", None], "2")), (1, 2, "live", 200, page(["a", "c"])),  # complete
        (2, 1, "live", 200, page(["a"], "2")), (2, 2, "live", 500, None),  # broken off
        (3, 1, "live", 200, page(["a", "b"])),  # complete: c is gone
        (4, 1, "live", 200, page([])),  # no records, so not complete
        (5, 1, "live", 500, None), (None, 1, "mock", 200, page(["m"])),  # fallback
    ]
    table = spark.createDataFrame([(n, *p) for n, p in enumerate(pages)], "page_id long, run_id long, page_no int, source string, status int, body string")
    found = _sorted(listings.listing_availability(table, runs))
    assert found == [("a", day(1), day(3), 3, True), ("b", day(1), day(3), 2, True), ("c", day(1), day(1), 1, False)]


def test_flows_by_hour_count_each_trip_once(spark, scratch):
    zones = spark.createDataFrame([("N", "n"), ("S", "s")], "zone_name string, zone_code string")
    at = datetime(2026, 1, 1, 23, 59)
    rows = [(1, "N", "S", at), (1, "N", "S", at), (2, "N", "S", at), (3, "S", "N", datetime(2026, 1, 2)), (4, "N", "N", at), (5, "n", "S", at), (6, None, "S", at), (6, None, "S", at)]
    trips = spark.createDataFrame(rows, "trip_id long, origin string, destination string, started_at timestamp")
    database = f"t{uuid.uuid4().hex[:6]}"
    for _ in range(2):
        found = flows.build_flows_by_hour(trips, zones, database, f"{scratch}/{database}")
        assert found.count() == 24 * 4
        assert _sorted(found.where("trips > 0")) == [(0, "S", "N", 1, 100 / 3), (23, "N", "S", 2, 200 / 3)]
        assert sorted(r.trip_id for r in spark.table(f"{database}.counted_trips").collect()) == [1, 2, 3]
        assert sorted(r.trip_id for r in spark.table(f"{database}.rejected_trips").collect()) == [5, 6]
    empty = flows.flows_by_hour(trips.limit(0), zones)
    assert empty.agg(F.sum("trips"), F.sum("percentage")).first() == (0, 0.0)
