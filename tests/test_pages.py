"""Page walks on made-up landed pages: failures, missing pages, end of paging, caps, fallback."""

from __future__ import annotations

import json
from datetime import datetime

from strata.plans import catalogue as C
from strata.plans import listings as L
from strata.sources.pages import page_records

T0 = datetime(2026, 1, 1)


def _runs(spark, rows):
    return spark.createDataFrame(
        [(r, ds, datetime(2026, 1, d), None if not fin else datetime(2026, 1, d, 1), 20, cap, "schedule") for r, ds, d, fin, cap in rows],
        "run_id BIGINT, dataset STRING, started_at TIMESTAMP, finished_at TIMESTAMP, page_size INT, max_records INT, trigger STRING",
    )


def _game_page(ids, last):
    # Made-up envelope in the games API shape.
    return json.dumps({"count": 99, "next": None if last else "https://example.invalid/next", "results": [{"id": i, "name": f"g{i}"} for i in ids]})


def _game_pages(spark, rows):
    return spark.createDataFrame(
        [(pid, run, no, T0, status, body) for pid, run, no, status, body in rows],
        "page_id BIGINT, run_id BIGINT, page_no INT, fetched_at TIMESTAMP, status INT, body STRING",
    )


def test_game_runs_all_or_nothing_with_cap(spark):
    runs = _runs(
        spark,
        [(1, "games", 1, True, 3), (2, "games", 2, True, None), (3, "games", 3, True, None), (4, "games", 4, False, None), (5, "games", 5, True, None)],
    )
    pages = _game_pages(
        spark,
        [
            (1, 1, 1, 200, _game_page([1, 2], False)),
            (2, 1, 2, 200, _game_page([3, 4], True)),
            (3, 2, 1, 200, _game_page([5], False)),
            (4, 2, 2, 503, "<html>busy</html>"),
            (5, 2, 3, 200, _game_page([6], True)),
            (6, 3, 1, 200, _game_page([7, "8"], False)),
            (7, 3, 3, 200, _game_page([9], True)),
            (8, 4, 1, 200, _game_page([10], True)),
            (9, 5, 1, 200, json.dumps({"next": None})),
            (10, 5, 2, 200, _game_page([11], True)),
        ],
    )
    got = sorted((r["run_id"], r["page_no"], r["pos"], r["game_id"]) for r in C.land_game_pages(pages, runs).collect())
    # run 1 capped at 3 records; run 2 hits a failed page; run 3 misses page 2;
    # run 4 never finished; run 5 ends on a page without results.
    assert got == [(1, 1, 1, 1), (1, 1, 2, 2), (1, 2, 1, 3)]


def test_listing_runs_stop_before_failures_and_fall_back(spark):
    runs = _runs(spark, [(1, "animals", 1, True, None), (2, "animals", 2, True, None), (3, "animals", 3, True, None)])

    def page(ids, last):
        # Made-up envelope in the listings API shape.
        return json.dumps({"data": [{"type": "animals", "id": str(i), "attributes": {"name": f"c{i}"}} for i in ids], "links": {"next": None if last else "n"}})

    rows = [
        (1, 1, 1, "live", 200, page([1, 2], False)),
        (2, 1, 2, "live", 500, None),
        (3, 1, 3, "live", 200, page([3], True)),
        (4, 2, 1, "live", 401, "denied"),
        (5, 3, 1, "live", 200, page([4], True)),
        (6, 3, 2, "live", 200, page([5], True)),
        (7, None, 1, "mock", 200, page([90, 91], False)),
        (8, None, 2, "mock", 200, page([92], True)),
    ]
    pages = spark.createDataFrame(
        [(pid, run, no, src, T0, st, body) for pid, run, no, src, st, body in rows],
        "page_id BIGINT, run_id BIGINT, page_no INT, source STRING, fetched_at TIMESTAMP, status INT, body STRING",
    )
    got = sorted(
        (r["run_id"], r["seq"], r["source"], json.loads(r["record"])["id"])
        for r in L.listing_run_records(pages, runs).collect()
    )
    assert got == [
        (1, 1, "live", "1"),
        (1, 2, "live", "2"),
        (2, 1, "mock", "90"),
        (2, 2, "mock", "91"),
        (2, 3, "mock", "92"),
        (3, 1, "live", "4"),
    ]


def test_elements_that_are_no_objects_stay_json_text(spark):
    body = '{"results": [{"id": 1, "rating": 5.0}, "text", "7", 7, null, ["a"]]}'
    pages = spark.createDataFrame([(1, 1, 1, body)], "page_id long, run_id long, page_no int, body string")
    chosen = spark.createDataFrame([(1, 1, 1, 0)], "run_id long, page_no int, page_id long, offset long")
    records = page_records(pages, chosen, "results", ["run_id"]).orderBy("seq").collect()
    assert [r.record for r in records] == ['{"id":1,"rating":5.0}', '"text"', '"7"', "7", "null", '["a"]']
