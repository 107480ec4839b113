"""JSON typing of bronze rows: reasons, defaults and type checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from strata.functions import json as J
from strata.plans import catalogue as C

# Made-up bronze rows covering each rejection reason and the accepted shapes.
ROWS = [
    (1, 7, '{"id": 7, "name": "Alpha", "rating": 4.66, "ratings_count": 101, "released": "2015-05-19"}'),
    (2, 7, '{"id": 7, "name": "ALPHA ", "rating": null, "ratings_count": 100, "released": "2015-02-30"}'),
    (3, 8, '{"id": "8", "name": "Text id"}'),
    (4, 9, '{"id": 9, "name": null}'),
    (5, 10, '{"name": "no id"}'),
    (6, 11, '{"id": 11, "name": "cut'),
    (7, 12, "[1, 2]"),
    (8, 13, '{"id": 13, "released": "20190503", "platforms": [{"platform": {"id": 1}}, {"platform": {"id": "2"}}, {"platform": null}, {"platform": {"id": 1}}]}'),
    (9, 14, '{"id": 14.0, "name": "float id"}'),
    (10, 15, '{"id": null, "name": "null id"}'),
]


def _bronze(spark):
    rows = [(i, a, j, datetime(2026, 1, 1)) for i, a, j in ROWS]
    return spark.createDataFrame(rows, "id BIGINT, api_id BIGINT, raw_json STRING, ingested_at TIMESTAMP")


def test_quarantine_reasons_in_order(spark):
    got = {r["id"]: r["reason"] for r in C.game_json_quarantine(_bronze(spark)).collect()}
    assert got == {
        3: "non_integer_id",
        4: "null_name",
        5: "missing_id",
        6: "malformed_json",
        7: "malformed_json",
        9: "non_integer_id",
        10: "missing_id",
    }


def test_rebuild_keeps_first_arrival_and_defaults(spark):
    rows = {r["api_id"]: r for r in C.games_silver_rebuild(_bronze(spark)).collect()}
    assert set(rows) == {7, 13}
    assert rows[7]["name"] == "Alpha" and rows[7]["id"] == 1
    assert abs(rows[7]["rating"] - 4.66) < 1e-9
    assert rows[13]["name"] == "" and rows[13]["released"].isoformat() == "2019-05-03"


def test_bridge_skips_bad_platform_ids(spark):
    pairs = sorted(tuple(r) for r in C.game_platform_bridge(_bronze(spark)).collect())
    assert pairs == [(13, 1)]


def test_typed_games_hold_platform_ids_without_their_elements(spark):
    typed = {r["bronze_id"]: r["platform_ids"] for r in C.parse_game_rows(_bronze(spark)).select("bronze_id", "platform_ids").collect()}
    assert typed[8] == [1, None, None, 1] and typed[1] is None


def test_fields_of_other_types_do_not_blank_the_rest(spark):
    # Made-up record whose values have types that its fields don't expect.
    text = '{"id": 5, "name": 7, "rating": "x", "ratings_count": 99999999999, "released": 5, "platforms": [3, {"platform": 4}, {"platform": {"id": 6}}]}'
    row = C.parse_game_rows(spark.createDataFrame([(1, 5, text, datetime(2026, 1, 1))], _bronze(spark).schema)).first()
    assert (row["reason"], row["api_id"], row["name"], row["platform_ids"]) == (None, 5, "7", [None, None, 6])
    assert row["rating"] is row["ratings_count"] is row["released"] is None


def test_constraint_report_counts(spark):
    got = {(r["check_name"], r["column_name"]): r["violations"] for r in C.silver_constraint_report(_bronze(spark)).collect()}
    # null api_id: text id, absent id, malformed x2, float id, null id; null name: explicit null + malformed x2
    assert got == {("not_null", "api_id"): 6, ("not_null", "name"): 3, ("unique", "api_id"): 1}


def test_only_whole_values_parse(spark):
    texts = ['{"id": 2} trailing', '{"id": 2}, {"id": 3}', '{"id": 2}]', '{"id": 2}}', "", " ", None, ' {"id": 2}\n', '{"id": 1, "id": 2}', '{"a": {"b": 1, "b": 2}, "id": 2}']
    rows = spark.createDataFrame(list(enumerate(texts)), "n INT, text STRING")
    for df in (J.with_parsed(rows, "text", "v"), rows.withColumn("v", J.parse("text"))):
        got = [r.id for r in df.select("n", J.integer_or_null("v", "$.id").alias("id")).orderBy("n").collect()]
        assert got == [None] * 7 + [2] * 3
    scalars = spark.createDataFrame([("null",), ("[1, 2]",), ('"x"',)], "text STRING").select(F.to_json(J.parse("text")).alias("t"))
    assert [r.t for r in scalars.collect()] == ["null", "[1,2]", '"x"']
