"""Operators against brute-force versions, with skewed keys and ties."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedupe import first_per_key, last_per_key, rows_where
from strata.operators.keys import new_keys, replace_rows, upsert
from strata.operators.matrix import densify, label_list, pair_counts, pair_grid, to_wide, zero_diagonal
from strata.operators.measures import equal_width_histogram, flag_rates, group_share, overlap_share, share_within
from strata.operators.ordering import dense_index, prefix_sum, rank_descending
from strata.operators.quality import ConstraintViolation, constraint_report, enforce, key_tests
from strata.operators.sampling import oversample


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # One key holds a third of the rows; scores repeat so ranks tie.
    rows = [(i, 0 if i % 3 == 0 else rnd.randint(1, 200), round(rnd.randint(0, 50) / 10, 1)) for i in range(n)]
    return spark.createDataFrame(rows, "id BIGINT, k BIGINT, score DOUBLE").repartition(7)


def test_dense_index_is_a_row_number(spark):
    df = _skewed(spark)
    got = {r["id"]: r["i"] for r in dense_index(df, ["score", "id"], "i", partitions=5).collect()}
    want = sorted(df.collect(), key=lambda r: (r["score"], r["id"]))
    assert got == {r["id"]: i + 1 for i, r in enumerate(want)}


def test_prefix_sum_counts_rows_before(spark):
    df = _skewed(spark).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    got = {r["score"]: r["b"] for r in prefix_sum(df, [F.col("score").desc()], "n", "b", partitions=4).collect()}
    rows = sorted(df.collect(), key=lambda r: -r["score"])
    running, want = 0, {}
    for r in rows:
        want[r["score"]] = running
        running += r["n"]
    assert got == want


def test_rank_descending_matches_sql_rank(spark):
    df = _skewed(spark).union(_skewed(spark).limit(0))
    got = {r["id"]: r["rk"] for r in rank_descending(df, "score", "rk").collect()}
    want = {r["id"]: r["rk"] for r in df.select("id", F.rank().over(Window.orderBy(F.col("score").desc())).alias("rk")).collect()}
    assert got == want


def test_first_and_last_per_key_with_a_hot_key(spark):
    df = _skewed(spark)
    rows = df.collect()
    first = {r["k"]: r["id"] for r in first_per_key(df, ["k"], ["id"], keep=["id"]).collect()}
    last = {r["k"]: r["id"] for r in last_per_key(df, ["k"], ["id"], keep=["id"]).collect()}
    assert first == {k: min(r["id"] for r in rows if r["k"] == k) for k in {r["k"] for r in rows}}
    assert last == {k: max(r["id"] for r in rows if r["k"] == k) for k in {r["k"] for r in rows}}
    only_even = {r["k"]: r["id"] for r in first_per_key(df, ["k"], ["id"], keep=["id"], where=F.col("id") % 2 == 1).collect()}
    assert all(v % 2 == 1 for v in only_even.values())


def test_rows_where(spark):
    df = _skewed(spark, n=100)
    assert sorted(r["id"] for r in rows_where(df, F.col("score") > 4, ["id"]).collect()) == sorted(
        r["id"] for r in df.collect() if r["score"] > 4
    )


def test_upsert_keeps_ids_takes_nulls_and_continues_ids(spark):
    target = spark.createDataFrame([(1, 10, "a", 1.0), (2, 20, "b", 2.0), (5, 50, "e", 5.0)], "id BIGINT, key BIGINT, name STRING, v DOUBLE")
    updates = spark.createDataFrame([(20, None, None, 3), (70, "g", 7.0, 2), (60, "f", 6.0, 1)], "key BIGINT, name STRING, v DOUBLE, seq BIGINT")
    got = sorted(tuple(r) for r in upsert(target, updates, "key", "id", ["name", "v"], ["seq"]).collect())
    assert got == [(1, 10, "a", 1.0), (2, 20, None, None), (5, 50, "e", 5.0), (6, 60, "f", 6.0), (7, 70, "g", 7.0)]


def test_replace_rows_whole_row(spark):
    target = spark.createDataFrame([("1", "x", 1), ("2", "y", 2)], "id STRING, a STRING, b INT")
    source = spark.createDataFrame([("2", None, 3), ("3", "z", None)], "id STRING, a STRING, b INT")
    got = sorted(tuple(r) for r in replace_rows(target, source, "id").collect())
    assert got == [("1", "x", 1), ("2", None, 3), ("3", "z", None)]


def test_group_and_within_shares(spark):
    df = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2), (None, 2)], "g STRING, y INT")
    got = {r["value"]: (r["count"], round(r["percentage"], 1)) for r in group_share(df, "g", "m").collect()}
    assert got == {"x": (2, 66.7), "y": (1, 33.3)}
    within = share_within(df, "y", "g", "m").collect()
    assert sorted((r["within"], r["value"], r["percentage"]) for r in within) == [(1, "x", 100.0), (2, "y", 100.0)]


def test_overlap_share(spark):
    left = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "CHILD STRING")
    right = spark.createDataFrame([("A",), ("A",), ("Z",)], "CHILD STRING")
    got = {r["value"]: (r["count"], round(r["percentage"], 1)) for r in overlap_share(left, right, "CHILD", "m").collect()}
    assert got == {"Yes": (1, 33.3), "No": (2, 66.7)}


def test_flag_rates_null_counts_as_false(spark):
    df = spark.createDataFrame([(True,), (None,), (False,), (True,)], "f BOOLEAN")
    assert flag_rates(df, [("F", "f")]).first()["percentage"] == 50.0
    assert flag_rates(df.limit(0), [("F", "f")]).count() == 0


def test_histogram_edges(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (3.0,)], "r DOUBLE")
    rows = {r["bin"]: r for r in equal_width_histogram(df, "r", 4, 0.0, 5.0, "n").collect()}
    assert [rows[i]["n"] for i in range(1, 5)] == [1, 0, 1, 2]
    same = equal_width_histogram(df.where("r = 3.0"), "r", 4, 0.0, 5.0, "n").collect()
    assert {r["bin"]: r["n"] for r in same} == {1: 2, 2: 0, 3: 0, 4: 0}
    empty = equal_width_histogram(df.limit(0), "r", 4, 0.0, 5.0, "n").collect()
    assert sorted((r["bin"], r["lower"], r["n"]) for r in empty) == [(1, 0.0, 0), (2, 1.25, 0), (3, 2.5, 0), (4, 3.75, 0)]


def test_matrix_from_known_counts(spark):
    zones = spark.createDataFrame([("B",), ("A",), ("C",)], "zone_name STRING")
    known = {("A", "B"): 3, ("B", "A"): 1, ("C", "A"): 2}
    # Expand a known matrix into one row per trip, plus same-zone, unlisted and null rows.
    trips = [(o, d) for (o, d), n in known.items() for _ in range(n)] + [("A", "A"), ("A", "Q"), (None, "A")]
    df = spark.createDataFrame(trips, "origin STRING, destination STRING")
    counts = pair_counts(df.where("origin != destination"), "origin", "destination", zones, "zone_name")
    long = zero_diagonal(densify(pair_grid(zones, "zone_name"), counts, "n"), "n")
    got = {(r["origin"], r["destination"]): r["n"] for r in long.collect()}
    assert len(got) == 9 and sum(got.values()) == 6 and got[("A", "B")] == 3 and got[("A", "A")] == 0
    wide = to_wide(long, ["A", "B", "C"], "n").collect()
    assert [r["origin"] for r in wide] == ["A", "B", "C"] and wide[2]["A"] == 2


def test_label_list_is_bounded(spark):
    zones = spark.range(20).select(F.col("id").cast("string").alias("zone_name"))
    with pytest.raises(Exception, match="label list exceeds"):
        label_list(zones, "zone_name", max_labels=10).collect()


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "k BIGINT, name STRING")
    tests = sorted((r["test"], r["value"], r["occurrences"]) for r in key_tests(df, "k").collect())
    assert tests == [("not_null", None, 1), ("unique", 1, 2)]
    with pytest.raises(ValueError):
        key_tests(df, "game_id")
    with pytest.raises(ConstraintViolation):
        enforce(constraint_report(df, ["k"], ["k"]))


def test_oversample_is_repeatable_and_exact(spark):
    rows = [(i % 40, "Hub" if i % 3 else "Other") for i in range(200)] + [(1, "Hub")] * 5
    df = spark.createDataFrame(rows, "trip_id BIGINT, destination STRING")
    out1 = oversample(df.repartition(3), F.col("destination") == "Hub", 0.6).collect()
    out2 = oversample(df.repartition(5), F.col("destination") == "Hub", 0.6).collect()
    n = sum(1 for r in rows if r[1] == "Hub")
    assert len(out1) == len(rows) + round(0.6 * n + 1e-9)
    assert Counter(map(tuple, out1)) == Counter(map(tuple, out2))
    extra = Counter(map(tuple, out1)) - Counter(rows)
    assert all(k[1] == "Hub" for k in extra) and all(extra[k] <= Counter(rows)[k] for k in extra)


def test_read_json_array_file_and_catalog_tables(spark, scratch):
    import json as _json
    import os as _os
    import uuid as _uuid

    from strata.sources.tables import catalog_tables, read_json_array_file

    folder = _os.path.join(scratch, f"arr-{_uuid.uuid4().hex[:6]}")
    _os.makedirs(folder)
    # A made-up fallback file: one JSON array of listing records.
    with open(_os.path.join(folder, "fallback.json"), "w") as fh:
        _json.dump([{"id": "1", "attributes": {"name": "a"}}, {"id": "2", "attributes": None}], fh, indent=2)
    rows = read_json_array_file(spark, folder, "id STRING, attributes STRUCT<name: STRING>").orderBy("id").collect()
    assert [(r["id"], r["attributes"]["name"] if r["attributes"] else None) for r in rows] == [("1", "a"), ("2", None)]
    db = f"inv_{_uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{_os.path.join(scratch, db)}'")
    spark.sql(f"CREATE TABLE {db}.t1 (a INT) USING parquet")
    assert set(catalog_tables(spark, db)) == {"t1"}


def test_domain_counts_zero_fill_and_empty(spark):
    from strata.operators.measures import domain_counts

    df = spark.createDataFrame([("Adult",), ("Adult",), ("Kitten",), (None,), ("adult",)], "g STRING")
    got = sorted(tuple(r) for r in domain_counts(df, "g", ["Baby", "Young", "Adult", "Senior"], "age_group", "cats").collect())
    assert got == [(1, "Baby", 0), (2, "Young", 0), (3, "Adult", 2), (4, "Senior", 0)]
    only_other = df.where("g = 'Kitten'")
    assert sum(r["cats"] for r in domain_counts(only_other, "g", ["Baby"], "age_group", "cats").collect()) == 0
    assert domain_counts(df.limit(0), "g", ["Baby"], "age_group", "cats").count() == 0


def test_rows_of_one_dominant_key_are_split_in_the_join(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        batch = spark.range(0, 60_000, 1, 8).select(F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id")).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        fresh = new_keys(batch, spark.range(30_000), "k", "id")
        assert len(fresh.collect()) == 50_000
        assert "skew=true" in fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
