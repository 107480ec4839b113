"""Loads without a field list, and the dashboard under every filter, on rows made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime

from strata.plans import listings, listings_load


def test_every_field_is_kept_and_nested_ones_are_json(spark, scratch):
    day = lambda d: datetime(2026, 1, d)
    runs = spark.createDataFrame([(1, "animals", day(1), day(1)), (2, "animals", day(2), day(2))], "run_id long, dataset string, started_at timestamp, finished_at timestamp")
    first = [{"id": "a", "type": "animals", "attributes": {"name": "Old", "qualities": ["calm"]}}, {"id": "b", "attributes": {"descriptionText": "plain", "pictureCount": "x", "Home Town": {"zip": [1, None]}}}]
    second = [{"id": "a", "attributes": {"name": "New", "isCatsOk": True}}]
    pages = [(r, r, 1, "live", 200, json.dumps({"data": data, "links": {}})) for r, data in ((1, first), (2, second))]
    table = spark.createDataFrame(pages, "page_id long, run_id long, page_no int, source string, status int, body string")
    rows = {r.id: r.asDict() for r in listings_load.load_full_listings(table, runs, "full_listings", f"{scratch}/full").collect()}
    assert list(rows["a"]) == ["type", *listings.LISTING_FIELDS, "attributes_descriptiontext", "attributes_qualities", "attributes_home_town"]
    set_ = lambda row: {k: v for k, v in row.items() if v is not None}
    assert set_(rows["a"]) == {"id": "a", "attributes_name": "New", "attributes_iscatsok": True}
    assert set_(rows["b"]) == {"id": "b", "attributes_descriptiontext": "plain", "attributes_home_town": '{"zip":[1,null]}'}


def test_measures_of_every_filter_setting(spark):
    """Gold lacks the activity level and most flags; one flag is text."""
    rows = [("1", "Adult", "Male", "X", "1"), ("2", "Adult", None, "Y", "yes"), ("3", "All", "Male", "X", None)]
    gold = spark.createDataFrame(rows, "id string, attributes_agegroup string, attributes_sex string, attributes_breedprimary string, attributes_iskidsok string")
    found = {(r.age, r.sex, r.activity, r.measure, r.item): (r.amount, r.percentage) for r in listings.measures_by_filter(gold).collect()}
    assert {k[:3] for k in found} == {("All", "All", "All"), ("Adult", "All", "All"), ("All", "Male", "All"), ("Adult", "Male", "All")}
    own = lambda *setting: {k[3:]: v for k, v in found.items() if k[:3] == setting}
    groups = lambda adults: {("listing_age_groups", g): (adults if g == "Adult" else 0, None) for g in listings.AGE_GROUP_ORDER}
    flags = lambda kids: {("listing_flag_rates", label): (None, kids if label == "OK with kids" else 0.0) for label, _ in listings.COMPATIBILITY_FLAGS}
    kpis = lambda total, breeds: {("listing_kpis", "total_cats"): (total, None), ("listing_kpis", "unique_breeds"): (breeds, None), ("listing_kpis", "special_needs"): (0, None), ("listing_kpis", "with_pictures"): (0, None)}
    assert own("Adult", "All", "All") == groups(2) | flags(50.0) | kpis(2, 2) | {
        ("listing_sex_split", "Male"): (1, 50.0), ("listing_sex_split", "Unknown"): (1, 50.0), ("listing_top_breeds", "X"): (1, None), ("listing_top_breeds", "Y"): (1, None)
    }
    assert own("All", "Male", "All") == groups(1) | flags(50.0) | kpis(2, 1) | {("listing_sex_split", "Male"): (2, 100.0), ("listing_top_breeds", "X"): (2, None)}
