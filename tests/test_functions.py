"""Column functions against plain-Python references on grids of dates."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import functions as F

from strata.functions.dates import (
    age_band,
    age_years,
    business_days,
    days_between,
    dmy_date_is_bad,
    parse_dmy_date,
    parse_dmy_date_strict,
    parse_iso_date,
    parse_iso_utc_timestamp,
)
from strata.plans.cohort import AGE_CUT_POINTS, AGE_ERROR_LABEL, AGE_LABELS


def _dates(start: date, days: int, step: int = 1) -> list[date]:
    return [start + timedelta(days=i) for i in range(0, days, step)]


def test_business_days_match_numpy_both_directions(spark):
    days = _dates(date(2014, 3, 1), 45)
    pairs = [(a, b) for a in days for b in days]
    df = spark.createDataFrame(pairs, "s DATE, e DATE")
    got = {(r["s"], r["e"]): r["n"] for r in df.select("s", "e", business_days("s", "e").alias("n")).collect()}
    for s, e in pairs:
        # The rule itself: weekdays in [s, e) forward, minus weekdays in (e, s] backward.
        if e >= s:
            want = sum(1 for d in _dates(s, (e - s).days) if d.weekday() < 5)
        else:
            want = -sum(1 for d in _dates(e + timedelta(days=1), (s - e).days) if d.weekday() < 5)
        assert got[(s, e)] == want, (s, e)
        assert got[(s, e)] == int(np.busday_count(s, e)), (s, e)


def test_business_days_examples_and_nulls(spark):
    df = spark.createDataFrame(
        [(date(2014, 3, 28), date(2014, 3, 31)), (date(2014, 3, 29), date(2014, 3, 31)), (date(2014, 3, 31), date(2014, 3, 29)), (None, date(2014, 3, 31))],
        "s DATE, e DATE",
    )
    rows = df.select(business_days("s", "e").alias("b"), days_between("s", "e").alias("d")).collect()
    assert [r["b"] for r in rows] == [1, 0, -1, None]
    assert [r["d"] for r in rows] == [3, 2, -2, None]


def test_age_matches_relativedelta(spark):
    dobs = _dates(date(1996, 1, 1), 365 * 20, 37) + [date(2012, 2, 29), date(2000, 2, 29), date(2016, 2, 29)]
    ends = [date(2014, 3, 31), date(2013, 2, 28), date(2016, 2, 29), date(2010, 1, 1)]
    pairs = [(d, e) for d in dobs for e in ends]
    df = spark.createDataFrame(pairs, "dob DATE, e DATE")
    got = {(r["dob"], r["e"]): r["a"] for r in df.select("dob", "e", age_years("dob", "e").alias("a")).collect()}
    for dob, end in pairs:
        assert got[(dob, end)] == relativedelta(end, dob).years, (dob, end)


def test_age_bands_at_collection_end(spark):
    df = spark.createDataFrame([("01/04/2013",), ("31/03/2013",), ("01/04/1998",), ("31/03/1998",), (None,), ("01/06/2015",)], "dob STRING")
    age = age_years(parse_dmy_date("dob"), F.lit(date(2014, 3, 31)))
    rows = df.select(age.alias("a"), age_band(age, AGE_CUT_POINTS, AGE_LABELS, AGE_ERROR_LABEL).alias("b")).collect()
    assert [(r["a"], r["b"][:2]) for r in rows] == [
        (0, "a)"),
        (1, "b)"),
        (15, "d)"),
        (16, "e)"),
        (None, "f)"),
        (-1, "a)"),
    ]


@pytest.mark.parametrize(
    "text, parsed, bad",
    [
        ("1/2/2014", date(2014, 2, 1), False),
        ("01/02/2014", date(2014, 2, 1), False),
        ("29/02/2012", date(2012, 2, 29), False),
        ("31/02/2013", None, True),
        ("2014-03-31", None, True),
        (" 1/2/2014", None, True),
        ("1/2/14", None, True),
        ("", None, False),
        ("   ", None, False),
        (None, None, False),
    ],
)
def test_day_month_year_rule(spark, text, parsed, bad):
    row = spark.createDataFrame([(text,)], "t STRING").select(
        parse_dmy_date("t").alias("d"), dmy_date_is_bad("t").alias("bad")
    ).first()
    assert row["d"] == parsed
    assert row["bad"] == bad


def test_strict_dates_fail_naming_the_column(spark):
    df = spark.createDataFrame([("31/02/2013",)], "DECOM STRING")
    with pytest.raises(Exception, match="DECOM"):
        df.select(parse_dmy_date_strict("DECOM", "DECOM")).collect()


@pytest.mark.parametrize(
    "text, parsed",
    [
        ("2015-05-19", date(2015, 5, 19)),
        ("20190503", date(2019, 5, 3)),
        ("2015-02-30", None),
        ("2019-W18-5", None),
        ("TBA", None),
        ("", None),
        ("2015-5-9", None),
        (None, None),
    ],
)
def test_iso_dates(spark, text, parsed):
    assert spark.createDataFrame([(text,)], "t STRING").select(parse_iso_date("t")).first()[0] == parsed


def test_iso_utc_timestamps(spark):
    rows = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05.123Z",), ("soon",)], "t STRING").select(
        F.date_format(parse_iso_utc_timestamp("t"), "yyyy-MM-dd HH:mm:ss").alias("ts")
    ).collect()
    assert [r["ts"] for r in rows] == ["2024-01-02 03:04:05", None, None]
