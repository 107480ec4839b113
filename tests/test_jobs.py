"""Jobs that write: restart safety, idempotence, snapshots and layer tables."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from strata.sources.sinks import publish_snapshot, read_snapshot


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def root(scratch):
    return os.path.join(scratch, f"job-{uuid.uuid4().hex[:8]}")


def test_snapshots_keep_previous_when_empty(spark, root):
    df = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    assert read_snapshot(spark, root) is None
    publish_snapshot(df, root)
    publish_snapshot(df.limit(0), root)
    assert _rows(read_snapshot(spark, root)) == _rows(df)
    publish_snapshot(df.withColumn("v", F.lit("b")), root)
    assert [r["v"] for r in read_snapshot(spark, root).collect()] == ["b"]
