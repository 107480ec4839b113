"""Streams over tables that are stored in parts and arrive in parts."""

import os
from collections import Counter

from strata.plans.catalogue import q_replay_bronze_landing
from strata.plans.flows import q_od_matrix_long
from strata.sources.tables import read_table
from strata.streaming.od_counts import q_stream_od_counts


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_stream_reads_a_table_of_part_files(spark, sf001, tmp_path):
    read_table(spark, sf001, "trips").repartition(4).write.parquet(str(tmp_path / "trips.parquet"))
    os.symlink(f"{sf001}/zones.parquet", tmp_path / "zones.parquet")
    assert rows(q_stream_od_counts(spark, str(tmp_path))) == rows(q_od_matrix_long(spark, sf001))
