"""Bounded samples of labelled documents, for what is fitted on labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows (doc_id, quality) of ``labels``, the same on each run. Rows
    without an id or a quality are left out; of a repeated id, the largest quality counts.
    The bound makes the result safe to broadcast."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
