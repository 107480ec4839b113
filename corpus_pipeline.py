"""From raw documents to packed training sequences.

Each stage takes (spark, docs, base) and returns the documents that go on, with the
columns they came with; the last one returns where each piece of them is packed. Rows
that share a doc_id and a text count as one document until sources are mixed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_duplicates import exact_duplicates
from strata.llm.mixing import mix_sources
from strata.llm.packing import pack_documents
from strata.llm.quality_classifier import score_quality
from strata.llm.shared import stored
from strata.llm.similar_texts import similar_texts

#: The columns that the operators ask for; all others go through as they are.
_READ = ("doc_id", "text", "source")


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id, null included, is in ``ids``."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).alias("_id")
    kept = _renamed(docs).withColumn("_id", key).join(ids.select(key), "_id", "left_semi")
    return _named_back(kept.dropDuplicates(["_id", "text"]), docs.columns)


def _renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with names for its further columns that no operator adds."""
    return docs.toDF(*(c if c in _READ else f"_own_{c}" for c in docs.columns))


def _named_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(f"`{c}`" if c in _READ else f"`_own_{c}`").alias(c) for c in columns))


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from ``labels``."""
    scored = score_quality(_renamed(docs), spark.read.parquet(f"{base}/labels.parquet"))
    return _named_back(scored.where("predicted = 1"), docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of equal texts, the document with the smallest id."""
    return _keep(docs, exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of texts that share four fifths of their five-word shingles, directly or through
    others, the document with the smallest id."""
    return _keep(docs, similar_texts(docs).where("doc_id <=> component_id"))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, a quarter more words: sources with few words are repeated, up to
    three times, to bring the sources' shares closer to each other."""
    mixed = mix_sources(_renamed(docs), {}, low=1, high=3, growth=1.25)
    return _named_back(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is stored, so a stage starts
    from a table and not from the work before it."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base))
    return docs
