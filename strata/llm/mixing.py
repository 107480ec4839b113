"""Mix sources to target weights by entropy balancing.

Every source has a target number of words. Document rates (expected copies) are
chosen to meet it with the least relative entropy to taking each document once. The
dual of that problem is convex, with one multiplier per source, and makes the rates
an exponential tilt of the documents' sizes, clipped to the allowed copies. Rates
depend on a document's source and size alone, so Newton's method works on a size
histogram per source, one source to a task; it then rounds rates to whole copies,
carrying each rounding error on to the next smaller size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.shared import text_or_empty

_PLAN = "_source string, _size long, _base long, _extra long"


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def share_targets(sizes: np.ndarray, weights: np.ndarray, low: float, high: float, total: float) -> np.ndarray:
    """Share ``total`` by weight, with every target between ``low`` and ``high`` times
    its source's size; what a bound takes or gives is shared among the others."""
    lowest, highest = low * sizes, high * sizes
    total = min(max(total, lowest.sum()), highest.sum())
    share = lambda level: np.clip(level * weights, lowest, highest)
    # The sum of shares is piecewise linear in the level, with a bend at each bound.
    bends = np.sort(np.concatenate([[0.0], lowest / weights, highest / weights]))
    sums = np.array([share(b).sum() for b in bends])
    at = min(int(np.searchsorted(sums, total)), len(bends) - 1)
    if at == 0 or sums[at] == sums[at - 1]:
        return share(bends[at])
    part = (total - sums[at - 1]) / (sums[at] - sums[at - 1])
    return share(bends[at - 1] + part * (bends[at] - bends[at - 1]))


def tilted_rates(size: np.ndarray, docs: np.ndarray, target: float, low: float, high: float, tilt: float) -> np.ndarray:
    """Rates clip(exp(multiplier * size**tilt), low, high) that take ``target`` words of
    ``docs`` documents of each ``size``. Newton steps, halving where one leaves the
    bracket of the root."""
    words = (size * docs).astype(float)
    if target >= high * words.sum():
        return np.full(len(size), float(high))
    if target <= low * words.sum():
        return np.full(len(size), float(low))
    feature = np.maximum(size, 1.0) ** tilt
    bottom, top = -800.0, 800.0
    multiplier = np.log(target / words.sum()) / np.average(feature, weights=words)
    for _ in range(200):
        free = np.exp(np.clip(multiplier * feature, -700, 700))
        rate = np.clip(free, low, high)
        gap = (words * rate).sum() - target
        if abs(gap) <= 1e-9 * target:
            break
        bottom, top = (bottom, multiplier) if gap > 0 else (multiplier, top)
        slope = (words * feature * free)[(free > low) & (free < high)].sum()
        step = multiplier - gap / slope if slope else np.inf
        multiplier = step if bottom < step < top else (bottom + top) / 2
    return rate


def whole_copies(size: np.ndarray, docs: np.ndarray, rate: np.ndarray, low: int, high: int) -> np.ndarray:
    """Copies to take of all documents of each size, longest first, so that the words
    taken stay within half a document of what the rates ask for."""
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i in np.argsort(-size, kind="stable"):
        n = max(int(size[i]), 1)
        want = docs[i] * rate[i] + owed / n
        copies[i] = min(max(round(want), low * docs[i]), high * docs[i])
        owed += (docs[i] * rate[i] - copies[i]) * size[i]
    return copies


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], *, low: int = 0, high: int = 3, growth: float = 1.0, tilt: float = 0.1) -> DataFrame:
    """Choose how often each document is taken so that sources share the mix by weight.

    ``docs`` has ``text`` and ``source``. All its rows and columns are returned, with
    these added (columns of the same name are replaced): size (words), source_size and
    target (words of its source), copies (``low`` to ``high``) and taken (words taken).
    The mix has ``growth`` times the words of ``docs``; ``weights`` has a positive weight
    for each source, 1 where it has none, and is small, being written by hand or rule.
    ``tilt`` sets how far rates may follow a document's size: 0 gives a source one rate,
    1 gives each document the same say in the entropy whatever its size.

    A null text has no words; documents without words are taken once, or as often as the
    bounds allow. A null source is a source. Equal rows may differ in copies by one."""
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    sized = docs.withColumn("size", word_count(text_or_empty()))
    by_size = sized.groupBy(F.col("source").alias("_source"), F.col("size").alias("_size"), _spread(docs).alias("_spread")).agg(F.count("*").alias("_docs"))
    sources = by_size.groupBy("_source").agg(F.sum(F.col("_size") * F.col("_docs")).alias("words")).collect()
    sizes = np.array([float(r["words"]) for r in sources])
    shares = np.array([float(weights.get(r["_source"], 1.0)) for r in sources])
    targets = {r["_source"]: float(t) for r, t in zip(sources, share_targets(sizes, shares, low, high, growth * sizes.sum()) if len(sizes) else [])}

    def solve(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        size, docs = part["_size"].to_numpy(), part["_docs"].to_numpy()
        source = None if pd.isna(key[0]) else key[0]
        rate = tilted_rates(size, docs, targets[source], low, high, tilt)
        rate[size == 0] = min(max(1, low), high)
        copies = whole_copies(size, docs, rate, low, high)
        return pd.DataFrame({"_source": [source] * len(part), "_size": size, "_base": copies // docs, "_extra": copies % docs})

    # A source has fewer distinct sizes than the square root of twice its words.
    plan = by_size.groupBy("_source", "_size").agg(F.sum("_docs").alias("_docs")).groupBy("_source").applyInPandas(solve, _PLAN)
    # Of the documents alike in source and size, the first few take one copy more.
    earlier = Window.partitionBy("_source", "_size").orderBy("_spread").rowsBetween(Window.unboundedPreceding, -1)
    spread_plan = (
        by_size.withColumn("_before", F.coalesce(F.sum("_docs").over(earlier), F.lit(0)))
        .join(plan.withColumnsRenamed({"_source": "_s", "_size": "_n"}), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_size") == F.col("_n")))
        .select("_source", "_size", F.col("_spread").alias("_to"), "_base", (F.col("_extra") - F.col("_before")).alias("_extra"))
    )
    known = docs.sparkSession.createDataFrame([(r["_source"], r["words"], targets[r["_source"]]) for r in sources], "_name string, source_size long, target double")
    number = F.row_number().over(Window.partitionBy("source", "size", "_spread").orderBy("_order"))
    return (
        sized.withColumns({"_spread": _spread(docs), "_order": F.xxhash64(*docs.columns)})
        .withColumn("_number", number)
        .join(spread_plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")) & (F.col("_spread") == F.col("_to")))
        .join(F.broadcast(known), F.col("source").eqNullSafe(F.col("_name")))
        .withColumn("copies", F.col("_base") + (F.col("_number") <= F.col("_extra")).cast("long"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select(*docs.columns, "size", "source_size", "target", "copies", "taken")
    )


def _spread(docs: DataFrame, parts: int = 256) -> Column:
    """Shares out documents alike in source and size, whose number has no bound."""
    return F.pmod(F.xxhash64(*[c for c in docs.columns if c != "text"]), F.lit(parts))


def mix_document_table(spark: SparkSession, base: str) -> DataFrame:
    """The ``documents`` table mixed by source: in code point order, null last, sources
    weigh 1, 2 and 3 in turn, and no document is taken more than three times."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    names = [r["source"] for r in docs.select("source").distinct().orderBy(F.asc_nulls_last("source")).collect()]
    return mix_sources(docs, {name: 1 + i % 3 for i, name in enumerate(names)}).select("doc_id", "size", "source_size", "target", "taken", "copies")
