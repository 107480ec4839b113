"""Near duplicates by an exact Jaccard join of word n-grams.

Two sets whose similarity reaches the limit differ in few n-grams. The domain of
n-grams is cut into parts, and signatures are hashes of what a set holds in chosen subsets
of them, so many that the sets agree on at least one. Each set is signed for its own band
of sizes and the next. Of sets that share a signature, short vectors of parity bits rule out
nearly all that aren't similar. The rest form clusters, in which whole sets are compared,
in blocks, and the links found are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.shared import rows_among, stored, text_or_empty
from strata.llm.text import mix, ngrams, slices, tokenise


@lru_cache(maxsize=1 << 16)
def band(size: int, percent: int) -> tuple[int, int]:
    """Number and largest size of the band that holds ``size``. Sets of similarity
    ``percent`` or more lie in the same or in neighbouring bands."""
    number, top = 0, _top(1, percent)
    while top < size:
        number, top = number + 1, _top(top + 1, percent)
    return number, top


def _top(lowest: int, percent: int) -> int:
    """A band reaches up to about 1.4 times its lowest size, in steps of the similarity
    limit: in wider ones parts hold too few shingles, in narrower ones more sets need two."""
    for _ in range(max(1, int(math.log(0.7) / math.log(percent / 100))) if percent < 100 else 1):
        lowest = lowest * 100 // percent
    return lowest


def signatures(shingles: np.ndarray, percent: int, parts: int) -> np.ndarray:
    """Hashes of subsets of the domain's parts, for the set's band and, where larger sets may
    be similar, the next. Bands in which similar sets are equal need none.

    The domain is cut into so many groups that one of them holds at most one differing
    shingle, and each group into ``parts`` parts, all but one of which then agree."""
    number, top = band(len(shingles), percent)
    bands = [(number, top)]
    if 100 * len(shingles) >= percent * (top + 1):
        bands.append((number + 1, _top(top + 1, percent)))
    found = [np.empty(0, np.uint64)]
    for number, top in bands:
        differing = 2 * top * (100 - percent) // (100 + percent)
        if differing:
            cells = (differing + 2) // 2 * parts
            sums = np.zeros(cells, np.uint64)
            np.add.at(sums, ((shingles >> np.uint64(20)) % np.uint64(cells)).astype(np.int64), mix(shingles))
            sums = sums.reshape(-1, parts)
            names = np.arange(cells, dtype=np.uint64) + np.uint64(number << 32)
            found.append(mix((sums.sum(axis=1, keepdims=True) - sums).ravel() + mix(names)))
    return np.concatenate(found)


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bit per bucket of the domain: whether it holds an odd number of the shingles. Two
    sets differ in at least as many shingles as these bits. A vector with half the buckets
    is the exclusive or of both halves. A cell's largest set may have 1.75 times the shingles of
    its smallest, whose buckets must still tell it from others."""
    buckets = max(64, 1 << int(1.4 * len(shingles)).bit_length())
    odd = np.bincount((shingles >> np.uint64(8)).astype(np.int64) & (buckets - 1), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _sets(part: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    hashes, first = ngrams(tokenise(part["text"]), width)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(hashes[a:b])


def _reach(n: int, keep: Callable[[np.ndarray], Any], near: Callable[[int, Any], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items, the first item of its component. ``near`` compares an item
    with those not reached yet, as ``keep`` prepares them, so copies of one text cost little."""
    root, left, queue = np.arange(n), np.arange(n), []
    rest = keep(left)
    while len(left):
        item = queue.pop() if queue else left[0]
        hit = near(item, rest)
        if hit.any():
            found = left[hit]
            root[found] = root[item]
            queue.extend(found[found != item])
            left = left[~hit]
            rest = keep(left)
    return root


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first one of its component, by the similarity of whole sets."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.zeros(ids.max() + 1, np.int64)

    def keep(left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        chosen = np.zeros(len(sets), bool)
        chosen[left] = True
        return ids[np.repeat(chosen, sizes)], np.cumsum(sizes[left]) - sizes[left], sizes[left]

    def near(i: int, rest: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        members, starts, others = rest
        own = ids[ends[i] - sizes[i] : ends[i]]
        here[own] = 1
        shared = np.add.reduceat(here[members], starts)
        here[own] = 0
        return 100 * shared >= percent * (sizes[i] + others - shared)

    return _reach(len(sets), keep, near)


def maybe_linked(sizes: np.ndarray, parities: list[bytes], percent: int) -> np.ndarray:
    """As ``linked``, by parity bits: no link is missed, and few are found that don't exist."""
    width = min(map(len, parities)) // 8
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, width)) for p in parities])

    def near(i: int, left: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        differing = np.bitwise_count(left[0] ^ bits[i]).sum(axis=1, dtype=np.int64)
        return (100 + percent) * differing <= (100 - percent) * (left[1] + sizes[i])

    return _reach(len(sizes), lambda left: (bits[left], sizes[left]), near)


def _link_cells(rows: DataFrame, link: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Apply ``link`` to the rows of each cell (cell, i, j) and return the links (u, v) from
    sets to the first of their component there. A task holds one cell at a time."""
    cell = ["cell", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        last = None

        def links(tables: list[pa.Table]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            table = pa.concat_tables(tables)
            ids = table["set_id"].to_numpy()
            if len(ids) > 1:
                root = link(table)
                apart = root != np.arange(len(ids))
                yield ids[apart], ids[root[apart]]

        def found() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal held, last
            for batch in batches:
                if not batch.num_rows:
                    continue
                table = pa.Table.from_batches([batch])
                keys = np.stack([batch[c].to_numpy() for c in cell])
                starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
                for start, end in zip(starts, np.r_[starts[1:], batch.num_rows]):
                    if held and tuple(keys[:, start]) != last:
                        yield from links(held)
                        held = []
                    held.append(table.slice(start, end - start))
                    last = tuple(keys[:, start])
            if held:
                yield from links(held)

        for u, v in found():
            if len(u):
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    return rows.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(run, "u long, v long")


def _paired(rows: DataFrame, blocks: str) -> DataFrame:
    """Put rows of a large cell into ``blocks`` blocks, of which each two make a cell."""
    own = rows.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col(blocks)).cast("int"))
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    return pairs.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("own", "other", blocks)


def _clusters(signed: list[DataFrame], known: DataFrame, percent: int, most: int) -> DataFrame:
    """Sets (node) under the label of their cluster: sets that share a signature and whose
    parity bits allow a link, directly or through others.

    ``signed`` has the signatures in shares that have none in common. Each share is shuffled
    on its own, and so are the parity bits sent to it, which bounds what lies on disk."""
    alike = Window.partitionBy("signature")

    def shared(rows: DataFrame) -> DataFrame:
        rows = rows.select("*", F.min("set_id").over(alike).alias("a"), F.max("set_id").over(alike).alias("b")).where("a != b")
        return stored(rows.select("signature", "set_id").distinct())

    shares = [shared(rows) for rows in signed]
    groups = reduce(DataFrame.unionByName, shares).groupBy("signature").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("x"), F.bit_xor("set_id").alias("y"))
    # Of signatures with the same sets, one counts.
    groups = groups.groupBy("n", "x", "y").agg(F.min("signature").alias("signature"))
    groups = stored(groups.select("signature", F.ceil(F.col("n") / most).alias("blocks")))

    def links(share: DataFrame) -> DataFrame:
        rows = share.join(groups, "signature").join(known.select("set_id", "n_shingles", "parity"), "set_id")
        cells = _paired(rows.withColumnRenamed("signature", "cell"), "blocks")
        return stored(_link_cells(cells, lambda t: maybe_linked(t["n_shingles"].to_numpy(), t["parity"].to_pylist(), percent)))

    return connected_components(reduce(DataFrame.unionByName, [links(share) for share in shares]))


def _links(clusters: DataFrame, known: DataFrame, docs: DataFrame, link: Callable[[pa.Table], np.ndarray], block: int) -> DataFrame:
    """Links between whole sets of one cluster.

    A cluster is cut into blocks of about ``block`` shingles, and each block is compared
    together with the cluster's first set. Whatever isn't linked to that one then meets
    all blocks: any further link between components has such a set at one end."""
    members = clusters.unionByName(clusters.select(F.col("label").alias("node"), "label").distinct())
    members = stored(members.select(F.col("node").alias("set_id"), F.col("label").alias("cell")).join(known.select("set_id", "doc_id", "n_shingles"), "set_id"))
    docs = rows_among(docs, members)
    blocks = members.groupBy("cell").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"))
    members = members.join(blocks, "cell").withColumn("j", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    centre = members.where("set_id = cell").withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = members.where("set_id != cell").unionByName(centre).withColumn("i", F.lit(0))
    found = stored(_link_cells(cells.join(docs, "doc_id"), link))

    large = stored(members.where("blocks > 1"))
    joined = connected_components(found.join(large.select(F.col("set_id").alias("u")), "u", "left_semi"))
    apart = stored(large.join(joined, F.col("set_id") == F.col("node"), "left").where("coalesce(label, set_id) != cell").drop("node", "label"))
    shares = apart.groupBy("cell").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("shares"))
    apart = apart.join(shares, "cell").withColumn("i", F.pmod(F.xxhash64("set_id", F.lit(1)), "shares").cast("int"))
    apart = apart.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    others = large.join(shares, "cell").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    cells = apart.unionByName(others).select("cell", "i", "j", "set_id", "doc_id").distinct()
    return found.unionByName(_link_cells(cells.join(docs, "doc_id"), link))


def similar_texts(docs: DataFrame, *, width: int = 5, percent: int = 80, parts: int = 2, block: int = 500_000, rounds: int = 4) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles, A-Z lower-cased, have a
    Jaccard similarity of at least ``percent`` / 100, directly or through others.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored. Returns per
    row: doc_id, n_shingles and component_id, the smallest doc_id of its group. A text
    with fewer words has them all as its one shingle; a null text or one without words has
    none and is a group of its own. More ``parts`` give more signatures, which cover more
    shingles each. ``block`` bounds the shingles compared in one task. Signatures are made
    and compared in ``rounds`` rounds: more of them read the texts more often and need less
    disk."""
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray], list[int | None]]]:
        for batch in batches:
            for part in slices(batch):
                sets = list(_sets(part, width))
                keys = [int(mix(mix(s).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None for s in sets]
                yield part["doc_id"].to_pylist(), sets, keys

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets, keys in described(batches):
            columns = [pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.int64()), pa.array([parity(s).tobytes() for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "parity"])

    def signed(share: int) -> DataFrame:
        def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int | None] = {None}  # a task sends the signatures of equal sets once
            for _, sets, keys in described(batches):
                new = {key: shingles for shingles, key in zip(sets, keys) if key not in seen}
                seen.update(new)
                found = [signatures(shingles, percent, parts) for shingles in new.values()]
                found = [f[f % np.uint64(rounds) == share].view(np.int64) for f in found]
                if found:
                    owners = np.repeat(np.array(list(new), np.int64), [len(f) for f in found])
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(owners)], ["signature", "set_id"])

        return docs.mapInArrow(sign, "signature long, set_id long")

    def link(cell: pa.Table) -> np.ndarray:
        return linked(list(_sets(cell.select(["text"]).combine_chunks().to_batches()[0], width)), percent)

    sets = stored(docs.mapInArrow(describe, "doc_id long, n_shingles long, set_id long, parity binary"))
    known = stored(sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("parity").alias("parity")))
    clusters = _clusters([signed(share) for share in range(rounds)], known, percent, block // 20)
    links = connected_components(_links(clusters, known, docs, link, block))
    grouped = stored(sets.join(links, F.col("set_id") == F.col("node"), "left").select("doc_id", "n_shingles", F.coalesce("label", "set_id").alias("group")))
    first = stored(grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"))
    return grouped.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of ``documents`` that share at least nine tenths of their three-word shingles."""
    return similar_texts(spark.read.parquet(f"{base}/documents.parquet"), width=3, percent=90, parts=3)
