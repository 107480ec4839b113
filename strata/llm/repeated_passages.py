"""Cut passages that an earlier document already has, by sorting suffixes.

Every start of a passage is a suffix, ordered by its first ``length`` bytes; equal
passages become neighbours. Suffixes travel in pieces: neighbouring starts whose
passages have the same least n-gram hash share one stretch of text. Equal passages
have equal hashes, so they meet in one task wherever they stand. Pieces that repeat
word for word are settled as soon as they meet, first within the task that reads them:
a passage that very many documents share is sent on once per task, not once per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import stored, text_or_empty
from strata.llm.text import buffers, mix, slices

_NGRAM = 16
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC4CEB9FE1A85EC53], np.uint64)
#: The most passages of one piece.
_WIDEST = 64
_HELD_BYTES = 1 << 25
_BLOCK = 1 << 18
_PIECES = "part int, keys binary, docs binary, twins binary, at binary, sizes binary, text binary"
_SPANS = "doc long, twin long, start long, stop long"


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int, shallow: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes of ``data`` by their first ``length`` bytes (8 at least).

    Returns the order and where in it each run of equal ones begins. Deep-shallow
    sorting: a multikey quicksort goes on with the ties of each key until ``shallow``
    bytes are equal; what still ties then shares long prefixes and is put in order by
    blind tries, which look only at the places where a group divides."""
    words = np.ndarray((len(data) - 3,), ">u8", np.append(data, np.zeros(4, np.uint8)), strides=(1,)).astype(np.uint64)
    half = np.uint64(32)
    order = np.argsort(words[starts])
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = np.diff(words[starts[order]]) != 0

    def divide(tied: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Sort the members of each group by four bytes; return those that still tie."""
        key = np.cumsum(new[tied], dtype=np.uint64) << half | words[starts[order[tied]] + depth] >> half
        by = np.argsort(key)
        order[tied], key = order[tied[by]], key[by]
        new[tied[1:]] |= key[1:] != key[:-1]
        return tied[~(new[tied] & new[tied + 1])]

    tied = np.flatnonzero(~(new[:-1] & new[1:]))
    for depth in range(8, min(shallow, length - 7), 4):
        tied = divide(tied, depth)
    depths = [*range(min(shallow, length - 8), length - 8, 8), length - 8]
    places = np.array([d + part for d in depths for part in (0, 4)])
    while len(tied):
        heads = np.flatnonzero(new[tied])
        sizes = np.diff(heads, append=len(tied))
        own = starts[order[tied]]
        head = np.repeat(own[heads], sizes)
        branch = np.full(len(tied), len(places), np.uint8)
        for level in range(len(depths) - 1, -1, -1):
            unlike = words[own + depths[level]] ^ words[head + depths[level]]
            branch = np.where(unlike != 0, np.uint8(2 * level) + (unlike >> half == 0), branch)
        branch = np.repeat(np.minimum.reduceat(branch, heads), sizes)
        parted = branch < len(places)
        tied = divide(tied[parted], places[branch[parted]])
    return order, np.flatnonzero(new[:-1])


class Pieces(NamedTuple):
    """Stretches of text with ``sizes`` passages each, the first at byte ``at`` of a document.
    ``twins`` tell apart documents that have the same id."""

    keys: np.ndarray
    docs: np.ndarray
    twins: np.ndarray
    at: np.ndarray
    sizes: np.ndarray
    text: np.ndarray

    def offsets(self, length: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.sizes.astype(np.int64) + length - 1)])

    def cut(self, edges: np.ndarray, length: int) -> Iterator[Pieces]:
        """The rows between neighbouring edges."""
        offsets = self.offsets(length)
        for a, b in zip(edges[:-1], edges[1:]):
            yield Pieces(*(c[a:b] for c in self[:5]), self.text[offsets[a] : offsets[b]])

    def take(self, rows: np.ndarray, length: int) -> Pieces:
        _, _, text = self.texts(length).take(pa.array(rows, pa.int64())).buffers()
        size = int(self.sizes[rows].sum(dtype=np.int64)) + len(rows) * (length - 1)
        return Pieces(*(c[rows] for c in self[:5]), np.frombuffer(text, np.uint8, size) if size else self.text[:0])

    def texts(self, length: int) -> pa.LargeBinaryArray:
        """The text of each piece. Arrow copies and compares them without an index per byte,
        which would take eight times the text's memory."""
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self.keys), [None, *map(pa.py_buffer, (self.offsets(length), self.text))])


_TYPES = Pieces("<u4", "<i8", "<i8", "<u4", "u1", "u1")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def _joined(parts: list[Pieces]) -> Pieces:
    return Pieces(*(np.concatenate(c) for c in zip(*parts)))


def _ends(whole: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the stretch of true values around each start ends."""
    stops = np.append(np.flatnonzero(~whole), len(whole))
    return stops[np.searchsorted(stops, starts)]


def cut_pieces(batch: pa.RecordBatch, length: int, turn: int, turns: int) -> Iterator[Pieces]:
    """The pieces of documents (doc, twin, text) whose hash belongs to this turn."""
    offsets, data = buffers(batch["text"])
    ids, twins = (batch[c].to_numpy() for c in ("doc", "twin"))
    for a in range(0, len(data) - length + 1, _BLOCK):
        b = min(a + _BLOCK, len(data) - length + 1)
        words = np.ndarray((b - a + length - 8,), "<u8", data[a:], strides=(1,)).astype(np.uint64)
        least = ((words[: 8 - _NGRAM] * _FACTORS[0] + words[_NGRAM - 8 :]) * _FACTORS[1] >> np.uint64(32)).astype(np.uint32)
        width, seen = length - _NGRAM + 1, 1
        while seen < width:
            step = min(seen, width - seen)
            least, seen = np.minimum(least[:-step], least[step:]), seen + step
        begins = np.ones(b - a, bool)
        begins[1:] = least[1:] != least[:-1]
        first, last = (int(np.searchsorted(offsets, at, "right")) for at in (a, b + length))
        whole = np.ones(b - a, bool)
        for start, end in zip(offsets[max(first - 1, 0) : last].tolist(), offsets[max(first, 1) : last + 1].tolist()):
            whole[max(start, end - length + 1, a) - a : max(end - a, 0)] = False
            begins[start - a : start - a + 1] = a <= start
        run = np.flatnonzero(begins & whole)
        if not len(run):
            continue
        ends = np.minimum(np.append(run[1:], b - a), _ends(whole, run))
        # A run of more than the widest piece is cut into several.
        cuts = -(-(ends - run) // _WIDEST)
        nth = _ranges(np.zeros(len(run), np.int64), cuts)
        starts = np.repeat(run, cuts) + nth * _WIDEST
        sizes = np.minimum(np.repeat(ends, cuts) - starts, _WIDEST)
        keys = mix(least[starts].astype(np.uint64))
        own = keys % np.uint64(turns) == turn
        starts, sizes, keys = starts[own] + a, sizes[own], keys[own] >> np.uint64(32)
        doc = np.searchsorted(offsets, starts, "right") - 1
        columns = keys, ids[doc], twins[doc], starts - offsets[doc], sizes, data[_ranges(starts, sizes + length - 1)]
        yield Pieces(*(c.astype(t) for c, t in zip(columns, _TYPES)))


def _settle(pieces: Pieces, length: int) -> tuple[Pieces, Pieces]:
    """Of equal pieces, those of the smallest document go on, by key, as second result. The
    others, the first result, are repeats as a whole and need no text any more."""
    same = pieces.texts(length).dictionary_encode().indices.to_numpy()
    least = np.full(len(same), np.iinfo(np.int64).max)
    np.minimum.at(least, same, pieces.docs)
    repeats = pieces.docs > least[same]
    left = np.flatnonzero(~repeats)
    left = left[np.argsort(pieces.keys[left], kind="stable")]
    return Pieces(*(c[repeats] for c in pieces[:5]), pieces.text[:0]), pieces.take(left, length)


def _spans(pieces: Pieces, rows: np.ndarray | slice, first: np.ndarray | int, count: np.ndarray, length: int) -> pa.RecordBatch:
    """What ``count`` passages of a piece cover together, from its passage ``first`` on."""
    start = pieces.at[rows].astype(np.int64) + first
    columns = pieces.docs[rows], pieces.twins[rows], start, start + count + length - 1
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "twin", "start", "stop"])


def _repeated(pieces: Pieces, length: int) -> pa.RecordBatch:
    """The spans of passages that a smaller document has as well."""
    sizes = pieces.sizes.astype(np.int64)
    piece, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
    order, runs = sort_suffixes(pieces.text, _ranges(pieces.offsets(length)[:-1], sizes), length)
    docs = pieces.docs[piece[order]]
    found = np.zeros(len(order) + 2, bool)
    found[1 + order] = docs > np.repeat(np.minimum.reduceat(docs, runs), np.diff(np.r_[runs, len(docs)]))
    border = np.zeros(len(order) + 1, bool)
    border[first] = border[-1] = True
    starts = np.flatnonzero(found[1:] & (border | ~found[:-1]))
    stops = np.flatnonzero(found[:-1] & (border | ~found[1:]))
    return _spans(pieces, piece[starts], starts - first[piece[starts]], stops - starts, length)


def _blocks(pieces: Pieces, length: int) -> Iterator[Pieces]:
    """Cut pieces into blocks of about 260,000 passages; those of one key stay together."""
    order = np.argsort(pieces.keys, kind="stable")
    keys, through = pieces.keys[order], np.cumsum(pieces.sizes[order].astype(np.int64))
    edges = [0]
    while edges[-1] < len(order):
        last = np.searchsorted(through, (through[edges[-1] - 1] if edges[-1] else 0) + _BLOCK)
        edges.append(int(np.searchsorted(keys, keys[min(last, len(keys) - 1)], "right")))
    return pieces.take(order, length).cut(np.array(edges), length)


def _row(part: int, pieces: Pieces) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *(pa.array([c.tobytes()]) for c in pieces)], ["part", *Pieces._fields])


def _send(length: int, turn: int, turns: int, parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut texts into pieces and address them to the task that compares their hash."""

    def flush(held: list[Pieces]) -> Iterator[pa.RecordBatch]:
        repeats, left = _settle(_joined(held), length)
        yield _row(turn % parts, repeats)
        part = (left.keys.astype(np.uint64) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for first, own in zip(edges, left.cut(edges, length)):
            yield _row(int(part[first]), own)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Pieces] = []
        size = 0
        for pieces in (p for batch in batches for some in slices(batch) for p in cut_pieces(some, length, turn, turns)):
            held.append(pieces)
            size += len(pieces.text)
            if size > _HELD_BYTES:
                yield from flush(held)
                held, size = [], 0
        if size:
            yield from flush(held)

    return send


def _compare(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find the repeated passages among all pieces of some hashes. Equal pieces are
    settled while they arrive, so only different ones add up in memory."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Pieces] = []
        size, limit = 0, 2 * _HELD_BYTES
        for row in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            pieces = Pieces(*(np.frombuffer(row[c], t) for c, t in zip(Pieces._fields, _TYPES)))
            if not len(pieces.text):
                yield _spans(pieces, slice(None), 0, pieces.sizes.astype(np.int64), length)
                continue
            held.append(pieces)
            size += len(pieces.text)
            if size > limit:
                repeats, left = _settle(_joined(held), length)
                yield _spans(repeats, slice(None), 0, repeats.sizes.astype(np.int64), length)
                held, size = [left], len(left.text)
                limit = max(limit, 2 * size)
        if held:
            for block in _blocks(_joined(held), length):
                yield _repeated(block, length)

    return compare


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the spans out of each text."""
    for batch in batches:
        for some in slices(batch):
            rows = []
            for text, spans in zip(some["text"].cast(pa.binary()).to_pylist(), some["spans"]):
                kept, removed, runs, end = [], 0, 0, 0
                if spans.is_valid:
                    start, stop = (spans.values.field(i).to_numpy() for i in (0, 1))
                    order = np.argsort(start)
                    start, stop = start[order], np.maximum.accumulate(stop[order])
                    first = np.flatnonzero(np.r_[True, start[1:] > stop[:-1]])
                    for a, b in zip(start[first].tolist(), stop[np.r_[first[1:], len(stop)] - 1].tolist()):
                        kept.append(text[end:a])
                        removed, runs, end = removed + b - a, runs + 1, b
                rows.append((len(text), removed, runs, b"".join([*kept, text[end:]])))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([some["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_passages(docs: DataFrame, length: int = 50, turns: int = 2) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes (16 at least) that also
    starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are ignored. Returns
    one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept, the remaining bytes, which may begin or end inside a character. Strings are
    judged on the input. A null id is larger than any other; rows with the same id don't
    cut each other. An empty table gives no rows. The texts are gone over in ``turns``,
    each for a share of the strings, which bounds what is shuffled at once."""
    text = text_or_empty()
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.xxhash64(text).alias("twin"), text.alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = int(1 + size // turns // (16 * _BLOCK))
    spans = []
    for turn in range(turns):
        pieces = keyed.select("doc", "twin", "text").mapInArrow(_send(length, turn, turns, parts), _PIECES)
        spans.append(stored(pieces.repartitionById(parts, F.col("part")).mapInArrow(_compare(length), _SPANS)))
    found = reduce(DataFrame.unionByName, spans).groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    joined = keyed.join(found, ["doc", "twin"], "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each text of the ``documents`` table, as a digest."""
    cut = cut_repeated_passages(spark.read.parquet(f"{base}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
