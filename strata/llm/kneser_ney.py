"""Score texts by an interpolated modified Kneser-Ney model of any order.

Spark counts word sequences by a hash of the whole sequence, so one frequent word or
context is shared out; totals per context are added up after that. The longest sequences
are counted together with those one word shorter, and single words are added up from pairs.
The counts become compact tables in the shared folder. Workers memory-map these files and
look up the sequences of their texts; no process ever loads the model. Counting goes over
the texts in several rounds, each for a share of the contexts, which bounds what is shuffled
at once. A table is put together from parts of its keys, which bounds a worker's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import learns_from, map_shared, scratch_folder, small_batches, stored, text_or_empty, write_shared
from strata.llm.text import mix, slices, tokenise

#: Words are known by 48 bits of their hash. These stand for no word, and a text's start and end.
WORD_BITS = np.uint64((1 << 48) - 1)
NONE, START, END = np.uint64(0), np.uint64(1), np.uint64(2)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "level int, shard int, part int, contexts binary, words binary, longer binary, counts binary"
_TOTALS = "level int, shard int, part int, keys binary, sums binary, n1 long, n2 long, n3 long, n4 long"
_SUMS = "n1 long, n2 long, n3 long, n4 long, total long, tokens long, words long"
_FLUSH = 1 << 20
#: A shard's keys are worked through in this many ranges.
_PARTS = 4


def _narrow(words: np.ndarray) -> bytes:
    return np.ascontiguousarray(words.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _widen(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _share(keys: np.ndarray, shares: int) -> np.ndarray:
    return ((mix(keys) >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)).astype(np.int64)


def _groups(labels: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each label below ``n`` that occurs, and where, in order."""
    labels = labels.astype(np.min_scalar_type(n))  # numbers of 16 bits are sorted much faster
    order = np.argsort(labels, kind="stable")
    cuts = np.searchsorted(labels[order], np.arange(n + 1))
    for label in np.flatnonzero(np.diff(cuts)):
        yield int(label), order[cuts[label] : cuts[label + 1]]


def _dealt(keys: np.ndarray, shards: int, parts: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Each shard and part that has some of the keys, and where these stand. Keys of one part
    are less than those of the next."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    for label, own in _groups(_share(keys, shards) * parts + part, shards * parts):
        yield *divmod(label, parts), own


def _small(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _joined(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(keys * _FACTOR + words)


def _batch(schema: str, *row) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*(c.split() for c in schema.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[t]) for v, t in zip(row, types)], list(names))


class Line:
    """The tokens of several texts (their words, then an end) in one line, a start before each
    text. ``first`` has the offsets of each text's first token. A token's context on a level,
    from 1 on, are the words before it, one fewer than the level. A text's start counts as a
    word; before it there is none."""

    def __init__(self, texts: pa.Array):
        tokens = tokenise(texts)
        self.first = tokens.first + np.arange(len(tokens.first))
        sizes = np.diff(self.first) + 1
        starts = self.first[:-1] + np.arange(len(sizes))
        self.words = np.full(len(tokens.hashes) + 2 * len(sizes), END)
        self.words[starts] = START
        inner = np.ones(len(self.words), bool)
        inner[starts] = inner[starts + sizes - 1] = False
        self.words[inner] = tokens.hashes & WORD_BITS
        self.place = np.arange(len(self.words)) - np.repeat(starts, sizes)

    def turns(self, rounds: int) -> np.ndarray:
        """The round that counts each token, by the word before it. So all counts after a
        context are made in one round. This is gone over in every round, so it costs little."""
        turns = np.zeros(len(self.words), np.uint64)
        turns[1:] = (self.words[:-1] * _FACTOR >> np.uint64(32)) * np.uint64(rounds) >> np.uint64(32)
        return turns

    def having(self, level: int) -> np.ndarray:
        """Which tokens have the level's context."""
        return self.place >= max(1, level - 1)

    def contexts(self, level: int, at: np.ndarray) -> np.ndarray:
        """The keys of the tokens' contexts."""
        keys = np.zeros(len(at), np.uint64)
        for k in range(1, level):
            keys = _joined(keys, self.words[at - k])
        return keys


def _sum_by(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where in ``keys`` each distinct key stands, in order, and the sums of its values."""
    order = np.argsort(keys)
    ordered = keys[order]
    at = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(order)])
    return (order[at], *(np.add.reduceat(v[order], at) if len(at) else v for v in values))


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands, in order, and which of them each key is."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][: len(order)]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


Counts = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _merged(parts: list[Counts]) -> Counts:
    """Counts of distinct (context, word, context with one word more). Those of one context
    lie close together, which compresses well."""
    contexts, words, longer, counts = (np.concatenate(c) for c in zip(*parts))
    near = np.uint64(0xFFFFF << 44)
    keys = (contexts & near) | (_joined(_joined(contexts, words), longer) & ~near)
    at, counts = _sum_by(keys, counts)
    return contexts[at], words[at], longer[at], counts


def _counted(order: int) -> range:
    """The levels whose sequences are shuffled. Each brings the counts of its own level; the
    last one those of the longest sequences too, and the first one those of single words."""
    first = min(order, 2)
    return range(first, max(order, first + 1))


def _count(order: int, shards: int, rounds: int, turn: int, parts: int = 1) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the sequences whose last but one word belongs to this turn."""

    def flush(level: int, some: list[Counts]) -> Iterator[pa.RecordBatch]:
        contexts, words, longer, counts = _merged(some)
        for shard, part, own in _dealt(_joined(contexts, words), shards, parts):
            yield _batch(_COUNTS, level, shard, part, contexts[own].tobytes(), _narrow(words[own]), longer[own].tobytes(), counts[own].astype("<u4").tobytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Counts]] = {level: [] for level in _counted(order)}
        sizes = dict.fromkeys(held, 0)
        for batch in batches:
            for piece in slices(batch):
                line = Line(piece["text"])
                turns = line.turns(rounds) == turn
                at = {level: np.flatnonzero(turns & line.having(level)) for level in range(1, order + 1)}
                contexts = {level: line.contexts(level, own) for level, own in at.items()}
                for level in held:
                    own = at[level]
                    longer = np.full(len(own), NONE)
                    if level < order:
                        longer[line.having(level + 1)[own]] = contexts[level + 1]
                    held[level].append((contexts[level], line.words[own], longer, np.ones(len(own), np.uint64)))
                    sizes[level] += len(own)
                    if sizes[level] > _FLUSH:
                        yield from flush(level, held[level])
                        held[level], sizes[level] = [], 0
        for level, some in held.items():
            if sizes[level]:
                yield from flush(level, some)

    return count


def _by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, Iterator[tuple[int, Iterator[dict]]]]]:
    """Rows of each level and shard, part by part, from sorted input. Read them before the next group."""
    rows = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
    for (level, shard), own in groupby(rows, key=lambda r: (r["level"], r["shard"])):
        yield level, shard, groupby(own, key=lambda r: r["part"])


def merge_counts(parts: Iterator[Counts]) -> Counts:
    """Add up partial counts as they arrive. What is held grows with the distinct
    sequences, not with the number of parts."""
    held, new, size = [], 0, 0
    for part in parts:
        held.append(part)
        new += len(part[0])
        if new > max(size, _FLUSH):
            held = [_merged(held)]
            new, size = 0, len(held[0][0])
    return _merged(held)


def _file(folder: str, name: str, level: int, turn: int, shard: int) -> str:
    return f"{folder}/{name}-{level}-{turn:03d}-{shard:07d}"


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def pack_table(keys: np.ndarray, values: np.ndarray) -> list[bytes]:
    """A table from distinct ascending keys to rows of counts. Leading bits of a key say in
    which of many small buckets it lies, and the 32 bits after them are stored. A count takes
    one byte; those from 255 on stand in a list of their own."""
    bits = max(0, len(keys).bit_length() - 3)
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    flat = values.ravel()
    large = np.flatnonzero(flat >= 255)
    head = np.array([len(keys), bits, values.shape[1], len(large)], "<u8")
    ends = np.searchsorted(bucket, np.arange((1 << bits) + 1)).astype("<u4")
    rest = ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
    return [part.tobytes() for part in (head, large.astype("<u8"), flat[large].astype("<u8"), ends, rest, np.minimum(flat, 255).astype(np.uint8))]


def look_up(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The counts of the keys in a packed table, 0 where a key is absent."""
    n, bits, width, n_large = (int(v) for v in table[:32].view("<u8"))
    cuts = np.cumsum([32, 8 * n_large, 8 * n_large, 4 * ((1 << bits) + 1), 4 * n, n * width])
    large, amounts, ends, rest, values = (table[a:b].view(t) for a, b, t in zip(cuts[:-1], cuts[1:], ("<u8", "<u8", "<u4", "<u4", "u1")))
    bucket = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
    wanted = ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
    low, stop = ends[bucket].astype(np.int64), ends[bucket + 1].astype(np.int64)
    # Step over the smaller keys of each bucket, in halving steps from its largest size on.
    step = 1 << int((stop - low).max(initial=0)).bit_length() >> 1
    while step:
        to = low + step
        low += ((to <= stop) & (rest.take(to - 1, mode="clip") < wanted)) * np.int64(step)
        step >>= 1
    found = np.flatnonzero(low < stop)
    found = found[rest[low[found]] == wanted[found]]
    out = np.zeros((len(keys), width), np.int64)
    at = low[found, None] * width + np.arange(width)
    own = values[at].astype(np.int64)
    many = own == 255
    own[many] = amounts[np.searchsorted(large, at[many].astype(np.uint64))]
    out[found] = own
    return out


def _write_counts(folder: str, order: int, shards: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Store the counts of each shard's sequences; pass on its share of the contexts' totals.
    A sequence counts as often as there are words before it, or as it occurs where it begins a
    text or is of the longest. Single words are passed on: theirs are spread over all shards."""

    def passed(level: int, keys: np.ndarray, sums: np.ndarray, kinds: list[int]) -> Iterator[pa.RecordBatch]:
        for shard, part, own in _dealt(keys, shards, _PARTS):
            yield _batch(_TOTALS, level, shard, part, keys[own].tobytes(), _small(sums[own]).tobytes(), *kinds)
            kinds = [0] * 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for level, shard, parts in _by_shard(batches):
            tables: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for _, rows in parts:
                contexts, words, longer, counts = merge_counts((np.frombuffer(r["contexts"], "<u8"), _widen(r["words"]), np.frombuffer(r["longer"], "<u8"), np.frombuffer(r["counts"], "<u4").astype(np.uint64)) for r in rows)
                whole = _joined(contexts, words)
                at, kept, seen = _sum_by(whole, np.where(longer == NONE, counts, np.uint64(1)), counts)
                if level <= 2:
                    ends = words[at]
                    own, *sums = _sum_by(ends, kept if level == 1 else np.ones_like(kept), seen)
                    yield from passed(1, _joined(np.zeros(len(own), np.uint64), ends[own]), np.stack(sums, axis=1), [0] * 4)
                found = {level: (contexts[at], whole[at], kept)} if level > 1 else {}
                if 1 < level == order - 1:
                    own = np.flatnonzero(longer != NONE)
                    found[order] = longer[own], _joined(longer[own], words[own]), counts[own]
                del contexts, words, longer, counts, whole
                for to, (contexts, keys, kept) in found.items():
                    tables.setdefault(to, []).append((keys, _small(kept)))
                    own, *sums = _sum_by(contexts, kept, *((kept == k).astype(np.uint64) for k in (1, 2)), (kept > 2).astype(np.uint64))
                    yield from passed(to, contexts[own], np.stack(sums, axis=1), _counts_of_counts(kept))
            for to, table in tables.items():
                keys, kept = (np.concatenate(c) for c in zip(*table))
                if to != level:  # the parts follow the order of the shorter sequences
                    own = np.argsort(keys)
                    keys, kept = keys[own], kept[own]
                write_shared(_file(folder, "count", to, turn, shard), iter(pack_table(keys, kept[:, None])))

    return write


def _added(rows: Iterator[dict], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of one part in order, their sums, and how many counts are 1 to 4."""
    keys, sums, kinds = [], [], np.zeros(4, np.int64)
    for r in rows:
        keys.append(np.frombuffer(r["keys"], "<u8"))
        cells = len(keys[-1]) * width
        sums.append(np.frombuffer(r["sums"], f"<u{len(r['sums']) // cells}").reshape(-1, width))
        kinds += [r[f"n{k}"] for k in (1, 2, 3, 4)]
    keys = np.concatenate(keys)
    at, *columns = _sum_by(keys, *np.concatenate(sums).astype(np.uint64).T)
    return keys[at], _small(np.stack(columns, axis=1)), kinds


def _write_totals(folder: str, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Store the totals of each shard's contexts. Single words are passed on, as other rounds
    have counts of them too."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for level, shard, parts in _by_shard(batches):
            if level == 1:
                for part, rows in parts:
                    keys, sums, _ = _added(rows, 2)
                    yield _batch(_TOTALS, level, shard, part, keys.tobytes(), sums.tobytes(), 0, 0, 0, 0)
                continue
            keys, sums, kinds = zip(*(_added(rows, 4) for _, rows in parts))
            write_shared(_file(folder, "total", level, turn, shard), iter(pack_table(np.concatenate(keys), np.concatenate(sums))))
            yield _batch(_TOTALS, level, shard, 0, None, None, *map(int, sum(kinds)))

    return write


def _write_words(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Store the counts of each shard's single words."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for level, shard, parts in _by_shard(batches):
            keys, sums, _ = zip(*(_added(rows, 2) for _, rows in parts))
            keys, sums = np.concatenate(keys), np.concatenate(sums)
            write_shared(_file(folder, "total", level, 0, shard), iter(pack_table(keys, sums)))
            yield _batch(_SUMS, *_counts_of_counts(sums[:, 0]), *map(int, sums.sum(axis=0, dtype=np.int64)), len(keys))

    return write


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, from how many
    counts are 1 to 4; where one of these doesn't occur, three quarters of one."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0, 0.75, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 1, 2, 3])


@dataclass
class Model:
    """Where the files are, and the model's few global figures; ``taken`` has the discounts
    of each level."""

    folder: str
    shards: int
    rounds: int
    taken: list[np.ndarray]
    unseen: float
    total: int
    tokens: int
    words: int

    def _find(self, name: str, level: int, turns: np.ndarray, spread: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """Counts of the keys, 0 where a key is absent; ``turns`` say in which round each was
        counted, ``spread`` are the keys by which they were shared out."""
        out = np.zeros((len(keys), width), np.int64)
        for p, rows in _groups(turns.astype(np.int64) * self.shards + _share(spread, self.shards), self.rounds * self.shards):
            table = _mapped(_file(self.folder, name, level, *divmod(p, self.shards)))
            if len(table):
                out[rows] = look_up(table, keys[rows])
        return out

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: tokens, known tokens, and the log10 probabilities by the smoothed word
        frequencies and by the model."""
        line = Line(texts)
        tokens = np.flatnonzero(line.having(1))
        at, word_at = _distinct(line.words[tokens])
        words = line.words[tokens[at]]
        turns, last = line.turns(self.rounds), _counted(len(self.taken))[-1]
        keys = _joined(np.zeros(len(words), np.uint64), words)
        kept, counts = self._find("total", 1, np.zeros(len(keys)), keys, keys, 2).T
        plain = np.log10((counts + 1) / (self.tokens + self.words + 1))
        chance = (np.maximum(kept - self.taken[0][np.minimum(kept, 3)], 0) / max(self.total, 1) + self.unseen / (self.words + 1))[word_at]
        for level, taken in enumerate(self.taken[1:], 2):
            has = np.flatnonzero(line.having(level)[tokens])
            own = tokens[has]
            contexts = line.contexts(level, own)
            distinct, at = _distinct(contexts)
            total, *kinds = self._find("total", level, turns[own[distinct]], contexts[distinct], contexts[distinct], 4).T
            left = np.where(total > 0, sum(d * k for d, k in zip(taken[1:], kinds)) / np.maximum(total, 1), 1.0)
            known = np.flatnonzero(total[at] > 0)
            kept = np.zeros(len(has), np.int64)
            # Distinct keys in ascending order: repeats cost nothing, and tables are read from front to back.
            whole = _joined(contexts[known], line.words[own[known]])
            distinct, again = _distinct(whole)
            whole, asked = whole[distinct], own[known[distinct]]
            spread = whole if level <= last else _joined(line.contexts(last, asked), line.words[asked])
            kept[known] = self._find("count", level, turns[asked], spread, whole, 1)[again, 0]
            higher = np.maximum(kept - taken[np.minimum(kept, 3)], 0) / np.maximum(total, 1)[at]
            chance[has] = higher + left[at] * chance[has]
        add = lambda values: np.add.reduceat(values, line.first[:-1])
        return np.diff(line.first), add((counts > 0)[word_at].astype(np.int64)), add(plain[word_at]), add(np.log10(chance))


@lru_cache(maxsize=4096)
def _mapped(uri: str) -> np.ndarray:
    try:
        # As a plain array: each cut of a memory map as such takes many times longer.
        return map_shared(uri, np.uint8).view(np.ndarray)
    except FileNotFoundError:  # nothing of this shard was seen
        return np.empty(0, np.uint8)


def train(docs: DataFrame, order: int = 3, rounds: int = 4, round_bytes: int = 4 << 20, shard_bytes: int = 24 << 20) -> Model:
    """Count the sequences of up to ``order`` words in all of ``docs`` (column text; null:
    empty) and store the model. More ``rounds`` need less disk and read the texts more often;
    texts of less than ``round_bytes`` a round take fewer."""
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select(text_or_empty().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rounds = min(rounds, 1 + size // round_bytes)
    shards, folder = 1 + size // (rounds * shard_bytes), scratch_folder(docs.sparkSession)
    dealt = lambda rows: rows.repartition(order * shards, "level", "shard").sortWithinPartitions("level", "shard", "part")
    added = lambda rows, names: rows.agg(*(F.coalesce(F.sum(n), F.lit(0)) for n in names))
    found = []
    with small_batches(docs.sparkSession):
        for turn in range(rounds):
            counts = dealt(texts.mapInArrow(_count(order, shards, rounds, turn, _PARTS), _COUNTS))
            totals = dealt(counts.mapInArrow(_write_counts(folder, order, shards, turn), _TOTALS))
            found.append(stored(totals.mapInArrow(_write_totals(folder, turn), _TOTALS)))
        found = reduce(DataFrame.unionAll, found)
        words = dealt(found.where("level = 1")).mapInArrow(_write_words(folder), _SUMS)
        n1, n2, n3, n4, total, tokens, words = added(words, words.columns).first()
    kinds = {level: row for level, *row in added(found.groupBy("level"), ["n1", "n2", "n3", "n4"]).collect()}
    taken = [discounts(n1, n2, n3, n4), *(discounts(*kinds.get(level, [0] * 4)) for level in range(2, order + 1))]
    unseen = float(taken[0][1:] @ [n1, n2, words - n1 - n2]) / total if total else 1.0
    return Model(folder, shards, rounds, taken, unseen, total, tokens, words)


def score_texts(docs: DataFrame, learns: Column, order: int = 3) -> DataFrame:
    """Score every text by a model of those where ``learns`` holds. It predicts each token
    from up to ``order`` - 1 words before it.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Tokens are the words,
    A-Z lower-cased, then one end. Returns per row: doc_id, held_out (not learnt from),
    n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability
    by word frequencies, one added to each count) and score (by the model). A null text is
    empty and has only its end; with nothing to learn from, all tokens are equally likely."""
    docs = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"), (~learns).alias("held_out"))
    model = train(docs.where(~F.col("held_out")), order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=1 << 20):  # the fastest of the sizes tried
                tokens, known, plain, own = model.score(part["text"])
                columns = [part["doc_id"], part["held_out"], pa.array(tokens), pa.array(known), pa.array(np.full(len(tokens), model.tokens)), pa.array(plain), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return docs.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of the ``documents`` texts. The seventh of the ids whose CRC-32
    leaves 2 modulo 7 is held out."""
    return score_texts(spark.read.parquet(f"{base}/documents.parquet"), learns_from("doc_id", 7, 2))
