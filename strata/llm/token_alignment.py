"""Align the tokens of two tokenizers over the same text.

Where a token of both ends at the same byte, a group ends: the smallest stretches that
both tokenizers cut alike. Documents whose tokens don't spell the text are left out.
Which ids of one vocabulary stand for which of the other is counted over the corpus.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import map_shared, scratch_folder, stored, text_or_empty, write_shared
from strata.llm.text import slices

#: No token of either kind spans a word's end and the space after it.
_NEXT_WORD = re.compile(r"(?<=\S) ")
#: How byte-level tokenizers cut a text before they merge.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
_PAIR = np.int64(1 << 32)


def byte_alphabet() -> dict[str, int]:
    """The character by which byte-level tokenizers write each byte: itself if it is
    printable Latin-1, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_vocabulary(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer file; none for special tokens. The
    file must list its merges by the id they make, as is usual: their ids are their ranks."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    alphabet, special = byte_alphabet(), {t["id"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} doesn't rank its merges by id")
    tokens = [b""] * (1 + max(vocabulary.values()))
    for token, i in vocabulary.items():
        if i not in special:
            tokens[i] = bytes(alphabet[c] for c in token)
    return tokens


class _Numbers(dict):
    """Numbers words in the order they are first asked for, and lists the new ones."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class TokenPairs:
    """Both tokenizers' ids of texts, each text after one space.

    Each distinct word is encoded once and then looked up, as long as the words known
    take no more than ``most_bytes``; then it starts anew."""

    def __init__(self, a_path: str, b_path: str, most_bytes: int = 1 << 27):
        self.a_bytes = byte_level_vocabulary(a_path)
        self.a = tiktoken.Encoding(a_path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.space = self.b.piece_to_id("▁")
        self.lengths = [np.array([len(t) for t in tokens], np.int64) for tokens in (self.a_bytes, self.b_bytes)]
        self.most_bytes = most_bytes
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.size = 0
        self.fits = np.empty(0, bool)
        self.ids = [np.empty(0, np.int32), np.empty(0, np.int32)]
        self.first = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def _encode(self, words: list[str]) -> tuple[bool, list[np.ndarray], list[np.ndarray]]:
        """Whether both tokenizers give the words back, joined by spaces; their ids, and how
        many belong to each word."""
        text = " ".join(words)
        ids = [self.a.encode_to_numpy(" " + text), np.array(self.b.encode(text) if text else [self.space])]
        sizes = np.array([1 + len(w.encode()) for w in words])
        whole = (" " + text).encode()
        fits = all(whole == b"".join([tokens[i] for i in own.tolist()]) for own, tokens in zip(ids, (self.a_bytes, self.b_bytes)))
        if not fits:
            return False, [i[:0] for i in ids], [np.zeros(len(words), np.int64)] * 2
        ends = [np.searchsorted(np.cumsum(length[own]), np.cumsum(sizes)) + 1 for length, own in zip(self.lengths, ids)]
        return True, ids, [np.diff(e, prepend=0) for e in ends]

    def _learn(self, words: list[str]) -> None:
        """Encode words in runs of a few hundred; where one isn't given back, word by word. A
        word that ends in white space would run into the next one, so it ends its run."""
        cuts = sorted({*range(0, len(words), 256), len(words), *(i + 1 for i, w in enumerate(words) if not w or w[-1].isspace())})
        parts = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            run = self._encode(words[a:b])
            parts += [(*run, b - a)] if run[0] else [(*self._encode([w]), 1) for w in words[a:b]]
        self.fits = np.concatenate([self.fits, *(np.full(n, fits) for fits, _, _, n in parts)])
        for side in (0, 1):
            self.ids[side] = np.concatenate([self.ids[side], *(ids[side] for _, ids, _, _ in parts)]).astype(np.int32)
            self.first[side] = np.append(self.first[side], self.first[side][-1] + np.cumsum(np.concatenate([counts[side] for _, _, counts, _ in parts])))
        self.size += 120 * len(words) + 9 * sum(map(len, words))

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per tokenizer, the ids of all texts and the offsets of each text's first. A text
        that is empty, or that either tokenizer doesn't give back whole, has none."""
        if self.size > self.most_bytes:
            self._forget()
        words = [_NEXT_WORD.split(t) if t else [] for t in texts]
        counts = np.array([len(w) for w in words])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        text = np.repeat(np.arange(len(texts)), counts)
        spoilt = np.bincount(text[~self.fits[at]], minlength=len(texts)) > 0
        at, text = at[~spoilt[text]], text[~spoilt[text]]
        ids, offsets = [], []
        for own, first in zip(self.ids, self.first):
            sizes = first[at + 1] - first[at]
            before = np.cumsum(sizes) - sizes
            ids.append(own[np.repeat(first[at] - before, sizes) + np.arange(sizes.sum())])
            offsets.append(np.concatenate([[0], np.cumsum(np.bincount(text, sizes, len(texts)).astype(np.int64))]))
        return ids, offsets


def irregular_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The groups of two arrays of ascending ends that aren't one token each, as rows
    (first in a, after last in a, first in b, after last in b).

    Along a one-to-one stretch both arrays agree at a fixed shift, so steps of doubling
    width are compared at once. Where they part, the end that lags moves on until both
    meet again, which gives the new shift. Both arrays end with the same number."""
    a_bytes, b_bytes = (np.ascontiguousarray(e, np.int64).tobytes() for e in (a_ends, b_ends))
    a, b = memoryview(a_bytes).cast("q"), memoryview(b_bytes).cast("q")
    found = array("q")
    # Places in bytes, eight an end.
    i = j = 0
    n = len(a_bytes)
    while i < n:
        step = 32
        while i < n and a_bytes[i : i + step] == b_bytes[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 8 and i < n:
            step //= 2
            if a_bytes[i : i + step] == b_bytes[j : j + step]:
                i, j = i + step, j + step
        if i >= n:
            break
        i, j = i // 8, j // 8
        found.extend((i, j))
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        found.extend((i + 1, j + 1))
        i, j = 8 * i + 8, 8 * j + 8
    return np.array(found, np.int64).reshape(-1, 4)[:, [0, 2, 1, 3]]


def _sizes(n: int, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and size of each group, when all but the given ones have one token."""
    leads = np.ones(n, bool)
    more = stops - starts - 1
    leads[np.repeat(starts + 1 - (np.cumsum(more) - more), more) + np.arange(more.sum())] = False
    first = np.flatnonzero(leads)
    return first, np.diff(first, append=n).astype(np.int32)


_COLUMNS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]


def _align(a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = TokenPairs(a_path, b_path)
        for batch in batches:
            for some in slices(batch, size=1 << 20):
                ids, offsets = pairs.encode(some["text"].to_pylist())
                # All texts together are one text: both tokenizers end a token where a text ends.
                ends = [np.cumsum(length[own]) for length, own in zip(pairs.lengths, ids)]
                odd = irregular_groups(*ends)
                lists = [pa.ListArray.from_arrays(o.astype(np.int32), own) for o, own in zip(offsets, ids)]
                for side in (0, 1):
                    first, sizes = _sizes(len(ids[side]), odd[:, 2 * side], odd[:, 2 * side + 1])
                    lists.append(pa.ListArray.from_arrays(np.searchsorted(first, offsets[side]).astype(np.int32), sizes))
                yield pa.RecordBatch.from_arrays([some["doc_id"], *lists], ["doc_id", *_COLUMNS])

    return align


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Encode each text by a byte-level tokenizer file (A) and a sentencepiece model (B)
    and group the tokens that cover the same bytes.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A is given the text
    after one space, which B adds by itself. Returns one row per input row: doc_id, a_ids
    and b_ids, and the number of ids of each group, a_sizes and b_sizes. Strings of special
    tokens count as text. A text that is null, empty or not given back whole by both has
    empty lists; rows with the same id are independent. An empty table gives no rows."""
    return _texts(docs).mapInArrow(_align(a_path, b_path), _ALIGNED)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def _packed(a_path: str, b_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Align texts, each document's four lists compressed into one value. Spark hands over
    thousands of rows at once, which as plain lists take several times their texts' size."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align(a_path, b_path)(batches):
            lists = [_values(batch[c]) for c in _COLUMNS]
            whole = [np.concatenate([v[o[i] : o[i + 1]] for v, o in lists]).tobytes() for i in range(batch.num_rows)]
            sizes = [pa.array(np.diff(o), pa.int64()) for _, o in lists[:3]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *sizes, pa.array([pa.compress(w, "zstd", asbytes=True) for w in whole], pa.binary())], ["doc_id", "n_a", "n_b", "n_groups", "lists"])

    return pack


def _unpacked(batch: pa.RecordBatch, tokens: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """The aligned documents of a packed batch, about so many tokens at a time."""
    counts = np.stack([batch[c].to_numpy() for c in ("n_a", "n_b", "n_groups", "n_groups")])
    ends = np.cumsum(counts[0])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + tokens, "right")))
        own = counts[:, start:stop]
        whole = [np.frombuffer(pa.decompress(v, int(4 * n), "zstd"), np.int32) for v, n in zip(batch["lists"][start:stop].to_pylist(), own.sum(0))]
        parts = zip(*(np.split(w, np.cumsum(n)[:-1]) for w, n in zip(whole, own.T)))
        lists = [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(n)]).astype(np.int32), np.concatenate(p)) for n, p in zip(own, parts)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"][start:stop], *lists], ["doc_id", *_COLUMNS])
        start = stop


def _values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the offsets of each row's first."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of an A and a B token in the same group, as one number, and its row."""
    (a_ids, _), (b_ids, _), (a_sizes, groups), (b_sizes, _) = (_values(batch[c]) for c in _COLUMNS)
    made = a_sizes.astype(np.int64) * b_sizes
    group = np.repeat(np.arange(len(made)), made)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(made) - made, made)
    wide = b_sizes[group]
    a = a_ids[(np.cumsum(a_sizes) - a_sizes)[group] + nth // wide]
    b = b_ids[(np.cumsum(b_sizes) - b_sizes)[group] + nth % wide]
    return a * _PAIR + b, np.searchsorted(groups, group, "right") - 1


def _count_links(packed: DataFrame) -> DataFrame:
    """How many documents link each pair of ids: pair (A id * 2**32 + B id) and docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in _unpacked(batch):
                pairs, rows = _links(some)
                order = np.argsort(pairs, kind="stable")
                pairs, rows = pairs[order], rows[order]
                new = np.flatnonzero((np.diff(pairs, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
                distinct, docs = np.unique(pairs[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(docs.astype(np.int64))], ["pair", "docs"])

    return packed.mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))


def _write_counts(counts: DataFrame, folder: str) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Write pairs and counts as sorted arrays, a file for each range of pairs. Returns the
    files' first pairs and names, and the largest count of each A id."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            pairs, docs = (np.concatenate([b[c].to_numpy() for b in parts]) for c in ("pair", "docs"))
            name = f"{folder}/{pairs[0]}"
            write_shared(name, iter([np.stack([pairs, docs]).tobytes()]))
            ids = pairs >> 32
            heads = np.flatnonzero(np.diff(ids, prepend=-1))
            best = np.stack([ids[heads], np.maximum.reduceat(docs, heads)])
            yield pa.RecordBatch.from_arrays([pa.array([pairs[0]]), pa.array([name]), pa.array([best.tobytes()])], ["first", "name", "best"])

    size = counts.count()
    files = counts.repartitionByRange(1 + size // 4_000_000, "pair").sortWithinPartitions("pair").mapInArrow(write, "first long, name string, best binary")
    rows = sorted(files.collect())
    best = np.concatenate([np.empty((2, 0), np.int64), *(np.frombuffer(r.best, np.int64).reshape(2, -1) for r in rows)], 1)
    most = np.zeros(int(best[0].max(initial=0)) + 1, np.int64)
    np.maximum.at(most, best[0], best[1])
    return np.array([r["first"] for r in rows]), [r["name"] for r in rows], most


@lru_cache(1)
def _digits(most: int) -> np.ndarray:
    """The decimal digits of all numbers below ``most``, one row each, filled up with zero bytes."""
    texts = np.arange(most).astype(f"S{len(str(most))}")
    return texts.view(np.uint8).reshape(most, -1)


def _written(ids: np.ndarray, after: np.ndarray, offsets: np.ndarray) -> list[str]:
    """The decimal ids of each row, each followed by its character, but for the last one."""
    digits = _digits(1 << int(ids.max(initial=1)).bit_length())
    marked = np.concatenate([digits[ids], after[:, None]], 1)
    filled = marked != 0
    text = marked[filled].tobytes().decode()
    ends = np.concatenate([[0], np.cumsum(filled.sum(1))])[offsets]
    return [text[a : max(a, b - 1)] for a, b in zip(ends[:-1], ends[1:])]


def _groups(batch: pa.RecordBatch) -> list[str]:
    """Each document's groups, such as ``5,8|3;7|1,2``."""
    columns = [_values(batch[c]) for c in _COLUMNS]
    (a, a_rows), (b, b_rows), (a_sizes, _), (b_sizes, _) = columns
    a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
    ids, after = np.empty(len(a) + len(b), np.int32), np.full(len(a) + len(b), ord(","), np.uint8)
    a_at = np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)
    b_at = np.arange(len(b)) + np.repeat(a_ends, b_sizes)
    ids[a_at], ids[b_at] = a, b
    after[a_at[a_ends - 1]], after[b_at[b_ends - 1]] = ord("|"), ord(";")
    return _written(ids, after, a_rows + b_rows)


def link_statistics(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of documents as ``align_tokens`` does, and weigh their links by how
    many documents have the same.

    A link is an A and a B token of one group. Returns per input row: doc_id, n_a, n_b,
    n_groups, n_links, n_best (links whose pair of ids is, ties included, the most common
    one of its A id), count_sum (the documents that have each link's pair, summed up) and
    groups, the ids as text (``5,8|3;7|1,2``)."""
    packed = stored(_texts(docs).mapInArrow(_packed(a_path, b_path), "doc_id long, n_a long, n_b long, n_groups long, lists binary"))
    firsts, names, most = _write_counts(stored(_count_links(packed)), scratch_folder(docs.sparkSession))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = [map_shared(name, np.int64).reshape(2, -1) for name in names]
        for batch in batches:
            for some in _unpacked(batch):
                pairs, rows = _links(some)
                distinct, back = np.unique(pairs, return_inverse=True)
                edges = [*np.searchsorted(distinct, firsts), len(distinct)]
                docs = np.empty(len(distinct), np.int64)
                for (keys, counts), a, b in zip(files, edges[:-1], edges[1:]):
                    docs[a:b] = counts[np.searchsorted(keys, distinct[a:b])]
                best = docs == most[distinct >> 32]
                n = some.num_rows
                sums = np.concatenate([[0], np.cumsum(docs[back])])[np.searchsorted(rows, np.arange(n + 1))]
                columns = [np.diff(_values(some[c])[1]) for c in ("a_ids", "b_ids", "a_sizes")]
                columns += [np.bincount(rows, minlength=n), np.bincount(rows[best[back]], minlength=n), np.diff(sums)]
                names_ = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(_groups(some), pa.string())], names_)

    return packed.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def document_alignment(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """How two public tokenizers cut the texts of the ``documents`` table. ``tokenizers``
    is the folder of tokenizer files, by default that of TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = link_statistics(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
