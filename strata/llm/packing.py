"""Pack documents into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. A histogram of the pieces'
lengths, which has no more rows than a sequence has tokens, is packed on the driver:
longest lengths first, each into the packs that are shortest so far. The packs are
then joined back to the pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import ranked, stored, text_or_empty
from strata.llm.text import slices
from strata.llm.vocabulary import WordTokenizer

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLACES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Placement(NamedTuple):
    """Pieces of ``length`` with ranks from ``rank`` on, ``count`` of them, go one each
    to the packs from ``pack`` on, at ``offset``."""

    length: int
    rank: int
    count: int
    pack: int
    offset: int


def pack_histogram(lengths: dict[int, int], size: int) -> list[Placement]:
    """Shortest-pack-first packing of a histogram (length -> number of pieces)."""
    placements: list[Placement] = []
    open_packs: list[tuple[int, int, int]] = []  # (tokens so far, first pack, number of packs alike)
    packs = 0
    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            if not open_packs or open_packs[0][0] + length > size:
                # New packs take as many pieces of this length as fit, the last one the rest.
                each = size // length
                full, rest = divmod(left, each)
                for first, count, pieces in ((packs, full, each), (packs + full, 1, rest)):
                    if not count * pieces:
                        continue
                    for layer in range(pieces):
                        placements.append(Placement(length, rank, count, first, layer * length))
                        rank += count
                    if pieces * length < size:
                        heapq.heappush(open_packs, (pieces * length, first, count))
                    packs += count
                break
            filled, first, count = heapq.heappop(open_packs)
            used = min(count, left)
            placements.append(Placement(length, rank, used, first, filled))
            if filled + length < size:
                heapq.heappush(open_packs, (filled + length, first, used))
            if used < count:
                heapq.heappush(open_packs, (filled, first + used, count - used))
            rank, left = rank + used, left - used
    return placements


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Each document's ids, an end id added, cut every ``size`` ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made for this task alone: workers live on, and later stages need the memory.
        words, end = WordTokenizer(tokenizer, most_words=250_000), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), words.encode(part["text"].to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc_id, a, min(size, n - a), zlib.crc32(ids[4 * a : 4 * (a + size)]), n) for a in range(0, n, size)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(cut, _PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = 4096) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are ignored.
    Returns one row per piece: doc_id, start (its document's ids before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id and offset. Each document has at least its end id, and rows with the
    same id are packed as documents of their own. An empty table gives no rows."""
    pieces = stored(token_pieces(docs, tokenizer, end_id, size))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = np.array(pack_histogram(histogram, size), np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    first = np.searchsorted(table[:, 0], np.arange(size + 2))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = np.empty(len(batch), np.int64)
            lengths, ranks = batch["length"].to_numpy(), batch.pop("rank").to_numpy()
            for length in np.unique(lengths):
                rows, (a, b) = lengths == length, first[length : length + 2]
                at[rows] = a + np.searchsorted(table[a:b, 1], ranks[rows], "right") - 1
            yield batch.assign(sequence_id=table[at, 3] + ranks - table[at, 1], offset=table[at, 4])

    return ranked(pieces, "length", ["doc_id", "start", "ids_crc32"], "rank").select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank").mapInPandas(place, _PLACES)


def pack_document_table(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of 4,096 tokens. ``tokenizers`` is
    the folder of tokenizer files, by default that of TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{base}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
