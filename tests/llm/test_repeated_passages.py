"""Repeated passages against a table of every string and its first document."""

import random
import tracemalloc

import numpy as np
import pytest

from strata.llm.repeated_passages import Pieces, _settle, cut_repeated_passages, sort_suffixes


def by_brute_force(rows, length):
    rank = lambda doc: (doc is None, doc or 0)
    first = {}
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    for doc, text in texts:
        for at in range(len(text) - length + 1):
            passage = text[at : at + length]
            first[passage] = min(first.get(passage, rank(doc)), rank(doc))
    out = []
    for doc, text in texts:
        cut = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < rank(doc):
                cut[at : at + length] = [True] * length
        spans = sum(now and not before for before, now in zip([False, *cut], cut))
        out.append((doc, len(text), sum(cut), spans, bytes(c for c, gone in zip(text, cut) if not gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [16, 23, 50])
def test_repeated_passages(documents, length):
    rng = random.Random(length)
    words = [f"w{i}" for i in range(300)]
    shared = [" ".join(rng.choices(words, k=200)) for _ in range(6)]
    rows = [(1, None), (2, ""), (3, "a" * 49), (4, "a" * 50), (5, "a" * 500), (6, "b" * 300 + "a" * 300), (None, "a" * 80), (7, "short")]
    for doc in range(10, 80):
        text = shared[doc % 6].split()
        for _ in range(rng.randint(0, 6)):
            text[rng.randrange(len(text))] = rng.choice(["é", "zz", "w1"])
        start = rng.randrange(100)
        rows.append((doc, " ".join(text[start : start + rng.randint(5, 150)]) + rng.choice(["", shared[rng.randrange(6)][30:200]])))
    rows += [(20, "same id " + shared[0])] * 2
    found = cut_repeated_passages(documents(rows).repartition(5), length).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found), key=str) == by_brute_force(rows, length)


def test_repeated_passages_of_no_documents(documents):
    assert cut_repeated_passages(documents([])).count() == 0


@pytest.mark.parametrize("length", [16, 50, 61])
def test_suffixes_are_in_order(length):
    rng = np.random.default_rng(length)
    data = np.tile(rng.integers(97, 100, 700, np.uint8), 4)
    data[rng.integers(0, len(data), 9)] = 122
    starts = np.arange(len(data) - length + 1)
    order, runs = sort_suffixes(data, starts, length)
    suffixes = [data[at : at + length].tobytes() for at in order]
    assert suffixes == sorted(suffixes)
    assert runs.tolist() == [i for i, s in enumerate(suffixes) if not i or s != suffixes[i - 1]]


def test_settling_pieces_takes_little_more_than_their_text():
    n, length = 20_000, 50
    text = np.random.default_rng(1).integers(97, 123, n * (length + 9), np.uint8)
    text[-(length + 9) :] = text[: length + 9]
    pieces = Pieces(np.arange(n, dtype="<u4"), np.arange(n), np.arange(n), np.zeros(n, "<u4"), np.full(n, 10, "u1"), text)
    tracemalloc.start()
    repeats, left = _settle(pieces, length)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert repeats.docs.tolist() == [n - 1] and left.text.tolist() == text[: -(length + 9)].tolist()
    assert peak < 3 * len(text)
