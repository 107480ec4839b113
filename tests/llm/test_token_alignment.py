"""Token groups and link counts against a plain version that encodes whole texts."""

import os
import random
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm.token_alignment import align_tokens, byte_alphabet, irregular_groups, link_statistics

TEXTS = [None, "", " ", "a", " a  b ", "tab\t x \n\n  y", "naïve café — 東京タワー 🎉", "under▁score", "<|endoftext|> it's <s> </s>", "x" * 3000, "\x1c \xa0 b", "the cat sat on the mat. " * 40, "thoningin eaenat ouat onenti thheingble", "line one\nline two\r\n  indented", "1234567 89.5%"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR isn't set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(files, texts):
    """Per text: a list of (A ids, B ids)."""
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=files[1])
    alphabet = byte_alphabet()
    for text in texts:
        groups = []
        if text:
            whole = (" " + text).encode()
            ids = a.encode(" " + text, add_special_tokens=False)
            left = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(ids.ids, ids.tokens)]
            right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
            if b"".join(t for _, t in left) == b"".join(t for _, t in right) == whole:
                ends = [{sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))} for side in (left, right)]
                borders = sorted(ends[0] & ends[1])
                for low, high in zip([0, *borders], borders):
                    group, at = [], [0, 0]
                    for n, side in enumerate((left, right)):
                        own, end = [], 0
                        for i, t in side:
                            end += len(t)
                            if low < end <= high:
                                own.append(i)
                        group.append(own)
                    groups.append(tuple(group))
        yield groups


def test_alignment_matches_whole_texts(documents, files):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(["a", "the", " ", "  ", "\n", "é", "ing", ".", "Th", "12"], k=60)) for _ in range(60)] + ["a"]
    table = documents(list(enumerate(texts))).repartition(3)
    found = {r.doc_id: r for r in link_statistics(table, *files).collect()}
    want = list(plain_groups(files, texts))
    links = [[(x, y) for left, right in groups for x in left for y in right] for groups in want]
    docs = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    assert len(found) == len(texts)
    for r in align_tokens(table, *files).collect():
        left, right = iter(r.a_ids), iter(r.b_ids)
        assert [([*islice(left, n)], [*islice(right, m)]) for n, m in zip(r.a_sizes, r.b_sizes)] == want[r.doc_id]
    for doc, (groups, own) in enumerate(zip(want, links)):
        r = found[doc]
        assert r.groups == ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups), texts[doc]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert (r.n_links, r.count_sum) == (len(own), sum(docs[p] for p in own))
        assert r.n_best == sum(docs[p] == most[p[0]] for p in own)


def test_alignment_of_no_documents(documents, files):
    assert link_statistics(documents([]), *files).count() == 0


def test_irregular_groups_match_common_ends():
    rng = random.Random(5)
    for n in (1, 2, 9, 300):
        for share in (0.02, 0.3, 0.9):
            a, b = (sorted({n, *(e for e in range(1, n) if rng.random() > share)}) for _ in range(2))
            common = sorted(set(a) & set(b))
            want, low = [], 0
            for end in common:
                group = [a.index(x) for x in a if low < x <= end], [b.index(x) for x in b if low < x <= end]
                if len(group[0]) + len(group[1]) > 2:
                    want.append([group[0][0], group[0][-1] + 1, group[1][0], group[1][-1] + 1])
                low = end
            assert irregular_groups(np.array(a), np.array(b)).tolist() == want
