"""The trie of conversations against one built in plain Python. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from strata.llm.prefix_trie import conversation_trie


def plain_trie(talks):
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), children(node), sum(not children(n) for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("most_counters", [1 << 26, 1 << 12, 64])
def test_trie(spark, most_counters):
    rng = random.Random(most_counters)
    talks = {c: [(rng.choice(["user", "bot", ""]), rng.choice(["hi", "é", "", "yes"])) for _ in range(rng.randint(1, 5))] for c in range(90)}
    talks |= {c: [("user", "hello"), ("bot", "same answer")] for c in range(200, 260)}
    talks |= {c: [("user", "hello"), ("bot", f"answer {c}"), ("user", "thanks"), ("bot", "x" * 50)] for c in range(300, 330)}
    talks[400] = [("user", str(i)) for i in range(40)]
    rows = [(c, None if not i else i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    talks |= {500: [], 501: []}
    found = conversation_trie(turns, spark.createDataFrame([(500,), (501,), (3,)], "conv_id long"), most_counters)
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_trie(talks)


def test_trie_of_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
