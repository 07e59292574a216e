"""The trie of conversations against one built with dictionaries; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from ltvforge.llm.conversations import conversation_trie, with_end_digests

TURNS = "conv_id long, turn long, role string, text string, depth string"


def _nodes(convs: dict[int, tuple]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest())
        for n in members
    }


def test_trie_equals_one_of_dictionaries(spark):
    rng = random.Random(4)
    texts = ["", "hello", "grüße", "no", "x" * 2_000_000]
    convs = {c: tuple(("user", rng.choice(texts[:4])) for _ in range(rng.randint(1, 5))) for c in range(80)}
    # Many equal conversations lie in several ranges, and one of them goes on.
    convs |= {c: (("user", "hello"), ("assistant", "no")) for c in range(100, 160)}
    convs |= {200: convs[100] + (("user", texts[4]),), 201: (), -5: ()}
    rows = [(c, turn if turn else None, role, text or None, "other") for c, turns in convs.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "nobody's", "other"))
    rng.shuffle(rows)
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for name, value in zip(before, ("5", "false")):
            spark.conf.set(name, value)
        turns = spark.createDataFrame(rows, TURNS)
        found = with_end_digests(*conversation_trie(turns, spark.createDataFrame([(c,) for c in convs], "conv_id long")))
        assert {tuple(r) for r in found.collect()} == _nodes(convs)
        assert with_end_digests(*conversation_trie(turns.limit(0))).count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
