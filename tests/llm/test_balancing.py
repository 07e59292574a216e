"""Cost-balanced packing: every id in one place, no padding, and costs that differ little."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ltvforge.llm import balancing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_cheapest_open_sequence_equals_a_plain_search():
    rng = random.Random(1)
    for _ in range(30):
        capacities = [rng.choice([8, 30, 30, 30]) for _ in range(rng.randint(1, 9))]
        opened, plain = balancing.OpenSequences(capacities), {i: (0, room) for i, room in enumerate(capacities)}
        for _ in range(60):
            length = rng.randint(1, 40)
            fitting = [(spent, i) for i, (spent, room) in plain.items() if room >= length]
            found = opened.take(length)
            assert found == (min(fitting) if fitting else None)
            if found:
                spent, room = plain[found[1]]
                plain[found[1]] = (spent + length * 7, room - length)
                opened.put(found[1], room - length, spent + length * 7)


def test_costs_are_close_and_few_documents_are_cut():
    rng = random.Random(2)
    lengths = [int(rng.lognormvariate(5.5, 1)) % 4096 + 1 for _ in range(3000)]
    placed, left = balancing.balance(lengths, balancing.capacities_for(sum(lengths), 4096, True))
    assert not left
    costs, cut = defaultdict(int), defaultdict(int)
    for piece, _, length, sequence, _ in placed:
        costs[sequence] += balancing.cost(length)
        cut[piece] += 1
    full = np.array([c for c in costs.values() if c > balancing.TOKEN_COST * 4096])
    assert full.std() / full.mean() < 0.05
    assert sum(n > 1 for n in cut.values()) <= len(costs)


def test_every_id_lies_in_one_place(spark, monkeypatch):
    monkeypatch.setattr(balancing, "TOKENS_TOGETHER", 3000)
    with open(TOKENIZER, encoding="utf-8") as file:
        tokenizer = file.read()
    # Made-up texts: empty, null, repeated rows and ids, and one far longer than a sequence.
    texts = [None, "", "one two three", "one two three", "a b " * 40_000] + [f"text number {i} " * (i % 50) for i in range(200)]
    rows = [(i if i != 3 else 2, text, i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    packed = balancing.pack_balanced(docs, tokenizer, 256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= 256
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.ids))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end & (end - 1) == 0
    model = Tokenizer.from_str(tokenizer)
    for doc, text, _ in rows:
        if doc != 2:
            ids = model.encode(text or "", add_special_tokens=False).ids + [2]
            assert b"".join(part for _, part in sorted(documents[doc])) == np.array(ids, "<u4").tobytes()
    assert sum(len(part) for _, part in documents[2]) == 2 * 4 * 4
    assert balancing.pack_balanced(docs.limit(0), tokenizer).count() == 0
