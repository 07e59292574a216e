"""Comparison within a group of documents that may be near copies."""

from __future__ import annotations

import numpy as np

from ltvforge.llm import near_copies


def _texts(words: int, changed: list[int]) -> list[str]:
    # Words made up for the test; each text has its own words at the end.
    return [" ".join([f"w{i}" for i in range(words - n)] + [f"own{t}x{i}" for i in range(n)]) for t, n in enumerate(changed)]


def test_each_pair_of_a_group_is_compared_once(monkeypatch):
    docs = [near_copies.shingles(near_copies.word_hashes(t)) for t in _texts(200, [15, 15, 15, 16, 60, 2, 2])]
    signed = np.array([near_copies.signature(*d) for d in docs])
    compared = []
    places = {id(d): i for i, d in enumerate(docs)}
    exact = near_copies.similarity

    def similarity(a, b):
        compared.append(tuple(sorted((places[id(a)], places[id(b)]))))
        return exact(a, b)

    monkeypatch.setattr(near_copies, "similarity", similarity)
    monkeypatch.setattr(near_copies, "MIN_SIMILARITY", 0.95)
    assert near_copies._joined(docs, signed).tolist() == [0, 1, 2, 3, 4, 5, 5]
    assert len(compared) == len(set(compared)) > 1


def test_repeated_shingles_of_equal_counts_have_the_plain_share():
    a = near_copies.shingles(near_copies.word_hashes("a b c d e a b c d e f"))
    assert near_copies.similarity(a, a) == 1
    b = near_copies.shingles(near_copies.word_hashes("x y z u v w"))
    assert near_copies.similarity(a, b) == 0
