"""Alignment of two vocabularies' tokens against a walk over both token lists; the texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ltvforge.llm import alignment

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
RANKS, MODEL = (os.path.join(TOKENIZERS, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))


def _texts() -> list[str | None]:
    rng = random.Random(3)
    signs = "ab 'sé\n\t\r ▁ 漢 \x1c<0x41>.1,　"
    odd = ["", None, " ", "\n", "a ", "a  b", "a\n\nb", "a▁b", "<s> a", "<|endoftext|>", "don't stop", "a long text " * 90_000]
    return odd + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 14))) for _ in range(300)] + ["twice twice", "twice twice"]


def _walk(bpe: Tokenizer, pieces, text: str | None) -> tuple[int, int, str, list[tuple[int, int]]]:
    """Token counts, groups and links, found by walking along both token lists."""
    if not text:
        return 0, 0, "", []
    letters = {c: b for b, c in enumerate(_byte_letters())}
    a, b = bpe.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    a_bytes = [bytes(letters[c] for c in bpe.id_to_token(i)) for i in a]
    b_bytes = [
        bytes([int(re.findall("x(..)>", pieces.id_to_piece(i))[0], 16)]) if pieces.is_byte(i)
        else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, "", []
    i = j = a_end = b_end = 0
    links, groups, own = [], [], ([a[0]], [b[0]])
    a_end, b_end = len(a_bytes[0]), len(b_bytes[0])
    while True:
        links.append((a[i], b[j]))
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a and step_b:
            groups.append("|".join(",".join(map(str, side)) for side in own))
            own = ([], [])
        if step_a:
            i += 1
        if step_b:
            j += 1
        if i == len(a):
            return len(a), len(b), ";".join(groups), links
        if step_a:
            own[0].append(a[i])
            a_end += len(a_bytes[i])
        if step_b:
            own[1].append(b[j])
            b_end += len(b_bytes[j])


def _byte_letters() -> list[str]:
    """The characters by which byte-level vocabularies write the bytes 0 to 255."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def test_alignment_equals_a_walk_over_both_sides(spark):
    texts = _texts()
    bpe, pieces = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    bpe.encode_special_tokens = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_a", F.lit("other"))
    found = alignment.align_tokens(docs, RANKS, MODEL)
    size = pieces.get_piece_size()
    wanted = [_walk(bpe, pieces, text) for text in texts]
    rows = {r.doc_id: r for r in found.collect()}
    for doc, (n_a, n_b, groups, links) in enumerate(wanted):
        row = rows[doc]
        assert (row.n_a, row.n_b, row.groups) == (n_a, n_b, groups), texts[doc][:40]
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.links == [a * size + b for a, b in links]
    assert alignment.align_tokens(docs.limit(0), RANKS, MODEL).count() == 0


def test_counts_of_links_with_few_frequent_pairs(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 2)
    links = {1: [10, 10, 11, 25], 2: [10, 35, 25], 3: [], 4: [47, 57, 25]}
    table = spark.createDataFrame(list(links.items()), "key long, links array<long>")
    counts = Counter(pair for own in links.values() for pair in own)
    highest = {b: max(n for pair, n in counts.items() if pair % 10 == b) for b in range(10) if any(p % 10 == b for p in counts)}
    wanted = {
        key: (sum(counts[p] == highest[p % 10] for p in own), sum(counts[p] for p in own)) for key, own in links.items() if own
    }
    assert {r.key: (r.n_best, r.count_sum) for r in alignment.link_counts(table, 10).collect()} == wanted
