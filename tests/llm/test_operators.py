"""Training-data operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ltvforge.llm import byte_bpe, language, lines, near_copies, neighbours, packing, passages, quality, vectors, warc

DOCS = "doc_id long, text string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(count))


def test_repeated_lines(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\n b\nc\nz"), (3, None), (4, ""), (5, "q\n" * 10), (5, "q\n" * 10), (None, "b\nc\nd\ne")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_lines", F.lit("replaced"))
    found = sorted((r.doc_id or 0, r.text, r.n_removed) for r in lines.remove_repeated_lines(docs).collect() if r.text is not None)
    assert found == [(0, "b\nc\nd\ne", 0), (1, "a", 3), (2, "x\nz", 4), (4, "", 0), (5, "q\nq\nq\n", 7), (5, "q\nq\nq\n", 7)]
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((60, 16))
    rows = np.concatenate([base, base[:20] + 0.1 * rng.standard_normal((20, 16)), base[:5], base[:5]])
    data = [(i, x.tolist()) for i, x in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] * 16)]
    found = vectors.link_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<float>"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()}
    unit = vectors.unit(rows.astype(np.float32).astype(float))
    close = unit @ unit.T >= vectors.MIN_COSINE
    np.fill_diagonal(close, False)
    roots = vectors._linked(close)
    assert found == {i: (int(close[i].sum()), int(roots[i]), bool(roots[i] == i)) for i in range(len(rows))} | {
        i: (0, i, True) for i, _ in odd
    }


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((600, 8)) * rng.uniform(0.5, 2, (600, 1))
    rows[100:140] = rows[0]
    data = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(rows)] + [(999, None)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(data, data.filter("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        np.testing.assert_allclose([r[2] for r in own], scores[[r[1] for r in own]])
        hits += len({r[1] for r in own} & set(np.lexsort((np.arange(600), -scores))[:10].tolist()))
    assert hits >= 0.9 * 300


def test_repeated_passages_match_brute_force(spark):
    passage, almost = words(1, 200)[:450], words(2, 200)[:395]
    rows = [(1, words(3, 9) + passage + words(4, 60)), (2, passage), (3, words(5, 150) + passage[:400] + "x"), (4, almost),
            (5, almost + "z"), (6, "a" * 1500), (7, "ab" * 300 + "c"), (8, None), (9, ""), (10, words(6, 90))]
    starts = Counter(t[k : k + 400] for _, text in rows for t in [(text or "").encode()] for k in range(len(t) - 399))
    found = {r.row.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    for doc, text in rows:
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - 399):
            if starts[data[k : k + 400]] > 1:
                covered[k : k + 400] = True
        assert bytes(found[doc].kept) == bytes(b for b, c in zip(data, covered) if not c)
        assert (found[doc].n_bytes, found[doc].n_removed) == (len(data), covered.sum())


@pytest.mark.parametrize("span", [400, 101])
def test_no_task_compares_all_strings_of_a_frequent_core(spark, monkeypatch, span):
    # Made-up words around two shared passages, whole or in part.
    passage, other = words(70, 300)[:900], words(71, 200)[:500]
    rows = [(i, words(100 + i, 60) + passage[i % 7 * 20 : 900 - i % 5 * 30] + words(200 + i, 60)) for i in range(40)]
    rows += [(50 + i, words(300 + i, 50) + other[:450] + words(400 + i % 3, 80)) for i in range(12)]
    rows += [(70, "a" * 700), (71, rows[0][1]), (72, passage[300:700]), (73, "b" + passage[300:699] + "b"), rows[3]]
    docs = spark.createDataFrame(rows, DOCS)
    expected = {r.row.doc_id: bytes(r.kept) for r in passages.remove_repeated_passages(docs, span).collect()}
    compare = passages._comparer(span)

    def bounded(batches):
        for batch in batches:
            assert max(Counter(batch["core"].to_pylist()).values(), default=0) <= 10
            yield from compare([batch])

    monkeypatch.setattr(passages, "MOST_STRINGS", 10, raising=False)
    monkeypatch.setattr(passages, "_comparer", lambda _: bounded)
    found = {r.row.doc_id: bytes(r.kept) for r in passages.remove_repeated_passages(docs, span).collect()}
    assert found == expected
    starts = Counter(t[k : k + span] for _, text in {*rows} for t in [text.encode()] for k in range(len(t) - span + 1))
    for doc, text in rows:
        data = text.encode()
        covered = {i for k in range(len(data) - span + 1) if starts[data[k : k + span]] > 1 for i in range(k, k + span)}
        assert found[doc] == bytes(b for i, b in enumerate(data) if i not in covered)


def test_pipeline_removes_repeated_passages_of_over_50_words(spark):
    # Made-up words: 51 and 50 shared ones of five letters, and 51 shared ones of one letter.
    def shared(seed: int, count: int, size: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("fghijk", k=size)) for _ in range(count))

    parts = [shared(20, 51, 5), shared(21, 50, 5), shared(22, 51, 1)]
    rows = [(2 * i + k, f"{words(30 + 2 * i + k, 40)} {'xy'[k]} {part} {'zw'[k]} {words(50 + 2 * i + k, 40)}") for i, part in enumerate(parts) for k in (0, 1)]
    found = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, spark.createDataFrame(rows, DOCS), "").collect()}
    for doc, text in rows:
        part = parts[doc // 2]
        assert found[doc] == (text if doc // 2 == 1 else text.replace(f" {part} ", ""))


@pytest.mark.parametrize("block", ["128m", "700b"])
def test_archives_read_back_past_marks_in_payloads(spark, scratch, block):
    mark = "x" * 1200 + "\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:x-page:99>\r\nContent-Length: 1\r\n\r\nh\r\n\r\nWARC/1.1\r\nend"
    pages = [(1, "http://a b", "hi"), (2, None, None), (3, "u", mark), (4, "u", mark), (5, "u", "hi"), (6, "u", "é" * 800), (7, "u", "é" * 800)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), f"{scratch}/warc-{block}")
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1b")
        found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/warc-{block}").collect()}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 4, 6: 7}
    for i, _, html in pages:
        if found[i].record_type == "response":
            payload = (html or "").encode()
            assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())


def test_byte_bpe_equals_the_rank_file(spark):
    tokens = byte_bpe.read_ranks(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken"))
    model = byte_bpe.sentencepiece_model(tokens)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    texts = ["a  b \n\n c\x1cd  ", "it's  I'LL\r\n\r\n x", "\x00 \x85 é 漢字 😀 ١٢", " " * 50 + "x", "z" * 3000, "", None, words(7, 500)]
    ids = spark.createDataFrame(enumerate(texts), "i int, text string").select("i", "text", byte_bpe.encoder(model)("text").alias("ids"))
    for row in ids.withColumn("back", byte_bpe.decoder(model)("ids")).collect():
        assert row.ids == expected.encode_ordinary(row.text or "") and bytes(row.back) == (row.text or "").encode()


def test_near_copies_join_in_groups(spark):
    text = words(8, 200)
    edited = text.split()
    edited[100] = "changed"
    rows = [(1, text), (2, text.upper() + "!"), (3, " ".join(edited)), (4, words(9, 200)), (5, None), (6, ""), (7, "Two words"), (8, "two words"), (8, "two words"), (None, text)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True), (8, 7, False), (8, 7, False),
    ]


def test_pipeline_keeps_one_of_repeated_rows_and_of_copies_without_id(spark):
    a, b, c, d, e = (words(80 + i, 100) for i in range(5))
    rows = [(1, a), (1, a), (2, b), (2, c), (None, b), (None, d), (None, d + "!"), (3, e), (4, e), (4, e), (5, "!"), (5, "!")]
    found = corpus_pipeline.without_near_copies(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r.doc_id or 0, r.text.rstrip("!")) for r in found) == sorted([(0, d), (1, a), (2, b), (2, c), (3, e), (5, "")])


def test_best_fit_equals_packing_one_by_one():
    rng = random.Random(0)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 30) for _ in range(rng.randint(1, 80))), reverse=True)
        rooms: list[int] = []
        for size in sizes:
            fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
            if fits:
                rooms[min(fits)[1]] -= size
            else:
                rooms.append(30 - size)
        counts, filled = Counter(sizes), Counter()
        runs = packing.best_fit_decreasing(dict(counts), 30)
        for n, (size, rank, first, offset, each) in enumerate(runs):
            end = runs[n + 1][1] if n + 1 < len(runs) and runs[n + 1][0] == size else counts[size]
            for i in range(end - rank):
                assert filled[first + i // each] == offset + i % each * size
                filled[first + i // each] += size
        assert len(filled) == len(rooms) and max(filled.values()) <= 30


def test_languages_and_quality_of_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify_languages(docs).filter(language.held_out() & F.col("lang").isNotNull())
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = language.identify_languages(spark.createDataFrame([(1, None, "en"), (2, "12 !", None), (3, "the cat", "en")], DOCS + ", lang string"))
    assert {r.doc_id: r.lang_pred for r in odd.collect()} == {1: "und", 2: "und", 3: "en"}
    labels = spark.read.parquet(f"{sf001}/labels.parquet").join(quality.score_quality(docs), "doc_id")
    assert labels.agg(F.avg((F.col("keep") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_pipeline_stages(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() and not used.filter("used != end or used > 2048").count()
    empty = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, sf0001)
        assert empty.count() == 0
