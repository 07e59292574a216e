"""Python processes hold little at a time, and no more of them start than tasks run."""

from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from ltvforge.llm import passages


def test_languages_are_found_once_for_each_text(spark):
    # Sentences made up for the test.
    docs = spark.createDataFrame(
        [(i, text, lang) for i in range(8) for text, lang in [("the cat sat on the mat", "en"), ("die Katze sitzt auf der Matte", "de")]],
        "doc_id long, text string, lang string",
    )
    known = corpus_pipeline.known_languages(spark, docs, "")
    assert known._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert known.count() == 16


def test_places_of_a_large_batch_come_in_parts():
    texts = [(b"%d " % i) * 100_000 for i in range(1, 9)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8), pa.int64()), pa.array(texts, pa.binary())], ["doc", "bytes"])
    parts = [set(part["doc"].to_pylist()) for part in passages._anchor_lister(passages.SPAN)([batch])]
    assert len(parts) > 1
    assert set().union(*parts) == set(range(8))
