"""Columns that the pipeline doesn't know pass through its stages, whatever their names."""

from __future__ import annotations

import corpus_pipeline

EXTRA = ["n_removed", "odd_id", "lang_pred", "score", "_found", "row", "whole", "kept", "key", "lines", "n_lines"]


def test_extra_columns_pass_every_stage(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs = documents.selectExpr("*", *[f"concat('{name} ', doc_id) as `{name}`" for name in EXTRA])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns, name
        rows = found.select("doc_id", *[f"`{c}`" for c in EXTRA]).collect()
        assert rows and all(row[c] == f"{c} {row.doc_id}" for row in rows for c in EXTRA)
