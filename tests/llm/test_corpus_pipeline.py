"""Stages of the corpus pipeline keep the columns of their documents."""

from __future__ import annotations

import corpus_pipeline


def test_line_stage_keeps_a_column_named_like_its_counts(spark):
    shared = "this line stands in every one of the documents here"
    rows = [(n, f"{shared}\nown {n}", n * 10, 0) for n in range(6)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, line_counts bigint, n_chars bigint")
    kept = corpus_pipeline.remove_repeated_lines(spark, documents, "")
    assert kept.columns == documents.columns
    found = sorted(tuple(r) for r in kept.collect())
    assert found == [(n, f"own {n}", n * 10, 5) for n in range(5)] + [(5, f"{shared}\nown 5", 50, len(shared) + 6)]
