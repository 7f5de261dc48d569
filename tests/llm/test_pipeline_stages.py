"""Each stage of the pipeline keeps what it should of small made-up tables."""

from __future__ import annotations

import os

import corpus_pipeline
from made_documents import DOCS, documents, no_documents, text_of


def kept(spark, stage, docs, folder=""):
    found = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert found.columns == docs.columns
    return sorted((row.doc_id is None, row.doc_id or 0, row.text) for row in found.collect())


def table(spark, *rows):
    return spark.createDataFrame([(i, text, "en", None, "r", 0) for i, text in rows], DOCS)


def test_one_of_each_group_stays(spark):
    one, other, third = text_of(1), text_of(2, 60), text_of(3, 50)
    rows = kept(spark, "near_duplicates", table(spark, (1, one), (1, other), (2, one), (3, one + " again"), (None, third), (None, third)))
    assert sorted(text[:30] for _, _, text in rows) == sorted(text[:30] for text in (one, other, third))
    assert kept(spark, "near_duplicates", no_documents(spark)) == []
    found = kept(spark, "near_duplicates", documents(spark))
    assert len(found) == len(set(found)) and {(None, text_of(5))} <= {(None if none else i, text) for none, i, text in found}


def test_texts_with_benchmark_passages_go(spark, scratch):
    passage = "which of these seven rivers runs through the old capital city of the north"
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs = table(spark, (1, text_of(1)), (2, f"Some words first. {passage.upper()} and more"), (3, None), (4, text_of(2)))
    assert [i for _, i, _ in kept(spark, "decontamination", docs, scratch)] == [1, 3, 4]
