"""The corpus pipeline on small made-up documents, from stage to stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred string, ranges int, text_key string"
LEAK = "A train leaves the station at noon and travels sixty miles before the first stop, where nine people get on and four get off."


def documents(rows):
    return [(k, text, lang, f"s{k % 2}", len(text or ""), "own", "own", 7, "own") for k, (text, lang) in enumerate(rows)]


@pytest.fixture(scope="module")
def rows():
    clean = [(prose(k, 300), "xx" if k % 3 else None) for k in range(12)]
    return documents([*clean, clean[0], (None, None), ("", "xx"), ("12 😀 、。", "xx"), (f"{prose(50, 80)} {LEAK} {prose(51, 80)}", "xx")])


def test_each_stage_decides_and_keeps_all_columns(spark, rows, scratch_dir):
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, left = spark.createDataFrame(rows, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.schema
        docs = stage(spark, docs, scratch_dir).cache()
        assert [f.simpleString() for f in docs.schema] == [f.simpleString() for f in columns], name
        assert docs.where("score != 'own' or lang_pred != 'own' or ranges != 7 or text_key != 'own'").isEmpty()
        left.append({r.doc_id for r in docs.collect()})
    clean = set(range(12))
    assert left[:3] == [clean | {12, 16}, clean | {16}, clean]
    assert left[3] <= clean and docs.where("lang is null").isEmpty()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r.doc_id for r in docs.collect())


def test_without_labels_all_documents_stay(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == len(rows)


def test_an_empty_corpus_gives_no_tokens(spark, rows, scratch_dir):
    spark.createDataFrame(rows, SCHEMA).limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
