"""Each stage of the corpus pipeline takes effect and leaves other documents as they are."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def pipeline_dir(spark, corpus, to_documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("pipeline"))
    to_documents(corpus).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(doc, i % 2) for i, (doc, _) in enumerate(corpus)], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, corpus[40][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_columns_and_odd_rows(spark, corpus, to_documents, pipeline_dir):
    docs = to_documents([*corpus, (None, None), (1, "same row"), (1, "same row")]).selectExpr("*", "'x' as keep", "1 as score", "2 as text_id")
    for _, function in corpus_pipeline.STAGES[:-1]:
        out = function(spark, docs, pipeline_dir)
        assert out.columns == docs.columns
        assert 0 < out.count() <= docs.count()
        assert function(spark, docs.limit(0), pipeline_dir).count() == 0


def test_one_near_copy_stays(spark, to_documents, pipeline_dir):
    text = "a text that stands here more than once without any change"
    docs = to_documents([(5, text), (3, text), (3, text), (9, "another one with words of its own"), (None, text)])
    left = corpus_pipeline.drop_near_copies(spark, docs, pipeline_dir)
    assert sorted(row["doc_id"] for row in left.collect()) == [3, 9]


def test_leaked_item_goes(spark, corpus, to_documents, pipeline_dir):
    docs = to_documents([(1, f"before {corpus[40][1]} after"), (2, "clean words here")])
    assert [row["doc_id"] for row in corpus_pipeline.drop_benchmark_leaks(spark, docs, pipeline_dir).collect()] == [2]


def test_whole_run(spark, pipeline_dir):
    out = corpus_pipeline.run(spark, pipeline_dir)
    assert out.where("n_tokens = size(ids)").count() == out.count() > 0
