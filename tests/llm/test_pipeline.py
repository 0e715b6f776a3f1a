"""The stages one after the other, each on all that the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from marquee.session import scratch_path
from tests.llm.made_up import documents, odd_rows, prose


def test_stored_documents(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    kept = {r[0] for r in corpus_pipeline.run(spark, small_root).select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count()


def test_odd_rows(spark):
    root, item = scratch_path(spark, "made-up"), prose(30, 40)
    rows = [*odd_rows(), (80, f"{item} {prose(31, 100)}")]
    documents(spark, rows).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, root).write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns and after.count() < docs.count(), name
        docs = after
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_rows(spark):
    root = scratch_path(spark, "made-up")
    documents(spark, []).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0


def test_small_batches(spark):
    session, key = spark.newSession(), "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = documents(session, [(i, prose(i, 20)) for i in range(3)])
    for name, stage in corpus_pipeline.STAGES:
        if name == "benchmark passages":  # no Python
            continue
        session.conf.set(key, "10000")
        stage(session, docs, "")
        rows = session.range(0, 3000, 1, 1).mapInArrow(lambda batches: (x.slice(0, 1) for x in batches), "id bigint")
        assert rows.count() == 3, name
    session.conf.set(key, "10")
    corpus_pipeline.exact_stage(session, docs, "")
    assert session.conf.get(key) == "10"
