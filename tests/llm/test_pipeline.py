"""All stages of the corpus pipeline on made-up documents, and on none."""

from __future__ import annotations

import corpus_pipeline
from conftest import SCHEMA


def test_stages_run_on_odd_rows(spark, documents, texts, scratch):
    labels = [(i, n % 4 > 0, n == 3) for n, (i, _) in enumerate(texts[:30])]
    spark.createDataFrame(labels, "doc_id long, quality boolean, toxic boolean").selectExpr(
        "doc_id", "int(quality) quality", "int(toxic) toxic").write.parquet(f"{scratch}/labels.parquet")
    documents.write.parquet(f"{scratch}/documents.parquet")
    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, scratch)
        assert frame.columns == documents.columns
    packed = corpus_pipeline.run(spark, scratch)
    assert {row.doc_id for row in packed.select("doc_id").collect()} <= {i for i, _ in texts}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_an_empty_table_gives_no_sequences(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
