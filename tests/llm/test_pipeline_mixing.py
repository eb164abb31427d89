"""Use of documents by their rates in a mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("rate", [0.035, 0.96, 2.5])
def test_documents_are_used_as_often_as_their_rate_says(spark, tmp_path, monkeypatch, rate):
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(corpus_pipeline, "mix_documents", lambda docs, labels, targets: docs.select(
        "doc_id", F.lit(1).alias("tokens"), F.lit(rate).alias("rate")))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"))
    used = corpus_pipeline.source_mixing(spark, docs, str(tmp_path)).count()
    assert abs(used / 20_000 - rate) < 0.015
