"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change adds or takes back documents and tokens, and a revised count is both at once. Each batch of
changes is summed to one row per group and appended; totals are the sum over all committed batches, so
nothing that was counted is ever read again. A batch counts once, however often it is sent.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.packing import tokenizer

GROUP = ["source", "lang", "tokenizer"]
_TOTALS = "batch string, attempt string, source string, lang string, tokenizer string, docs long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``lang``, ``text``) with ``tokenizer`` and ``tokens`` in place of the text."""
    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encoder = tokenizer(tokenizer_path)
        return pd.Series([len(encoder.ids(text)) if text else 0 for text in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), tokens("text").alias("tokens"))


def inserted(counted: DataFrame) -> DataFrame:
    """Signed changes that add counted documents."""
    return counted.select(*GROUP, F.lit(1).cast("long").alias("docs"), F.col("tokens").cast("long"))


def deleted(counted: DataFrame) -> DataFrame:
    """Signed changes that take counted documents back."""
    return counted.select(*GROUP, F.lit(-1).cast("long").alias("docs"), (-F.col("tokens")).cast("long").alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes from old counts of documents to new ones, also across groups."""
    return deleted(before).unionByName(inserted(after))


class TokenTotals:
    """Totals in a folder on shared storage, as batches of additive sums.

    A commit first writes a batch's sums under a new attempt name and then one row that names the
    attempt. An attempt without that row is never read, and of two attempts at one batch only the one
    with the smaller name counts, so a commit can be repeated after any failure and from several jobs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, part: str, schema: str) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{part}")
        if path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{part}")
        return self.spark.createDataFrame([], schema)

    def _commits(self) -> DataFrame:
        return self._read("commits", "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add ``changes`` (the columns of GROUP, ``docs``, ``tokens``) as ``batch``; False if it is in already.

        Null sources, languages and versions are groups of their own; null counts add nothing. Sums are
        formed before the shuffle, so a source with a third of all rows is no heavier than others.
        """
        if self._commits().where(F.col("batch") == batch).limit(1).count():
            return False
        attempt = uuid.uuid4().hex
        sums = changes.groupBy(*GROUP).agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"),
                                           F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
        sums.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, "docs", "tokens").write.mode(
            "append").parquet(f"{self.folder}/sums")
        self.spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode(
            "append").parquet(f"{self.folder}/commits")
        return True

    def totals(self) -> DataFrame:
        """``docs`` and ``tokens`` of each group that holds documents; no rows before the first commit."""
        return (self._read("sums", _TOTALS).join(self._commits(), ["batch", "attempt"])
                .groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
                .where("docs != 0 OR tokens != 0"))
