"""The corpus pipeline: from raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which ``run`` writes as Parquet and
reads again as the next stage's documents. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.language_id import fit_char_model, identify_language
from tripmart.llm.line_chunks import drop_repeated_chunks
from tripmart.llm.mixing import mix_documents
from tripmart.llm.ngram_join import ngram_links
from tripmart.llm.packing import pack_documents
from tripmart.llm.queries import TARGETS, labelled_domains
from tripmart.session import new_run_dir


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language could be told; ``lang`` holds the language found."""
    found = identify_language(docs, fit_char_model(docs), declared="lang", host="source")
    return found.where("accepted").withColumn("lang", found["language"]).select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages out that an earlier document holds too; documents with nothing left go."""
    left = drop_repeated_chunks(docs)
    return left.where("removed_chunks = 0 OR trim(text) != ''").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    groups = ngram_links(docs, words=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Use each document as often as its rate in the target mix says.

    A hash of the id, or of the text where there is no id, decides about fractions. Rows that share an id get
    the rate of the first by tokens.
    """
    labels = labelled_domains(spark.read.parquet(f"{folder}/labels.parquet"))
    rates = mix_documents(docs, labels, TARGETS).groupBy(F.col("doc_id").alias("_of")).agg(F.min_by("rate", "tokens").alias("_rate"))
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    times = F.floor(F.col("_rate") + F.shiftrightunsigned(key, 11) / 2.0**53).cast("int")
    return (docs.join(rates, F.col("doc_id").eqNullSafe(F.col("_of"))).withColumn("_times", times).where("_times > 0")
            .withColumn("_times", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), size=2048)


STAGES = [
    ("language ID", language_id),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
