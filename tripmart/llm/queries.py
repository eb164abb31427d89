"""Corpus jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.llm.language_id import fit_char_model, host_of, identify_language, markup_language
from tripmart.llm.line_chunks import drop_repeated_chunks
from tripmart.llm.mixing import mix_documents
from tripmart.llm.nearest import nearest_vectors
from tripmart.llm.ngram_join import ngram_links
from tripmart.llm.packing import pack_documents
from tripmart.llm.quality import quality_verdicts
from tripmart.llm.secret_scan import find_secrets
from tripmart.llm.token_counts import TokenTotals, count_tokens, inserted, revised
from tripmart.llm.vector_codes import compress_vectors
from tripmart.llm.warc import archived_pages
from tripmart.session import new_run_dir

#: Shares of expected tokens that a training mix should hold of clean, poor and toxic text. Documents without
#: any telling word keep some chance of being poor or toxic, so much smaller shares would cost clean documents.
TARGETS = {"clean": 0.90, "poor": 0.06, "toxic": 0.04}


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source's prior."""
    docs = _read(spark, folder, "documents")
    found = identify_language(docs, fit_char_model(docs), declared="lang", host="source")
    return found.select("doc_id", "lang", "source", "language", "confidence", "accepted")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page from its text, markup, address suffix and host's prior."""
    pages = _read(spark, folder, "pages").withColumns({
        "markup_language": markup_language(F.col("html")), "host": host_of(F.col("url")),
        "text": F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;", " ")})
    model = fit_char_model(_read(spark, folder, "documents"))
    found = identify_language(pages, model, declared="markup_language", host="host")
    return found.select("page_id", "host", "markup_language", "language", "confidence", "accepted")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    vectors = _read(spark, folder, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets have a Jaccard similarity of 0.9 or more."""
    return ngram_links(_read(spark, folder, "documents"), words=3, percent=90)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and adaptive quality verdict of every document."""
    verdicts = quality_verdicts(_read(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return verdicts.select(*first, *[c for c in verdicts.columns if c not in first])


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds too."""
    return drop_repeated_chunks(_read(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens.

    ``tokenizers`` is the folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_read(spark, folder, "documents"), path, size=2048)


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record as read back from packaged web archives."""
    return archived_pages(spark, _read(spark, folder, "pages"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: toxic, else poor or clean by its quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor")
                         .when(F.col("quality") == 1, "clean").alias("domain"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rate of every document in a mix of clean, poor and toxic text."""
    return mix_documents(_read(spark, folder, "documents"), labelled_domains(_read(spark, folder, "labels")), TARGETS)


def token_totals(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Documents count at once with a token for every four characters. A second batch takes these estimates back and
    adds the tokenizer's counts; it is sent twice, as after a lost answer, and counts once. ``tokenizers`` is the
    folder of tokenizer files, by default the one that TOKENIZER_DIR names.
    """
    name = "byte_bpe_50k"
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f"{name}.json")
    docs = _read(spark, folder, "documents")
    estimated = docs.select("source", "lang", F.lit(name).alias("tokenizer"), F.expr("n_chars div 4").alias("tokens"))
    totals = TokenTotals(spark, new_run_dir(spark, "token-totals"))
    totals.commit("arrived", inserted(estimated))
    for _ in range(2):
        totals.commit("tokenized", revised(estimated, count_tokens(docs, path, name)))
    return totals.totals()


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Likely secrets in every document: counts, a digest of those in well-known forms, and all spans."""
    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [f"CAST(size(filter(secrets, s -> s.kind = '{kind}')) AS BIGINT) AS n_{kind}" for kind in ("assign", "access", "hex", "random")]
    known = "filter(secrets, s -> s.kind != 'random')"
    return find_secrets(_read(spark, folder, "documents")).selectExpr(
        "doc_id", *counts[:3], f"sha2({joined(known)}, 256) AS base_sha256", f"{joined('secrets')} AS spans", counts[3])


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and coding error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(_read(spark, folder, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(bounded_broadcast(by_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
