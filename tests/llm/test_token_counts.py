"""Token totals after inserts, deletes, revisions and repeated batches."""

from __future__ import annotations

import os

from tripmart.llm.token_counts import TokenTotals, count_tokens, deleted, inserted, revised

SCHEMA = "doc_id long, source string, lang string, text string, tokens string"


def test_totals_follow_signed_changes(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    count = lambda rows: count_tokens(spark.createDataFrame(rows, SCHEMA), path, "v1")
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    read = lambda: {(r.source, r.lang): (r.docs, r.tokens) for r in totals.totals().collect()}
    assert read() == {}
    first = [(1, "a", "en", "one two three", "x"), (2, "a", "en", None, "x"), (3, None, "de", "", "x"), (4, "b", "de", "one", None)]
    assert totals.commit("1", inserted(count(first))) and not totals.commit("1", inserted(count(first)))
    assert read() == {("a", "en"): (2, 3), (None, "de"): (1, 0), ("b", "de"): (1, 1)}
    assert totals.commit("2", deleted(count(first[3:])))
    assert totals.commit("3", revised(count(first[:1]), count([(1, "c", "en", "one two", None)])))
    assert read() == {("a", "en"): (1, 0), (None, "de"): (1, 0), ("c", "en"): (1, 2)}
    assert totals.commit("4", inserted(count([]))) and len(read()) == 3


def test_estimates_give_way_to_counts(spark, tmp_path):
    from tripmart.llm.queries import token_totals

    rows = [(1, "a", "en", "one two three", 13), (2, "a", "en", None, None), (3, None, "en", "one", 3), (4, "a", "en", "one " * 50, 200)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    found = {(r.source, r.docs, r.tokens) for r in token_totals(spark, str(tmp_path)).collect()}
    plain = count_tokens(spark.read.parquet(str(tmp_path / "documents.parquet")), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "v")
    assert found == {(r.source, r.docs, r.tokens) for r in plain.groupBy("source").agg({"*": "count", "tokens": "sum"}).toDF("source", "docs", "tokens").collect()}
