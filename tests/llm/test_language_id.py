"""Language fusion on made-up texts in invented languages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripmart.llm.language_id import fit_char_model, host_of, identify_language, markup_language

SCHEMA = "doc_id long, text string, lang string, host string, language string"
SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "erv", "ung", "ein"], "cc": ["ño", "llá", "que", "cio"]}


def text(rng, lang, words=30):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, k), k, None, None) for i in range(60) for k in SYLLABLES]
    return fit_char_model(spark.createDataFrame(rows, SCHEMA))


def test_held_out_accuracy_and_odd_rows(spark, model):
    rng = random.Random(2)
    rows = [(i * 3 + j, text(rng, k), None, None, k) for i in range(40) for j, k in enumerate(SYLLABLES)]
    odd = [(900, None, "aa", "h.de", "x"), (901, "", "aa", None, "x"), (902, "123 !!", None, None, "x")]
    df = spark.createDataFrame(rows + odd + rows[:1], SCHEMA)
    found = identify_language(df, model, declared="lang", host="host").collect()
    assert len(found) == len(rows) + 4
    truth = {r[0]: r[4] for r in rows}
    assert all(r.language == truth.get(r.doc_id) and r.accepted == (r.doc_id < 900) for r in found)
    assert identify_language(spark.createDataFrame([], SCHEMA), model, declared="lang", host="host").count() == 0


def test_declarations_and_hosts_decide_what_the_text_leaves_open(spark, model):
    rng = random.Random(3)
    rows = [(i, text(rng, "bb"), None, "b.example", None) for i in range(200)]
    rows += [(1000, "xyz", None, "b.example", None), (1001, "xyz", "cc", None, None)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(rows, SCHEMA), model, declared="lang",
                                                    host="host").where("doc_id >= 1000").collect()}
    assert found[1000].language == "bb" and found[1001].language == "cc"


def test_model_without_labelled_rows_accepts_nothing(spark):
    df = spark.createDataFrame([(1, "abc", None, None, None)], SCHEMA)
    found = identify_language(df, fit_char_model(df), declared="lang").first()
    assert found.language is None and not found.accepted


def test_hosts_and_markup(spark):
    df = spark.createDataFrame([("https://u:p@www.News.example.DE:80/x", '<!doctype html><HTML class=a lang="de-AT">'),
                                ("nonsense", "<p lang=fr>"), (None, None)], "url string, html string")
    found = [tuple(r) for r in df.select(host_of(F.col("url")), markup_language(F.col("html"))).collect()]
    assert found == [("news.example.de", "de"), (None, None), (None, None)]


def test_rare_languages_are_known_beside_many_texts_and_copies(spark):
    rows = [(i, f"the cat number {i} sat on the mat", "en") for i in range(3000)] + [(5000 + i, "one and the same", "en") for i in range(3000)]
    rows += [(9000 + i, f"le chat {i} est sur la table", "fr") for i in range(2)]
    model = fit_char_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=50)
    assert model.languages == ("en", "fr")
