"""Text measures against plain Python, and verdicts on made-up groups of documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripmart.llm.quality import measure_texts, quality_verdicts

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), len(lines), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a b", "a b c", "a a a a", "a b c a b c", "x\n\nx\n x\n", "é# ü| &  b",
             "a b c d " * 40, "word" * 3000, "\x1fa\x0bb\x0cc\rd"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "dd\n", "#", "e\t"]) for _ in range(rng.randrange(90)))
              for _ in range(150)]
    df = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], SCHEMA)
    columns = ["n_words", "n_lines", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in measure_texts(df).collect():
        assert tuple(row[c] for c in columns) == measured(texts[row.doc_id]), texts[row.doc_id]


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(5)
    plain = lambda: " ".join("w%d" % rng.randrange(9999) for _ in range(80))
    marked = lambda: " ".join("w%d#" % rng.randrange(9999) for _ in range(80))
    rows = [(i, plain(), "en", "news", None) for i in range(60)] + [(100, marked(), "en", "news", None)]
    rows += [(200 + i, marked(), "en", "code", None) for i in range(60)]  # there, symbols are the rule
    rows += [(300, plain(), None, None, None), (301, None, None, None, None), (302, "too short", "en", "news", None)]
    kept = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert {i for i, k in kept.items() if not k} == {100, 301, 302}
    assert quality_verdicts(spark.createDataFrame([], SCHEMA)).count() == 0
