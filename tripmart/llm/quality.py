"""Quality rules whose thresholds follow each language and source instead of fixed cutoffs.

Every text is measured with built-in functions. Mergeable quantile sketches of the measures, one
set per language and source, then give the fences beyond which a document is an outlier among its
own kind; a join brings them back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import shared_dir

#: White space as it separates words: space and the control characters 9 to 13.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
MEASURES = ("mean_word_chars", "symbols_per_word", "dup_line_share", "repeat_word_share")
#: The least distance from the upper quartile at which a value of each measure is an outlier, so
#: that a group of nearly equal documents doesn't reject what differs by a trifle.
LEAST_SPREAD = {"mean_word_chars": 2.0, "symbols_per_word": 0.1, "dup_line_share": 0.3, "repeat_word_share": 0.3}


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), lambda w: w != "")


def _window_hashes(words: Column) -> Column:
    """A hash for each 3-word window of a text, in order."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get(words, i + 1), F.get(words, i + 2)))


def _repeat_words(windows: Column, recurring: Column, few: int = 64) -> Column:
    """How many words lie in the ``windows`` whose hash is among the ``recurring`` ones.

    A few recurring hashes are looked up one by one; beyond that, windows are sorted by hash so that
    equal ones stand side by side, which keeps long repetitive texts from taking quadratic time.
    """
    looked_up = F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(recurring, h), i)),
                         lambda i: i.isNotNull())

    def side_by_side(ordered: Column) -> Column:
        return F.array_sort(F.transform(F.filter(ordered, lambda x, j: (
            F.get(ordered, j - 1)["h"].eqNullSafe(x["h"]) | F.get(ordered, j + 1)["h"].eqNullSafe(x["h"]))),
            lambda x: x["i"]))

    by_hash = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    at = F.when(F.size(recurring) <= few, looked_up).otherwise(_let(by_hash, side_by_side))
    # Overlapping windows share words: each window adds those up to the start of the next one.
    covered = _let(at, lambda at: F.aggregate(F.transform(at, lambda p, j: F.least(
        F.lit(3), F.coalesce(F.get(at, j + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b))
    return F.when(F.size(recurring) == 0, 0).otherwise(covered)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its columns without the text, and counts of the whole text.

    ``n_words``; ``n_lines``, lines with a word; ``word_chars``, code points in words; ``n_symbols``,
    characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in
    3-word windows found twice or more. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    ordered = F.col("_sorted")
    counted = (docs.withColumn("_words", words_of(F.col("text")))
               .withColumn("_windows", _window_hashes(F.col("_words")))
               .withColumn("_sorted", F.sort_array("_windows"))
               .withColumn("_recurring", F.array_distinct(F.filter(
                   ordered, lambda h, i: F.get(ordered, i - 1).eqNullSafe(h))))).withColumns({
        "n_words": F.size("_words"),
        "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _repeat_words(F.col("_windows"), F.col("_recurring")),
    })
    counts = ["n_words", "n_lines", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return counted.select(*[c for c in docs.columns if c != "text"], *[F.col(c).cast("long") for c in counts])


def base_failed(n_words: Column, n_repeat_words: Column, least_words: int = 50, most_repeated: int = 50) -> Column:
    """Texts too short or too repetitive to be judged against others: they take part in no sketch."""
    return (n_words < least_words) | (100 * n_repeat_words > most_repeated * n_words)


def quality_fences(measured: DataFrame, accuracy: int = 1000, reach: float = 3.0) -> DataFrame:
    """Upper fence of each measure per ``lang`` and ``source``: upper quartile and ``reach`` spreads.

    Quantiles come from mergeable sketches with a rank error of 1 / ``accuracy``; each task sends one
    sketch per group, so a source with a third of all rows costs no more than others. The spread
    is the distance between the quartiles, or LEAST_SPREAD where that is less.
    """
    sketched = measured.groupBy("lang", "source").agg(*[
        F.percentile_approx(m, [0.25, 0.75], accuracy).alias(m) for m in MEASURES])
    return sketched.select("lang", "source", *[
        (F.col(m)[1] + F.greatest(reach * (F.col(m)[1] - F.col(m)[0]), F.lit(LEAST_SPREAD[m]))).alias(f"most_{m}")
        for m in MEASURES])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``) against its own kind.

    Returns ``doc_id``, ``lang``, ``source``, the counts of ``measure_texts``, the four ratios in
    MEASURES, ``base_failed``, the fences and ``kept``. A row is kept when it passes the base rules
    and no ratio lies beyond the fence of its language and source. Nulls form a language or source
    of their own; repeated rows are judged alike and all returned; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    measured = measure_texts(docs.select("doc_id", "text", "lang", "source"))
    n = F.greatest("n_words", F.lit(1))
    measured = measured.withColumns({
        "mean_word_chars": F.col("word_chars") / n,
        "symbols_per_word": F.col("n_symbols") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / n,
        "base_failed": base_failed(F.col("n_words"), F.col("n_repeat_words")),
    }).checkpoint()
    fences = quality_fences(measured.where("NOT base_failed"))
    fences = fences.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    beyond = F.lit(False)
    for m in MEASURES:
        beyond = beyond | (F.col(m) > F.col(f"most_{m}"))
    return (measured.join(fences, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .drop("_lang", "_source")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(beyond, F.lit(False))))
