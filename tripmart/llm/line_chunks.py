"""Removal of passages that recur across documents, by content-defined chunks of lines.

Rolling hashes over the hashes of neighbouring lines choose boundaries, which depend on the lines around them alone:
a passage has the same ones wherever it stands. Documents that share no boundary with another are done. In the
others, every chunk of lines with enough words is counted by its hash. Chunks that recur are joined to whole
passages, compared byte by byte with the first document that holds them, and removed. Everything runs as built-in
functions on whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir


def _lines(text: Column) -> Column:
    """Lines of a text, each with the blank lines that follow it."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _bare(line: Column) -> Column:
    return F.rtrim(line, F.lit(" \t\r\n"))


def _passage(lines: Column, start: Column, end: Column) -> Column:
    """The text from one line to another, without space at the ends of lines."""
    return F.array_join(F.transform(F.slice(lines, start + 1, end - start + 1), _bare), "\n")


def line_boundaries(least_words: int) -> Column:
    """Hashes at the boundaries of the column ``lines``, an array of ``h`` (hash) and ``words``.

    A line with half of ``least_words`` is a boundary by itself. Else a line is one if the rolling hash of it and the
    line before is no larger than that of one of its neighbours. So whatever surrounds them, lines that hold
    ``least_words`` together have a boundary that they alone decide.
    """
    def rolling(i: Column) -> Column:
        return F.xxhash64(F.get("lines", i - 1)["h"], F.get("lines", i)["h"])

    return F.array_distinct(F.array_compact(F.transform("lines", lambda line, i: F.when(
        2 * line["words"] >= least_words, line["h"]).when(
        (rolling(i) <= rolling(i - 1)) | (rolling(i) <= rolling(i + 1)), rolling(i)))))


def _chunks(hashed: DataFrame, least_words: int) -> DataFrame:
    """From every line on and up to every line, the shortest chunk with ``least_words``: ``start``, ``end``, ``chunk``."""
    lines = hashed.select("doc_id", "of", "row", F.posexplode("lines").alias("at", "line")).select(
        "doc_id", "of", "row", "at", "line.h", F.col("line.words").cast("long").alias("words")).where("words > 0")
    row = Window.partitionBy("row")
    summed = (lines.withColumn("through", F.sum("words").over(row.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("before", F.col("through") - F.col("words")))

    def chunk(frame) -> Column:
        return F.struct(F.min("at").over(frame).alias("start"), F.max("at").over(frame).alias("end"),
                        F.sum("words").over(frame).alias("words"), F.collect_list("h").over(frame).alias("hashes"))

    return (summed.select("doc_id", "of", chunk(row.orderBy("before").rangeBetween(0, least_words - 1)).alias("a"),
                          chunk(row.orderBy("through").rangeBetween(1 - least_words, 0)).alias("b"))
            .select("doc_id", "of", F.explode(F.array_distinct(F.array("a", "b"))).alias("c"))
            .where(F.col("c.words") >= least_words)
            .select("doc_id", "of", "c.start", "c.end", F.xxhash64("c.hashes", "c.words").alias("chunk")))


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``, no nulls) whose chunks an earlier document seems to hold too.

    Returns ``doc_id``, ``of`` (hash of the text), ``start`` and ``end`` (lines, from 0), and ``same``, the earlier
    document's lines, to compare.
    """
    shared_dir(docs.sparkSession)
    hashed = docs.select("doc_id", F.xxhash64("text").alias("of"), F.monotonically_increasing_id().alias("row"), F.transform(
        _lines(F.col("text")), lambda x: F.struct(F.xxhash64(_bare(x)).alias("h"), F.regexp_count(x, F.lit(r"\S+")).alias("words"))
    ).alias("lines")).checkpoint()
    boundaries = hashed.select("doc_id", "row", F.explode(line_boundaries(least_words)).alias("boundary"))
    shared = (boundaries.groupBy("boundary").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first != last").select("boundary"))
    chunks = _chunks(hashed.join(boundaries.join(shared, "boundary").select("row").distinct(), "row", "left_semi"), least_words).checkpoint()
    recurring = (chunks.groupBy("chunk").agg(F.min(F.struct("doc_id", "of", "start")).alias("first"), F.max("doc_id").alias("last"))
                 .where("first.doc_id != last").select("chunk", "first"))
    found = chunks.join(recurring, "chunk").where("doc_id != first.doc_id").select(
        "doc_id", "of", "start", "end", F.col("first.doc_id").alias("first"), F.col("first.of").alias("first_of"),
        (F.col("first.start") - F.col("start")).alias("shift"))
    match = ["doc_id", "of", "first", "first_of", "shift"]
    along = Window.partitionBy(*match).orderBy("start", "end")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    matches = (found.withColumn("new", F.when(F.col("start") <= F.max("end").over(before) + 1, 0).otherwise(1))
               .withColumn("place", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*match, "place").agg(F.min("start").alias("start"), F.max("end").alias("end"))
               .select("doc_id", "of", "start", "end", "first", "first_of", (F.col("start") + F.col("shift")).alias("first_start"),
                       (F.col("end") + F.col("shift")).alias("first_end")).checkpoint())

    firsts = matches.groupBy("first", "first_of").agg(F.collect_set(F.struct("first_start", "first_end")).alias("spans"))
    texts = (docs.select("doc_id", "text").join(firsts, (F.col("doc_id") == F.col("first")) & (F.xxhash64("text") == F.col("first_of")))
             .select("first", "first_of", _lines(F.col("text")).alias("lines"), "spans")
             .select("first", "first_of", "lines", F.explode("spans").alias("span"))
             .select("first", "first_of", "span.*", _passage(F.col("lines"), F.col("span.first_start"), F.col("span.first_end")).alias("same")))
    where = ["first", "first_of", "first_start", "first_end"]
    return matches.join(texts.dropDuplicates(where), where).select("doc_id", "of", "start", "end", "same")


def drop_repeated_chunks(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Remove passages that an earlier document holds too from the texts of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; every column comes back, with ``text`` and, where there is one,
    ``n_chars`` brought up to date, and ``removed_chunks``, the number of places where lines went, added. A
    passage is a run of whole lines with ``least_words`` words or more; blank lines and space at the ends of lines
    don't count. The document with the smallest id keeps it; within one document, repeated passages stay.

    A null text stays null, and rows without an id keep their whole text and make no other lose
    anything. Rows that share an id count as one document. A text whose passages all recur becomes
    empty; the row stays. An empty table gives an empty result. Different lines with equal hashes can at worst leave
    a passage in place, since only equal bytes are removed.

    Each passage is compared with its first document alone, so one in a third of all documents is no group of pairs.
    """
    gone = (repeated_passages(docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text"), least_words)
            .groupBy("doc_id", "of").agg(F.collect_list(F.struct("start", "end", "same")).alias("passages")))
    rows = docs.select(F.struct("*").alias("doc"))
    text = F.col("doc.text")
    kept = (rows.join(gone, (F.col("doc.doc_id") == F.col("doc_id")) & (F.xxhash64(text) == F.col("of")), "left")
            .select("doc", "passages", F.when(F.col("passages").isNotNull(), _lines(text)).alias("lines"))
            .select("doc", "lines", F.flatten(F.transform(
                F.filter("passages", lambda p: _passage(F.col("lines"), p["start"], p["end"]) == p["same"]),
                lambda p: F.sequence(p["start"], p["end"]))).alias("gone"))
            .select("doc", "lines", F.when(F.size("gone") > 0, F.array_except(
                F.sequence(F.lit(0), F.size("lines") - 1), "gone")).alias("kept"))
            .select("doc", "lines", "kept", F.concat(F.array(F.lit(-1)), "kept", F.array(F.size("lines"))).alias("edges")))
    left = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    out = kept.select("doc", F.when(F.col("kept").isNull(), text).when(left.rlike(r"\S"), left).otherwise("").alias("text"), F.coalesce(
        F.size(F.filter("edges", lambda e, i: e - F.get("edges", i - 1) > 1)), F.lit(0)).alias("removed"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("removed") == 0, F.col("doc.n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return out.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns if c != "removed_chunks"],
                      F.col("removed").alias("removed_chunks"))
