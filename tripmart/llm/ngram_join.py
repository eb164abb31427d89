"""Exact Jaccard self-join of documents on their word n-grams, as a blocked sparse matrix product.

The document by n-gram incidence matrix is cut into blocks of columns. A first pass over the
blocks counts, for every document, how many of its n-grams any other document holds too. Since
two linked sets must share a fixed part of the larger one, a document whose count stays below
that part of its own size can link with nothing and leaves. Among the rest, the rarest n-grams of
each document (as many as a partner may lack, and one more) name its possible partners; these form
clusters, and within a cluster the product of the incidence matrix with its transpose gives the
exact overlaps, accumulated over column blocks and tested against the bound from both sizes.
Nothing is sampled or capped, so no link is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.llm.shingles import shingle_sets
from tripmart.operators.graph import component_stars
from tripmart.session import shared_dir

#: Texts are hashed together up to about this many bytes.
_SLICE_BYTES = 1_000_000
#: Documents, and shingles, that one side of a matrix tile holds on average.
_TILE_DOCS, _TILE_SHINGLES = 1000, 4_000_000
_COLUMNS = 4096
_ENTRIES = "home long, block int, docs binary, counts binary, low binary, top binary, about binary"


def _slices(batches):
    for batch in batches:
        rows = max(1, int(len(batch) * _SLICE_BYTES / max(1, batch.nbytes)))
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _fingerprint(s: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share: sums of the hashes and of their scrambled squares."""
    spread = (s ^ (s >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return int(np.sum(s).astype(np.int64)), int(np.sum(spread * spread + spread).astype(np.int64))


def _incidence(n: int, blocks: int):
    """For each batch of texts: a row about its documents, and one row per column block with its entries.

    An n-gram that a batch holds twice or more is settled there: its documents are credited at
    once and the block gets a single entry for it, without a document. ``home`` names the batch by its
    content; its documents are numbered within it.
    """
    def run(batches):
        for batch in _slices(batches):
            sets = shingle_sets(batch.column("text"), n)
            sizes = np.array([len(s) for s in sets])
            shingles = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles, kind="stable")
            shingles, owner = shingles[order], owner[order]
            same = shingles[1:] == shingles[:-1]
            again = np.concatenate([[False], same])[:len(shingles)]
            shared = again | np.concatenate([same, [False]])[:len(shingles)]
            credit = np.bincount(owner[shared], minlength=len(sets))
            about = np.column_stack([batch.column("doc_id").to_numpy(), sizes, [_fingerprint(s) for s in sets],
                                     credit]).astype(np.int64).tobytes()
            home = int.from_bytes(hashlib.blake2b(about, digest_size=8).digest(), "little", signed=True)
            rows = [(home, home % blocks, None, None, None, None, about)]

            owner = np.where(shared, len(sets), owner)[~again]
            shingles = shingles[~again]
            block = (shingles % np.uint64(blocks)).astype(np.int64)
            order = np.lexsort((owner, block))
            block, owner, rest = block[order], owner[order], (shingles // np.uint64(blocks))[order]
            at = np.searchsorted(block, np.arange(blocks + 1))
            for b in np.flatnonzero(np.diff(at)):
                own, counts = np.unique(owner[at[b]:at[b + 1]], return_counts=True)
                part = rest[at[b]:at[b + 1]]
                rows.append((home, int(b), own.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes(),
                             part.astype(np.uint32).tobytes(), (part >> np.uint64(32)).astype(np.uint8).tobytes(), None))
            kinds = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=[c.split()[0] for c in _ENTRIES.split(", ")])
    return run


def _recurring(table: pa.Table) -> pa.Table:
    """Of one column block: for each batch and document, how many entries recur in another batch."""
    about = table.filter(table.column("about").is_valid()).select(["home", "docs", "counts", "about"])
    rest = table.filter(table.column("about").is_null())
    if not len(rest):
        return about

    def gather(name: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(rest.column(name).to_pylist()), kind)

    values = gather("low", np.uint32).astype(np.uint64) | (gather("top", np.uint8).astype(np.uint64) << np.uint64(32))
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    recurs = np.zeros(len(values), np.int32)
    recurs[order[1:]] = same
    recurs[order[:-1]] |= same
    counts = gather("counts", np.int32).astype(np.int64)
    totals = np.add.reduceat(recurs, np.cumsum(counts) - counts)
    docs, rows, at = rest.column("docs").to_pylist(), [], 0
    for home, own in zip(rest.column("home").to_pylist(), docs):
        found = totals[at:at + len(own) // 4]
        at += len(found)
        if found.any():
            rows.append((home, np.frombuffer(own, np.int32)[found > 0].tobytes(), found[found > 0].astype(np.int32).tobytes()))
    columns = list(zip(*rows)) if rows else [[], [], []]
    return pa.concat_tables([about, pa.table({
        "home": pa.array(columns[0], pa.int64()), "docs": pa.array(columns[1], pa.binary()),
        "counts": pa.array(columns[2], pa.binary()), "about": pa.nulls(len(columns[0]), pa.binary())})])


def _accumulated(table: pa.Table) -> pa.Table:
    """Of one batch: each document's set size, fingerprint and entries held elsewhere too, over all blocks."""
    about = [x for x in table.column("about").to_pylist() if x is not None]
    if not about:  # only if the input changed between attempts of a task
        raise RuntimeError("the documents were read in another order after a failure; store them first")
    doc_id, n, hi, lo, shared = np.frombuffer(about[0], np.int64).reshape(-1, 5).T.copy()
    shared = np.append(shared, 0)  # the last place takes the entries without a document
    for docs, counts in zip(table.column("docs").to_pylist(), table.column("counts").to_pylist()):
        if docs is not None:
            shared[np.frombuffer(docs, np.int32)] += np.frombuffer(counts, np.int32)
    return pa.table({"doc_id": doc_id, "n": n.astype(np.int32), "hi": hi, "lo": lo, "shared": shared[:-1]})


def _sets(n: int):
    def run(batches):
        for batch in _slices(batches):
            sets = shingle_sets(batch.column("text"), n)
            marks = [_fingerprint(s) for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([m[0] for m in marks], pa.int64()),
                 pa.array([m[1] for m in marks], pa.int64()),
                 pa.ListArray.from_arrays(offsets, np.concatenate(sets).view(np.int64))],
                names=["doc_id", "hi", "lo", "shingles"])
    return run


def tile_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix of the linked pairs of ``sets``, by the product of their incidence matrix."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    shingles = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(shingles, return_inverse=True, return_counts=True)
    row, column = row[held[column] > 1], column[held[column] > 1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    column = np.cumsum(np.concatenate([[0], np.diff(column) != 0])) if len(column) else column
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        part = np.zeros((len(sets), int(column[b - 1]) - first + 1), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        overlap += (part @ part.T).astype(np.int64)
    links = (100 + percent) * overlap >= percent * (sizes[:, None] + sizes[None, :])
    np.fill_diagonal(links, False)
    return links


def _tile(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("rep").to_numpy()
        copies = table.column("copies").to_numpy()
        lists = table.column("shingles").combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        links = tile_links([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        if table.column("a")[0] != table.column("b")[0]:  # pairs within either tile are met elsewhere
            first = table.column("first").to_numpy(zero_copy_only=False)
            links &= first[:, None] != first[None, :]
        root = np.full(len(ids), -1)
        for i in range(len(ids)):  # every member of a linked group gets an edge to its first one
            if root[i] < 0:
                root[i], front = i, np.array([i])
                while len(front):
                    front = np.flatnonzero(links[front].any(axis=0) & (root < 0))
                    root[front] = i
        return pa.table({"rep": ids, "n": table.column("n"), "to": ids[root], "links": links @ copies})
    return run


def _needed(n: Column, percent: int) -> Column:
    """The least overlap that a set of ``n`` must have with any set linked to it."""
    return F.ceil(n * percent / 100 - 1e-9)


def ngram_links(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row for
    each id and distinct set: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (smallest id
    reachable over links, its own included) and ``n_links`` (other documents linked directly).

    A text with fewer than ``words`` words has its whole word sequence as its one shingle. Null,
    empty and blank texts have none and link with nothing. Rows without an id are left out, as
    nothing could refer to them; rows that repeat an id are one document, with a row for each
    distinct set. An empty table gives an empty result.

    Each column block is read by one task, so ``spark.sql.shuffle.partitions`` has to grow with
    the corpus as for any shuffle. An n-gram held by many documents costs a block one entry for
    each batch of documents, not one for each document.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = docs.mapInArrow(_incidence(words, blocks), _ENTRIES)
    counted = (entries.groupBy("block").applyInArrow(_recurring, "home long, docs binary, counts binary, about binary")
               .groupBy("home").applyInArrow(_accumulated, "doc_id long, n int, hi long, lo long, shared long")
               .groupBy("doc_id", "n", "hi", "lo").agg(F.max("shared").alias("shared")).checkpoint())

    possible = counted.where((F.col("n") > 0) & (F.col("shared") >= _needed(F.col("n"), percent)))
    texts = docs.join(bounded_broadcast(possible.select("doc_id").distinct()), "doc_id", "left_semi")
    sets = (texts.mapInArrow(_sets(words), "doc_id long, hi long, lo long, shingles array<long>")
            .where(F.size("shingles") > 0)
            .groupBy("hi", "lo", F.size("shingles").alias("n"))
            .agg(F.min_by(F.struct("doc_id", "shingles"), "doc_id").alias("first"),
                 F.collect_set("doc_id").alias("members"))
            .select(F.col("first.doc_id").alias("rep"), "n", F.col("first.shingles").alias("shingles"),
                    F.size("members").cast("long").alias("copies"), "members").checkpoint())

    clusters = component_stars(_candidates(sets, percent))
    found = _linked(sets, clusters, percent).checkpoint()
    copies = sets.select(F.col("rep").alias("src"), F.explode("members").alias("dst"))
    together = component_stars(found.select(F.col("rep").alias("src"), F.col("to").alias("dst"))
                               .unionByName(copies))
    links = (sets.join(found.groupBy("rep", "n").agg(F.sum("links").alias("links")), ["rep", "n"], "left")
             .select(F.explode("members").alias("doc_id"), "n",
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
             .groupBy("doc_id", "n").agg(F.max("n_links").alias("n_links")))
    return (counted.join(together.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .join(links, ["doc_id", "n"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that join every pair of sets which may be linked, through their rarest shingles."""
    entries = sets.select("rep", "n", F.explode("shingles").alias("shingle"))
    held = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("held"))
    rarest = (entries.join(held, "shingle")
              .groupBy("rep", "n").agg(F.collect_list(F.struct("held", "shingle")).alias("all"))
              .select("rep", F.explode(F.slice(F.array_sort("all"), F.lit(1), (
                  F.col("n") - _needed(F.col("n"), percent) + 1).cast("int"))).alias("one"))
              .where("one.held > 1"))
    kept = rarest.select("rep", "one.shingle").checkpoint()
    first = kept.groupBy("shingle").agg(F.min("rep").alias("src"), F.count(F.lit(1)).alias("c")).where("c > 1")
    return kept.join(first, "shingle").select("src", F.col("rep").alias("dst")).distinct()


def _linked(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Exact links within clusters: ``rep``, a linked ``to`` and the number of ``links``.

    A large cluster is cut by set size and hash into tiles that meet in pairs; sizes too far apart
    to link never meet.
    """
    members = (clusters.select("id", "component")
               .unionByName(clusters.select(F.col("component").alias("id"), "component").distinct()))
    small = sets.select("rep", "n").join(members, F.col("rep") == F.col("id"))
    shape = small.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / _TILE_DOCS), F.ceil(F.sum("n") / _TILE_SHINGLES)).cast("int").alias("parts"))
    band = F.floor(F.log(F.col("n").cast("double")) / (F.log(F.lit(100 / percent)) + 1e-9)).cast("int")
    placed = (small.join(shape, "component")
              .select(F.col("id").alias("rep"), "n", "component", "parts",
                      F.when(F.col("parts") == 1, 0).otherwise(band * F.col("parts") + F.pmod(
                          F.xxhash64("rep", "n"), F.col("parts")).cast("int")).alias("own"),
                      F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.sequence(
                          (band - 1) * F.col("parts"), (band + 2) * F.col("parts") - 1)).alias("others"))
              .select("rep", "n", "component", "own", F.explode("others").alias("other"))
              .select("rep", "n", "component", F.least("own", "other").alias("a"),
                      F.greatest("own", "other").alias("b"), (F.col("own") < F.col("other")).alias("first")))
    return (placed.join(sets.select("rep", "n", "copies", "shingles"), ["rep", "n"])
            .groupBy("component", "a", "b").applyInArrow(_tile(percent), "rep long, n int, to long, links long"))
