"""Short codes for vectors: each part of a vector is named by the nearest entry of a small codebook.

Codebooks are fitted by Lloyd's rounds in whole numbers, so results are exact and don't depend on how
Spark splits the rows. A part whose entry stayed in place keeps its stored distance and is compared only
with the entries that moved; a part whose entry moved is compared with all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import new_run_dir


def finite(vector: str):
    """Vectors that have components, none of them null, NaN or infinite."""
    v = F.col(vector)
    return (F.coalesce(F.size(v) > 0, F.lit(False))
            & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))


def distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``x`` to every entry, exact for whole numbers."""
    found = np.empty((len(x), len(entries)), np.int64)
    for i, entry in enumerate(entries):
        apart = x - entry
        found[:, i] = (apart * apart).sum(axis=1)
    return found


def reassign(x: np.ndarray, entries: np.ndarray, moved: np.ndarray, own: np.ndarray, near: np.ndarray) -> None:
    """Bring ``own`` (entry of each row) and ``near`` (its squared distance) up to date after entries moved.

    Ties go to the lower index. ``own`` is below 0 for rows that have no entry yet.
    """
    left = (own < 0) | moved[own]
    if left.any():
        found = distances(x[left], entries)
        own[left] = found.argmin(axis=1)
        near[left] = found.min(axis=1)
    stayed, changed = np.flatnonzero(~left), np.flatnonzero(moved)
    if len(stayed) and len(changed):
        found = distances(x[stayed], entries[changed])
        best, least = changed[found.argmin(axis=1)], found.min(axis=1)
        closer = (least < near[stayed]) | ((least == near[stayed]) & (best < own[stayed]))
        own[stayed[closer]], near[stayed[closer]] = best[closer], least[closer]


def _whole(lists: pa.Array, scale: int, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, by vector, part and position."""
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    x = values.reshape(len(lists), parts, -1)
    if len(x) and 4 * x.shape[2] * np.abs(x).max() ** 2 >= 2.0 ** 62 or np.abs(values).max(initial=0) >= 2 ** 31:
        raise ValueError("vector components are too large for exact distances")
    return x.astype(np.int64)


def _numbers(column, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _round(books: np.ndarray, moved: np.ndarray, names: list[str]):
    """One pass over the stored parts: rows brought up to date, then one row with the task's sums."""
    parts, entries, width = books.shape

    def run(batches):
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        kinds = None
        for batch in batches:
            kinds = batch.schema
            batch = batch.filter(batch.column("x").is_valid())  # leaves out the sums of the pass before
            x = _numbers(batch.column("x"), np.int32).astype(np.int64).reshape(-1, parts, width)
            own = _numbers(batch.column("own"), np.int8).astype(np.int64).reshape(-1, parts)
            near = _numbers(batch.column("near"), np.int64).reshape(-1, parts).copy()
            for p in range(parts):
                reassign(x[:, p], books[p], moved[p], own[:, p], near[:, p])
                counts[p] += np.bincount(own[:, p], minlength=entries)
                chosen = (own[:, p, None] == np.arange(entries)).astype(np.float64)
                sums[p] += np.rint(chosen.T @ x[:, p]).astype(np.int64)
            given = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*given, batch.column("x"), pa.array([r.tobytes() for r in own.astype(np.int8)], pa.binary()),
                 pa.array([r.tobytes() for r in near], pa.binary()), pa.nulls(len(batch), pa.list_(pa.int64()))],
                names=[*names, "x", "own", "near", "sums"])
        if kinds is not None:
            both = np.concatenate([sums.ravel(), counts.ravel()]).tolist()
            blank = [pa.nulls(1, kinds.field(n).type) for n in [*names, "x", "own", "near"]]
            yield pa.RecordBatch.from_arrays([*blank, pa.array([both], pa.list_(pa.int64()))],
                                             names=[*names, "x", "own", "near", "sums"])
    return run


def _start(parts: int, scale: int, names: list[str]):
    def run(batches):
        for batch in batches:
            x = _whole(batch.column("v"), scale, parts).astype(np.int32)
            rows = len(batch)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array([r.tobytes() for r in x], pa.binary()),
                 pa.array([b"\xff" * parts] * rows, pa.binary()), pa.array([bytes(8 * parts)] * rows, pa.binary()),
                 pa.nulls(rows, pa.list_(pa.int64()))], names=[*names, "x", "own", "near", "sums"])
    return run


def _coded(parts: int, names: list[str]):
    def run(batches):
        for batch in batches:
            near = _numbers(batch.column("near"), np.int64).reshape(-1, parts)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in names], pa.array([own.hex() for own in batch.column("own").to_pylist()], pa.string()),
                 pa.array(near.sum(axis=1))], names=[*names, "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = 8, entries: int = 16,
                     rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Fit a codebook for each of ``parts`` equal parts of the vectors, and code every vector.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns a table of ``vec_id``, the columns of ``keep``,
    ``code`` (two hex digits for each part's entry) and ``error`` (squared distance to those entries), and the
    codebooks by part, entry and position. Components count as ``floor(scale * x)``. The vectors with the
    smallest ids are the first entries (at most 127); a round moves each entry to its parts' mean, rounded
    down, and leaves unused entries in place.

    Rows without an id and vectors that are null, empty or hold null or non-finite components are left out.
    Repeated rows all count. A vector whose length differs from that of the smallest id, or can't be cut into
    equal parts, has a null code and error. Components too large for exact arithmetic, from about 100,000 at
    the usual scale, raise a ``ValueError``. An empty table gives no rows and no entries.

    Each round reads the stored rows once and writes them with their new entries to a folder of their own in
    the shared folder, from where a lost task starts again; a task sends only its sums for each entry.
    """
    spark = vectors.sparkSession
    names = ["vec_id", *[f"kept_{i}" for i in range(len(keep))]]
    rows = vectors.where(F.col("vec_id").isNotNull() & finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), *[F.col(c).alias(n) for c, n in zip(keep, names[1:])],
        F.col("embedding").cast("array<double>").alias("v"))
    first = rows.select("vec_id", "v").orderBy("vec_id", "v").limit(entries).collect()
    size = len(first[0].v) if first and len(first[0].v) % parts == 0 else 0
    seeds = [r.v for r in first if len(r.v) == size]
    books = np.zeros((parts, len(seeds), size // parts), np.int64)
    if seeds:
        books = _whole(pa.array(seeds), scale, parts).transpose(1, 0, 2).copy()

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "v")
    state_kinds = f"{kinds}, x binary, own binary, near binary, sums array<long>"
    folder = new_run_dir(spark, "vector-codes")
    fits = F.size("v") == size if seeds else F.lit(False)
    rows.where(fits).mapInArrow(_start(parts, scale, names), state_kinds).write.parquet(f"{folder}/0")
    moved, done = np.ones(books.shape[:2], bool), 0
    while moved.any():
        step = spark.read.schema(state_kinds).parquet(f"{folder}/{done}").mapInArrow(_round(books, moved, names), state_kinds)
        done += 1
        step.write.parquet(f"{folder}/{done}")
        _remove(spark, f"{folder}/{done - 1}")
        if done > rounds:
            break
        totals = (spark.read.schema(state_kinds).parquet(f"{folder}/{done}").where("sums IS NOT NULL")
                  .select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")))
        flat = np.array([r.total for r in sorted(totals.collect())], np.int64)
        sums, counts = flat[:books.size].reshape(books.shape), flat[books.size:].reshape(books.shape[:2])
        now = np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books)
        moved, books = (now != books).any(axis=2), now
    state = spark.read.schema(state_kinds).parquet(f"{folder}/{done}").where("x IS NOT NULL").drop("sums", "x")
    coded = state.mapInArrow(_coded(parts, names), f"{kinds}, code string, error long")
    others = rows.where(~fits).drop("v").withColumns({"code": F.lit(None).cast("string"), "error": F.lit(None).cast("long")})
    found = coded.unionByName(others)
    return found.toDF("vec_id", *keep, "code", "error"), books


def _remove(spark, folder: str) -> None:
    """Remove a folder that this run wrote and no longer needs."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
