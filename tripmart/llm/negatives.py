"""Hard negatives for contrastive training: high-scoring vectors of other labels.

Scores are inner products of whole numbers. Every vector is stored with the mean and the deviation of its
segments. Over a segment, the product of two vectors is the product of their means plus or minus at most
the product of their deviations, so few numbers bound a score from both sides. Pairs that the bounds of
coarse segments can't rule out are bounded again by finer ones, and only what is left gets its exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.vector_codes import finite
from tripmart.session import shared_dir

#: Numbers of segments, from coarse to fine; each divides the next.
LEVELS = (1, 4, 16)
#: Anchors and other vectors that meet in one task. A vector is copied once for each block of anchors.
_ANCHOR_BLOCK, _ROW_BLOCK = 100_000, 20_000
_CHUNK, _MOST_PAIRS, _NUMBERS = 512, 2_000_000, 16_000_000
_STORED = "vec_id long, label string, size int, x binary, means binary, deviations binary"


def segment_summary(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the finest segments, both scaled so that their products bound inner products.

    With n components, the mean is stored times the root of n, and the deviation as the length of what the
    segment differs from its mean.
    """
    edges = np.arange(LEVELS[-1] + 1) * x.shape[1] // LEVELS[-1]
    means, deviations = np.zeros((2, len(x), LEVELS[-1]))
    for s, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            mean = x[:, a:b].mean(axis=1)
            means[:, s] = mean * np.sqrt(b - a)
            deviations[:, s] = np.sqrt(((x[:, a:b] - mean[:, None]) ** 2).sum(axis=1))
    return means, deviations


def coarser(means: np.ndarray, deviations: np.ndarray, size: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Summaries of fewer segments, from the stored ones of vectors of ``size`` components."""
    if segments == means.shape[1]:
        return means, deviations
    held = np.diff(np.arange(means.shape[1] + 1) * size // means.shape[1]).astype(np.float64)
    shape = (len(means), segments, -1)
    total = (means * np.sqrt(held)).reshape(shape).sum(axis=2)
    mean = total / np.sqrt(np.maximum(held.reshape(segments, -1).sum(axis=1), 1))
    squares = (means ** 2 + deviations ** 2).reshape(shape).sum(axis=2)
    return mean, np.sqrt(np.maximum(squares - mean ** 2, 0))


def _products(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs, by one matrix product where that is less work."""
    if len(i) * 8 > len(a) * len(b):
        return (a @ b.T)[i, j]
    step = max(1, _NUMBERS // max(1, a.shape[1]))
    parts = [np.einsum("ij,ij->i", a[i[k:k + step]], b[j[k:k + step]]) for k in range(0, len(i), step)]
    return np.concatenate(parts) if parts else np.zeros(0)


def best_in_ranges(anchors: dict, rows: dict, size: int, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows with a score in each range of each anchor, as (anchor, range, row, score).

    ``anchors`` and ``rows`` hold arrays: ``ids``, ``labels``, ``x``, ``means`` and ``deviations``; anchors also
    have ``low`` and ``high``, the ends of each range. Only rows of the same label count, or only those of others.
    """
    order = np.argsort(rows["ids"], kind="stable")  # of equal scores, an earlier row always wins
    rows = {name: values[order] for name, values in rows.items()}
    slack = 1e-9 * np.linalg.norm(anchors["x"], axis=1)[:, None], np.linalg.norm(rows["x"], axis=1)[:, None]
    levels = []
    for segments in LEVELS:
        (am, ad), (rm, rd) = (coarser(t["means"], t["deviations"], size, segments) for t in (anchors, rows))
        levels.append((am, np.hstack([ad, slack[0]]), rm, np.hstack([rd, slack[1]])))
    ranges = anchors["low"].shape[1]
    found = []
    for a in range(0, len(anchors["ids"]), _CHUNK):
        own = slice(a, a + _CHUNK)
        ids, labels, x, low, high = (anchors[n][own] for n in ("ids", "labels", "x", "low", "high"))
        best = (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)  # place (anchor and range), row, score
        bar = low - 1.0  # a score has to be above this to count
        b, block = 0, 4 * k
        while b < len(rows["ids"]):
            other = slice(b, b + block)
            i, j = np.nonzero(((labels[:, None] == rows["labels"][other]) == same_label) & (ids[:, None] != rows["ids"][other]))
            least, most = bar.min(axis=1), high.max(axis=1)
            for am, ad, rm, rd in levels:
                middle = _products(am[own], rm[other], i, j)
                spread = _products(ad[own], rd[other], i, j)
                open_ = (middle + spread > least[i]) & (middle - spread <= most[i])
                i, j = i[open_], j[open_]
            scores = _products(x, rows["x"][other], i, j)
            pair, at = np.nonzero((scores[:, None] > bar[i]) & (scores[:, None] <= high[i]))
            place = np.concatenate([best[0], i[pair] * ranges + at])
            row = np.concatenate([best[1], j[pair] + b])
            score = np.concatenate([best[2], scores[pair]])
            order = np.lexsort((row, -score, place))
            place, row, score = place[order], row[order], score[order]
            rank = np.arange(len(place)) - np.searchsorted(place, place)
            best = tuple(v[rank < k] for v in (place, row, score))
            last = rank == k - 1
            bar.flat[place[last]] = score[last]
            b, block = b + block, max(1, min(2 * block, _MOST_PAIRS // len(ids)))
        found.append((ids[best[0] // ranges], best[0] % ranges, rows["ids"][best[1]], best[2].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found))


def _summaries(scale: int):
    def run(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x = np.floor(part.column("v").flatten().to_numpy(zero_copy_only=False) * scale).reshape(len(part), -1)
                if (x * x).sum(axis=1).max() >= 2.0 ** 53 or np.abs(x).max() >= 2 ** 31:
                    raise ValueError("vector components are too large for exact scores")
                means, deviations = segment_summary(x)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), part.column("label"), part.column("size"),
                     *[pa.array([r.tobytes() for r in v], pa.binary()) for v in (x.astype(np.int32), means, deviations)]],
                    names=["vec_id", "label", "size", "x", "means", "deviations"])
    return run


def _tile(same_label: bool, k: int):
    names = ["anchor_id", "range", "vec_id", "score"]

    def run(table: pa.Table) -> pa.Table:
        asks = table.column("low").is_valid().to_numpy()
        if asks.all() or not asks.any():
            return pa.table([pa.array([], pa.int64())] * 4, names=names)
        size = table.column("size")[0].as_py()
        labels = table.column("label").combine_chunks().dictionary_encode()
        labels = (labels.combine_chunks() if isinstance(labels, pa.ChunkedArray) else labels).indices.to_numpy()

        def side(rows: np.ndarray) -> dict:
            part = table.filter(pa.array(rows))
            numbers = {n: np.frombuffer(b"".join(part.column(n).to_pylist()), kind).reshape(len(part), -1)
                       for n, kind in (("x", np.int32), ("means", np.float64), ("deviations", np.float64))}
            return numbers | {"x": numbers["x"].astype(np.float64), "ids": part.column("vec_id").to_numpy(), "labels": labels[rows]}

        anchors = side(asks)
        for name in ("low", "high"):
            values = table.filter(pa.array(asks)).column(name).combine_chunks().flatten().to_numpy()
            anchors[name] = values.astype(np.float64).reshape(len(anchors["ids"]), -1)
        found = best_in_ranges(anchors, side(~asks), size, same_label, k)
        return pa.table([pa.array(v, pa.int64()) for v in found], names=names)
    return run


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best of ``rows`` for each anchor and range, with their ``rank`` from 1."""
    anchor_blocks = -(-anchors.count() // _ANCHOR_BLOCK) or 1
    row_blocks = -(-rows.count() // _ROW_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    none = F.lit(None).cast("array<long>")
    tiles = dealt(anchors, "a", anchor_blocks, "b", row_blocks).unionByName(
        dealt(rows.withColumns({"low": none, "high": none}), "b", row_blocks, "a", anchor_blocks))
    found = tiles.groupBy("size", "a", "b").applyInArrow(
        _tile(same_label, k), "anchor_id long, range long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 10,
                   least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score clearly below the positive.

    Both tables have ``vec_id``, ``embedding`` and ``label``; other columns are ignored. An anchor's positives
    are the ``positives`` other rows of its label with the highest scores. Its negatives for one positive are
    the ``negatives`` highest-scoring rows of other labels with a score from ``least`` to ``most`` percent of the
    positive's, both included, so a positive with a score below 0 has none. Ties go to the smaller id. Scores
    are inner products of the components as ``floor(scale * x)``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Fewer rows than asked for are returned as they are, and anchors without any have no row.

    Rows with a null id, label or vector, an empty vector, or null or non-finite components take no part. An
    anchor and a row with its id never meet. Of anchors that repeat an id only the smallest label and vector
    count; repeated rows all count. Vectors of different lengths are not compared. Components too large for
    exact scores, in vectors longer than about 370,000 at the usual scale, raise a ``ValueError``.

    Anchors and rows are dealt into blocks of fixed size by a hash of their id, whatever their labels, so a
    label that holds a third of all rows costs no task more than others.
    """
    shared_dir(rows.sparkSession)

    def stored(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding")).select(
            F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
            F.size("embedding").alias("size"), F.col("embedding").cast("array<double>").alias("v"))

    asking = (stored(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "size", "v")).alias("a"))
              .select("vec_id", "a.label", "a.size", "a.v").mapInArrow(_summaries(scale), _STORED).checkpoint())
    given = stored(rows).mapInArrow(_summaries(scale), _STORED).checkpoint()
    every = F.lit(2 ** 62)
    near = _search(asking.withColumns({"low": F.array(-every), "high": F.array(every)}), given, True, positives)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                       (F.col("rank") - 1).cast("long").alias("range")).checkpoint()

    def hundredths(x: str) -> str:  # rounded down
        return f"(({x}) - pmod({x}, 100L)) div 100L"

    ends = near.selectExpr("anchor_id AS vec_id", "range", f"-({hundredths(f'-{least} * positive_score')}) AS low",
                           f"{hundredths(f'{most} * positive_score')} AS high")
    ranges = ends.groupBy("vec_id").agg(F.array_sort(F.collect_list(F.struct("range", "low", "high"))).alias("all"))
    blank = F.array_repeat(F.lit(0).cast("long"), F.lit(positives) - F.size("all"))  # from 1 to 0: no score fits
    ranges = ranges.select("vec_id", F.concat("all.low", F.transform(blank, lambda x: x + 1)).alias("low"),
                           F.concat("all.high", blank).alias("high"))
    found = _search(asking.join(ranges, "vec_id"), given, False, negatives)
    return found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(near, ["anchor_id", "range"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
