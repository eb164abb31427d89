"""Packing of tokenised documents into training sequences by exact complements.

Documents are cut into pieces that fit a sequence. Only the number of pieces of each length decides
how they are packed: for the longest piece left, one, two or three other lengths that fill its gap
exactly are looked up in an index of the lengths at hand and used up as often as their counts allow;
what finds no complement goes by best fit. The resulting patterns are few, so pieces are numbered
within their length as a distributed job and look up their own place.
"""

from __future__ import annotations

import bisect
import functools
import json
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir


class ByteTokenizer:
    """Token ids of a byte-level BPE file of the ``tokenizers`` library, whole texts in one go.

    Texts without a special token's string are encoded by a faster library over the same vocabulary and
    merges, with the same ids; the others by ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers

        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [t["content"] for t in spec["added_tokens"]]
        plain = [b for r in (range(33, 127), range(161, 173), range(174, 256)) for b in r]
        letters = {chr(b): b for b in plain} | {
            chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        assert set(letters) == set(pre_tokenizers.ByteLevel.alphabet())
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode_ordinary(text), dtype="<u4")


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, read once in each Python process."""
    return ByteTokenizer(path)


def _pieces(path: str, size: int):
    def run(batches):
        encoder = tokenizer(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(0)).astype("<u4")
                first = len(ids) % size or size
                starts = [0, *range(first, len(ids), size)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def plan_packing(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths that fill sequences of ``size``, each with how often it is used.

    ``counts`` holds the pieces of each length. Uses every piece exactly once.
    """
    left = Counter({n: c for n, c in counts.items() if c > 0})
    lengths = sorted(left)
    patterns: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...]) -> None:
        need = Counter(pattern)
        times = min(left[n] // c for n, c in need.items())
        for n, c in need.items():
            left[n] -= c * times
            if not left[n]:
                del left[n]
                lengths.pop(bisect.bisect_left(lengths, n))
        patterns.append((pattern, times))

    def enough(*pattern: int) -> bool:
        return all(left[n] >= c for n, c in Counter(pattern).items())

    def complement(longest: int) -> tuple[int, ...] | None:
        """Up to three lengths that fill the gap exactly, the longest that fit first."""
        gap = size - longest
        if not gap:
            return ()
        if enough(longest, gap):
            return (gap,)
        fitting = lengths[:bisect.bisect_left(lengths, gap)]
        for a in reversed(fitting):
            if 2 * a < gap:
                break
            if enough(longest, a, gap - a):
                return a, gap - a
        for a in reversed(fitting):
            if 3 * a < gap:
                break
            for b in reversed(fitting[:bisect.bisect_right(fitting, min(a, gap - a - 1))]):
                if 2 * b < gap - a:
                    break
                if enough(longest, a, b, gap - a - b):
                    return a, b, gap - a - b
        return None

    rest: list[tuple[int, int]] = []
    while lengths:
        longest = lengths[-1]
        found = complement(longest)
        if found is not None:
            use((longest, *found))
        else:  # nothing left fills its gap, now or later
            rest.append((longest, left.pop(longest)))
            lengths.pop()
    return patterns + _best_fit(rest, size)


def _best_fit(rest: list[tuple[int, int]], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first: each piece goes to the fullest sequence that has room for it.

    Equal sequences are kept together as one pattern with a count, so the work follows the number of
    distinct lengths and not the number of pieces.
    """
    gaps: list[int] = []  # distinct gaps in order
    open_by_gap: dict[int, list[list]] = {}

    def add(pattern: tuple[int, ...], times: int) -> None:
        gap = size - sum(pattern)
        if gap not in open_by_gap:
            bisect.insort(gaps, gap)
            open_by_gap[gap] = []
        open_by_gap[gap].append([pattern, times])

    for length, count in rest:
        while count:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):  # no sequence has room: open as many full ones as there are pieces
                fit = min(size // length, count)
                add((length,) * fit, count // fit)
                count -= count // fit * fit
                continue
            gap = gaps[at]
            pattern, times = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap]
                gaps.pop(at)
            fit = min(gap // length, count)
            used = min(times, count // fit)
            if used < times:
                add(pattern, times - used)
            add(pattern + (length,) * fit, used)
            count -= used * fit
    return [(pattern, times) for found in open_by_gap.values() for pattern, times in found]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, which ranks take which slot: first ranks, first sequences, offsets."""
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken: Counter = Counter()
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            slots.setdefault(length, []).append((taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    return {n: tuple(np.array(c, dtype=np.int64) for c in zip(*found)) for n, found in slots.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``size`` tokens as found.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its token ids and a
    closing 0; only longer ones are cut, the first piece taking the remainder. Returns per piece
    ``doc_id``, ``piece`` from 0, ``start`` (ids of the document before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Pieces of a sequence follow each other without a gap.

    A null text counts as empty and is packed as the closing 0 alone. Rows without an id and repeated
    rows are packed like any other. An empty table gives no rows. ``tokenizer_path`` must be readable
    on every executor.

    The driver sees the number of pieces per length, at most ``size`` of them, whatever the corpus.
    """
    shared_dir(docs.sparkSession)
    pieces = (docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_path, size), "doc_id long, piece int, start long, length long, ids_crc32 long")
        .withColumn("_part", F.spark_partition_id()).checkpoint())
    per_part = pieces.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_packing(counts, size))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        out = np.zeros((2, len(lengths)), np.int64)
        for n in np.unique(lengths):
            rows = np.flatnonzero(lengths == n)
            first, sequence, offset = places[int(n)]
            slot = np.searchsorted(first, ranks[rows], side="right") - 1
            out[:, rows] = sequence[slot] + ranks[rows] - first[slot], offset[slot]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    # A piece's rank among those of its length: pieces in earlier partitions, then its place in its own.
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("_part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("_part", "length").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("_own", F.row_number().over(own)).join(starts, ["_part", "length"])
            .withColumn("_at", place("length", F.col("before") + F.col("_own") - 1))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "_at.sequence_id", "_at.offset"))
