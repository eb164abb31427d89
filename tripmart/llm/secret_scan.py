"""Secrets in texts: strings in well-known forms, and strings that look drawn at random.

Every long string of key characters is read in the smallest alphabet that holds it. Three tests then ask
how it compares with a random one: whether its symbols are equally common, whether high and low symbols
alternate as often as by chance, and whether neighbours are unrelated. What passes gets the probability that
written text would look as even. Longer strings can tell the two apart better, so strings of about the same
length are judged together, over all texts, with a fixed expected share of false finds among them.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
_STRING = re.compile("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of common encodings in the order of their symbols' values, smaller ones first.
ALPHABETS = (
    _DIGITS, _DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
    _DIGITS + _UPPER + _LOWER, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_",
    _UPPER + _LOWER + _DIGITS + "+/-_",
)
#: Chance that two letters of written text are the same; the languages written in Latin letters have more.
_SAME_LETTER = 0.06
#: A string fails the tests of runs and of neighbours when a random one would be this many deviations off once in 1000 times.
_MOST_OFF = 3.29
#: Probabilities are kept as steps of an eighth of a power of two.
_STEPS = 8


def infer_alphabet(text: str) -> str:
    """The smallest known alphabet that holds every character of ``text``."""
    used = set(text)
    return next(a for a in ALPHABETS if used <= set(a))


def uniformity(symbols: np.ndarray, k: int) -> float:
    """Chi-squared statistic of ``symbols`` against ``k`` equally common ones."""
    counts = np.bincount(symbols, minlength=k).astype(float)
    return float((counts ** 2).sum() * k / len(symbols) - len(symbols))


def runs_off(symbols: np.ndarray, k: int) -> float:
    """Deviations by which the number of runs of high and low symbols differs from that of a random string."""
    high = symbols >= k / 2
    a, n = int(high.sum()), len(symbols)
    both = 2 * a * (n - a)
    if not both:
        return math.inf
    mean, spread = both / n + 1, both * (both - n) / (n * n * (n - 1))
    return abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(spread) if spread > 0 else 0.0


def serial_off(symbols: np.ndarray) -> float:
    """Deviations by which the correlation of neighbours differs from that of a random string."""
    x = symbols - symbols.mean()
    square = float((x * x).sum())
    return abs(float((x[1:] * x[:-1]).sum()) / square + 1 / len(x)) * math.sqrt(len(x)) if square else math.inf


def text_probability(chi: float, n: int, k: int) -> float:
    """Probability that ``n`` symbols of written text are as equally common as ``chi`` says.

    For text the statistic follows a noncentral chi-squared distribution; its cube root is nearly normal.
    """
    shift = n * max(_SAME_LETTER * k - 1, 1.0)
    mean = k - 1 + shift
    spread = 2 * (1 + shift / mean) / (9 * mean)
    return 0.5 * math.erfc(-((max(chi, 0.0) / mean) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))


def evidence(text: str) -> int:
    """How surely ``text`` is random and not written: steps of -log2 of the probability, 0 if it fails a test."""
    alphabet = infer_alphabet(text)
    if alphabet == _DIGITS:  # numbers are no keys, however random
        return 0
    place = np.zeros(128, np.int64)
    place[np.frombuffer(alphabet.encode(), np.uint8)] = np.arange(len(alphabet))
    symbols = place[np.frombuffer(text.encode(), np.uint8)]
    if runs_off(symbols, len(alphabet)) > _MOST_OFF or serial_off(symbols) > _MOST_OFF:
        return 0
    p = text_probability(uniformity(symbols, len(alphabet)), len(symbols), len(alphabet))
    return int(min(-math.log2(p), 1000) * _STEPS) if p > 0 else 1000 * _STEPS


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Spans in well-known forms, as (start, place of the kind in ``KINDS``, end)."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _scan(batches):
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    string = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("length", pa.int32()), ("evidence", pa.int32())])
    for batch in batches:
        known, strings = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans, found, at = known_forms(text), [], 0
            for m in _STRING.finditer(text):
                while at < len(spans) and spans[at][2] <= m.start():
                    at += 1
                if at == len(spans) or spans[at][0] >= m.end():
                    found.append((m.start(), m.end(), len(m[0]).bit_length(), evidence(m[0])))
            known.append([dict(zip(("start", "kind", "end"), s)) for s in spans])
            strings.append([dict(zip(("start", "end", "length", "evidence"), s)) for s in found])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(known, pa.list_(span)),
                                          pa.array(strings, pa.list_(string))], names=["doc_id", "known", "strings"])


def _limits(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """For each length class, the least evidence at which at most ``false_share`` of the finds are expected to be false.

    The step-up rule of Benjamini and Hochberg on counts: few rows, however many strings there are.
    """
    counts = (scanned.select(F.explode("strings").alias("s")).groupBy("s.length", "s.evidence")
              .agg(F.count(F.lit(1)).alias("n")))
    by_length = Window.partitionBy("length")
    better = by_length.orderBy(F.desc("evidence"))
    expected = F.sum("n").over(by_length) * F.pow(F.lit(2.0), -F.col("evidence") / _STEPS)
    fits = counts.select("length", "evidence", (expected <= false_share * F.sum("n").over(better)).alias("fits")).where("fits")
    return {r.length: r.least for r in fits.groupBy("length").agg(F.min("evidence").alias("least")).collect()}


def find_secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Spans of likely secrets in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row for each row, with ``doc_id``
    and ``secrets``: for each span its ``start`` and ``end`` in code points, ``end`` not included, and its ``kind``.
    ``assign`` is a value given to a name such as "password", together with the name; ``access`` and ``hex`` are
    long access key ids and hexadecimal strings; ``random`` is any other string of 20 or more key characters
    that looks drawn at random. Spans are sorted by start, then kind in this order. A random-looking string that
    overlaps a span of another kind is not listed again.

    ``false_share`` is the expected share of written text among the ``random`` spans of each class of lengths
    (each twice as long as the one before), over all texts. Strings count as often as they occur. Null and
    empty texts have no spans, null ids are kept, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    scanned = docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, known array<struct<start:long,kind:int,end:long>>, "
               "strings array<struct<start:long,end:long,length:int,evidence:int>>").checkpoint()
    limits = _limits(scanned, false_share)
    enough = " OR ".join(f"s.length = {length} AND s.evidence >= {least}" for length, least in limits.items()) or "false"
    names = ", ".join(f"'{k}'" for k in KINDS)
    return scanned.selectExpr("doc_id", f"""
        transform(array_sort(concat(known, transform(filter(strings, s -> {enough}),
                                                     s -> struct(s.start, {KINDS.index("random")} AS kind, s.end)))),
                  s -> struct(s.start, s.end, array({names})[s.kind] AS kind)) AS secrets""")
