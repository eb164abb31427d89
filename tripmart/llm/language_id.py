"""Language identification by Bayesian fusion of text, declarations and host priors.

For each text a character model gives the log likelihood of every language. Declared languages
(markup or metadata) and the address suffix add log likelihoods of their own, and the prior comes
from the document's host: languages are counted per host, suffix and corpus by grouped aggregation,
and each level is smoothed towards the one above it, so that a host with few documents leans on
its suffix and a host with many speaks for itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dims import bounded_broadcast
from tripmart.session import shared_dir

#: Countries whose addresses lean to one language.
SUFFIX_LANGUAGE = {"at": "de", "ar": "es", "cl": "es", "de": "de", "es": "es", "fr": "fr", "it": "it", "mx": "es",
                   "nl": "nl", "pl": "pl", "pt": "pt", "uk": "en", "us": "en"}
_BINS = 1 << 15


@dataclass(frozen=True)
class CharModel:
    """Log probabilities of hashed character trigrams, one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    """Bins of the trigrams of letters and single spaces in a whole text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 170)), 32, codes)
    codes = codes[(codes != 32) | np.append(True, codes[:-1] != 32)] if len(codes) else codes
    if len(codes) < 3 or not (codes != 32).any():
        return np.zeros(0, np.int64)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
    return ((mixed ^ (mixed >> np.uint32(15))) % np.uint32(_BINS)).astype(np.int64)


def fit_char_model(labelled: DataFrame, language: str = "lang", sample_rows: int = 4000) -> CharModel:
    """Fit the character model on about ``sample_rows`` texts of each language, or all of a rarer one.

    The sample takes the texts with the smallest hashes, so it is the same however the table is
    partitioned, and copies of a text count once. Every language with a text is known.
    """
    shared_dir(labelled.sparkSession)
    texts = (labelled.where(f"`{language}` IS NOT NULL AND text IS NOT NULL")
             .select(F.col(language).alias("language"), "text", F.xxhash64("text").alias("h")))
    sizes = (texts.select("language", "h").distinct().groupBy(F.col("language").alias("of"))
             .agg(F.count(F.lit(1)).alias("size")).checkpoint())
    rows = (texts.join(bounded_broadcast(sizes), F.col("language") == F.col("of"))
            .where(F.shiftrightunsigned("h", 11) / 2.0**53 * F.col("size") < sample_rows)
            .select("language", "text", "h").dropDuplicates(["h", "language"])
            .mapInPandas(_count_trigrams, "language string, bins binary"))
    counts: dict[str, np.ndarray] = {}
    for row in rows.toLocalIterator():
        counts[row.language] = counts.get(row.language, 0) + np.frombuffer(row.bins, np.float64)
    languages = tuple(sorted(counts))
    table = np.zeros((_BINS, len(languages)))
    for k, name in enumerate(languages):
        table[:, k] = np.log((counts[name] + 0.1) / (counts[name].sum() + 0.1 * _BINS))
    return CharModel(languages, table.astype(np.float32))


def _count_trigrams(frames):
    for frame in frames:
        sums: dict[str, np.ndarray] = {}
        for name, text in zip(frame.language, frame.text):
            sums[name] = sums.get(name, 0) + np.bincount(_trigrams(text), minlength=_BINS).astype(np.float64)
        yield pd.DataFrame({"language": list(sums), "bins": [x.tobytes() for x in sums.values()]})


def _evidence(model: CharModel, most_chars: int):
    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            bins = _trigrams(text) if text else ()
            if not len(bins):
                out.append(None)
                continue
            found = np.bincount(bins, minlength=_BINS)
            at = np.flatnonzero(found)
            total = found[at] @ model.weights[at].astype(np.float64)
            # Neighbouring trigrams repeat each other's evidence; a text counts as most_chars at most.
            out.append((total * min(1.0, most_chars / len(bins)) / 3).tolist())
        return pd.Series(out, dtype=object)
    return score


def host_of(url: Column) -> Column:
    """Lower-case host of an address, without user, port and a leading ``www.`` or ``m.``; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.regexp_replace(host, r"^(www|m)\.", ""), F.lit(""))


def markup_language(html: Column) -> Column:
    """Language that the root element of a page declares, without its region; null if none."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", 1)
    return F.nullif(F.lower(found), F.lit(""))


def identify_language(docs: DataFrame, model: CharModel, text: str = "text", declared: str | None = None,
                      host: str | None = None, trust: float = 0.9, strength: float = 20.0,
                      least_confidence: float = 0.5, most_chars: int = 200) -> DataFrame:
    """Add ``language``, ``confidence`` and ``accepted`` to every row of ``docs``.

    ``declared`` names a column with a declared language, right with probability ``trust``;
    ``host`` one with a host name, whose last label is the address suffix. ``strength`` is the weight,
    in documents, that the level above has in a host's or suffix's prior.

    Rows without a letter in their text, nulls and empty texts included, get a null language, confidence
    0 and are not accepted; so are rows whose best language is less likely than ``least_confidence``.
    A null declaration or host adds nothing. Every input row comes back once, repeated rows too, and
    columns named like the three new ones are replaced. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    names, k = model.languages, len(model.languages)
    own = [c for c in docs.columns if c not in ("language", "confidence", "accepted")]
    if not k:
        return docs.select(*own, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(False).alias("accepted"))
    said = F.lower(F.col(declared)) if declared else F.lit(None).cast("string")
    place = F.col(host) if host else F.lit(None).cast("string")
    suffix = F.substring_index(place, ".", -1)
    leaning = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair])

    def hint(claim: Column, weight: float) -> Column:
        """Log likelihood of a claimed language given each true one; flat for unknown claims."""
        return F.array(*[F.when(claim.isin(*names), F.when(claim == x, weight).otherwise((1 - weight) / max(1, k - 1)))
                         .otherwise(1.0) for x in names])

    scored = docs.select(
        *[F.col(c).alias(f"in_{i}") for i, c in enumerate(own)], place.alias("_host"), suffix.alias("_suffix"),
        _evidence(model, most_chars)(F.col(text)).alias("_text"),
        F.zip_with(hint(said, trust), hint(F.try_element_at(leaning, suffix), 0.5 + trust / 4),
                   lambda a, b: F.log(a) + F.log(b)).alias("_hints"))
    likely = _normal(F.zip_with("_text", "_hints", lambda a, b: a + b))
    priors = _host_priors(scored.where("_text IS NOT NULL").select(
        "_host", "_suffix", likely.alias("_p")), k, strength)
    joined = scored.join(bounded_broadcast(priors.withColumnRenamed("_host", "_of")), F.col("_host").eqNullSafe(F.col("_of")), "left")
    posterior = _normal(F.zip_with(F.zip_with("_text", "_hints", lambda a, b: a + b), "_prior",
                                   lambda a, b: a + F.log(b)))
    best = F.array_max(F.transform(F.col("_posterior"), lambda p, i: F.struct(p.alias("p"), (-i).alias("i"))))
    return (joined.withColumn("_posterior", posterior).withColumn("_best", best)
            .select(*[F.col(f"in_{i}").alias(c) for i, c in enumerate(own)],
                    F.get(F.array(*map(F.lit, names)), -F.col("_best.i")).alias("language"),
                    F.coalesce("_best.p", F.lit(0.0)).alias("confidence"),
                    (F.coalesce("_best.p", F.lit(0.0)) >= least_confidence).alias("accepted")))


def _normal(logs: Column) -> Column:
    """Probabilities from log weights."""
    top = F.array_max(logs)
    shares = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(shares, lambda x: x / F.aggregate(shares, F.lit(0.0), lambda a, b: a + b))


def _host_priors(likely: DataFrame, k: int, strength: float) -> DataFrame:
    """Language prior of every host: its expected counts, smoothed by its suffix's and the corpus's.

    Each level aggregates the one below, so all rows are read once and combined before the shuffle.
    """
    sums = [F.sum(F.get("_p", F.lit(i))).alias(f"c{i}") for i in range(k)]
    hosts = likely.groupBy("_suffix", "_host").agg(*sums).checkpoint()
    again = [F.sum(f"c{i}").alias(f"s{i}") for i in range(k)]
    suffixes = hosts.groupBy(F.col("_suffix").alias("_end")).agg(*again)
    total = hosts.agg(*[F.sum(f"c{i}") for i in range(k)]).first()
    corpus = [((x or 0.0) + 1.0) / (sum(y or 0.0 for y in total) + k) for x in total]

    def smoothed(counts: list[Column], above: list[Column]) -> list[Column]:
        size = sum(counts[1:], counts[0])
        return [(c + strength * a) / (size + strength) for c, a in zip(counts, above)]

    level = smoothed([F.col(f"s{i}") for i in range(k)], [F.lit(x) for x in corpus])
    suffixes = suffixes.select("_end", *[x.alias(f"a{i}") for i, x in enumerate(level)])
    own = smoothed([F.col(f"c{i}") for i in range(k)], [F.col(f"a{i}") for i in range(k)])
    return (hosts.join(suffixes, F.col("_suffix").eqNullSafe(F.col("_end")))
            .select("_host", F.array(*own).alias("_prior")))
