"""Mixing documents to target weights of domains they belong to in part.

A classifier fitted on a labelled table predicts how likely each document belongs to each domain.
Least squares by projected gradients then finds a nonnegative rate for every document such that the
expected tokens of each domain meet its target. Texts and documents are handled by built-in functions only.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import shared_dir

#: Stands for "many symbols" among the hashes of a text's words.
_SYMBOLS = 0


@dataclass(frozen=True)
class DomainModel:
    """Domain names, their log prior odds, the hashes of telling words and each domain's weights of them."""

    domains: tuple[str, ...]
    priors: tuple[float, ...]
    words: tuple[int, ...]
    weights: tuple[tuple[float, ...], ...]


def _terms(text: Column) -> Column:
    """Lower-case words of a text without punctuation; runs of symbols are words of their own."""
    plain = F.regexp_replace(F.translate(F.lower(F.coalesce(text, F.lit(""))), ".,;:!?", "      "), "[#*$%&|<>]+", " # ")
    return F.split(plain, r"[\x20\x09-\x0D]+")


def _hashes(text: Column) -> Column:
    """Hashes of a text's distinct words, and one more if a twentieth of its characters or more are symbols.

    The full 64 bits are kept: in a small table of bins, the thousands of words of a long text would hit
    the few telling ones by chance.
    """
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    words = F.transform(_terms(text), lambda w: F.xxhash64(w))
    return F.array_distinct(F.when(20 * symbols >= F.length(text), F.array_append(words, F.lit(_SYMBOLS).cast("long"))).otherwise(words))


def fit_domains(docs: DataFrame, labelled: DataFrame, sample_rows: int = 20_000, least_odds: float = 5.0, least_errors: float = 4.0) -> DomainModel:
    """Fit the classifier on at most ``sample_rows`` rows of ``labelled`` (``doc_id``, ``domain``).

    The sample takes the smallest hashes of the ids, so it doesn't depend on partitions. A word
    weighs for a domain only if its log odds exceed those elsewhere by ``least_odds`` and by ``least_errors``
    standard errors; else long texts would add up many faint hints. The sample's bound holds for the model too.
    """
    shared_dir(docs.sparkSession)
    sample = (labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").select("doc_id", "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "domain", _hashes(F.col("text")).alias("words")).checkpoint()
    sizes = {r.domain: r["count"] for r in rows.groupBy("domain").count().collect()}
    domains, total = tuple(sorted(sizes)), sum(sizes.values())
    held = rows.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    weights = []
    for i, d in enumerate(domains):
        own, rest = F.col(f"n{i}") + 0.5, F.col("all") - F.col(f"n{i}") + 0.5
        odds = F.log(own / (sizes[d] + 1)) - F.log(rest / (total - sizes[d] + 1))
        weights.append(F.when(odds >= F.greatest(F.lit(least_odds), least_errors * F.sqrt(1 / own + 1 / rest)), odds).otherwise(0.0))
    telling = [] if not domains else sorted(
        (row.word, row.w) for row in held.select("word", F.array(*weights).alias("w")).where(F.exists("w", lambda x: x != 0)).collect())
    return DomainModel(domains, tuple(float(np.log(sizes[d] / max(1, total - sizes[d]))) for d in domains),
                       tuple(word for word, _ in telling), tuple(tuple(w[i] for _, w in telling) for i in range(len(domains))))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``tokens`` (words) and ``posteriors``, the probability of each of the model's domains."""
    telling = F.lit(list(model.words)).cast("array<bigint>")
    found = docs.select("doc_id", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
                        .cast("long").alias("tokens"), F.array_intersect(_hashes(F.col("text")), telling).alias("words"))

    def score(prior: float, own: tuple[float, ...]) -> Column:
        table = F.lit(list(own)).cast("array<double>")
        return F.aggregate("words", F.lit(prior), lambda a, w: a + F.get(table, (F.array_position(telling, w) - 1).cast("int")))

    scores = found.select("doc_id", "tokens", F.array(*map(score, model.priors, model.weights)).cast("array<double>").alias("s"))
    shares = scores.withColumn("e", F.transform("s", lambda x: F.exp(x - F.array_max("s"))))
    return shares.select("doc_id", "tokens", F.transform("e", lambda x: x / F.aggregate(
        "e", F.lit(0.0), lambda a, b: a + b)).alias("posteriors"))


def mixing_rates(members: DataFrame, shares: list[float], tolerance: float = 1e-5) -> DataFrame:
    """Add ``rate``, how often to use each document so that domains hold the ``shares`` of all tokens.

    ``members`` has ``tokens`` and ``posteriors``. The domain with the largest share keeps its tokens and
    sets the size of the mix; documents of one that has less than its share get rates above 1. Rates start at 1 and
    take projected gradient steps towards the least squared distance of the domains' expected tokens from the wanted
    ones: every document moves by its part in each domain's gap, and a rate below 0 becomes 0. The gap is scaled by
    the domains' overlap among documents that can still move; where that doesn't help, the plain gradient is taken.
    If no rates meet the targets, the result is close to the nearest totals and a warning names the shares.

    A step is one aggregation. Rates are stored after every eighth, so plans stay short.
    """
    k = len(shares)
    parts = [F.coalesce(F.get("posteriors", F.lit(i)), F.lit(0.0)) for i in range(k)]

    def moved(rated: DataFrame, step: np.ndarray) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Documents after a step, each domain's tokens, and the overlap of domains in documents that can still move."""
        move = sum((F.lit(float(x)) * p for x, p in zip(step, parts)), F.lit(0.0))
        after = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") - move))
        free = F.when((F.col("rate") > 0) | (move < 0), F.col("tokens")).otherwise(0)
        sums = after.agg(*[F.sum(F.col("tokens") * F.col("rate") * p) for p in parts],
                         *[F.sum(free * p * q) for p in parts for q in parts]).first()
        sums = np.array([x or 0.0 for x in sums])
        return after, sums[:k], sums[k:].reshape(k, k)

    share = np.array(shares, dtype=float) / sum(shares)
    rated, now, overlap = moved(members.withColumn("rate", F.lit(1.0)), np.zeros(k))
    if not now.sum():
        return rated
    main = int(share.argmax())
    wanted = share * (now[main] / share[main] if now[main] else now.sum())
    taken, better = 0, True
    while better and np.abs(now - wanted).max() > tolerance * wanted.sum():
        gap = now - wanted
        loss, scaled = float(gap @ gap), np.linalg.pinv(overlap, rcond=1e-9, hermitian=True) @ gap
        tried = []
        for step in (scaled, scaled / 8, gap / np.linalg.eigvalsh(overlap)[-1]):
            found = moved(rated, step)
            tried.append((float(((found[1] - wanted) ** 2).sum()), len(tried), found))
            if tried[-1][0] < 0.98 * loss:
                break
        left, _, found = min(tried)
        better = left < (1 - 1e-4) * loss
        if left < loss:
            rated, now, overlap = found
            taken += 1
            rated = rated if taken % 8 else rated.checkpoint()
    if np.abs(now - wanted).max() > 1e-4 * wanted.sum():
        warnings.warn(f"no rates meet the target shares {share.round(4).tolist()}; "
                      f"the mix holds {(now / max(now.sum(), 1e-300)).round(4).tolist()}", stacklevel=2)
    return rated


def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rates that mix ``docs`` (``doc_id``, ``text``) to the ``targets``, the share of tokens of each domain.

    ``labelled`` gives the ``domain`` of some documents by ``doc_id``. Domains that it doesn't hold are not
    mixed, and a warning names their targets; domains without a target get none. Returns ``doc_id``, ``tokens``, ``posteriors``, ``domain`` (the
    likeliest) and ``rate`` for every row of ``docs``, repeated rows and rows without id or text included.
    Without labelled rows every rate is 1.
    """
    model = fit_domains(docs, labelled)
    unknown = sorted(d for d, share in targets.items() if share and d not in model.domains)
    if unknown:
        warnings.warn(f"no labelled documents for the targets of {', '.join(unknown)}", stacklevel=2)
    if not any(targets.get(d) for d in model.domains):
        return domain_posteriors(docs, model).withColumn("domain", F.lit(None).cast("string")).withColumn("rate", F.lit(1.0))
    members = domain_posteriors(docs, model).checkpoint()
    mixed = mixing_rates(members, [targets.get(d, 0.0) for d in model.domains])
    return mixed.select("doc_id", "tokens", "posteriors", F.get(F.array(*map(F.lit, model.domains)), (
        F.array_position("posteriors", F.array_max("posteriors")) - 1).cast("int")).alias("domain"), "rate")
