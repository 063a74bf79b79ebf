"""Mixing documents to target domain weights when each document belongs to several domains in part.

A classifier trained on labelled documents gives every document its posterior
over the domains. Projected-gradient least squares then finds a rate for each
document, never below a floor, such that the domains' expected token totals
meet the targets. A document's rate follows from its posteriors and a few
numbers per step, so each step is one aggregation and the rates are one
expression. All of it runs as DataFrame operations.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.sources.storage import cut_lineage

log = logging.getLogger(__name__)

FEATURES = 1 << 11
MOST_LABELLED = 10_000
STEPS = 200
CLOSE = 1e-3  # shares of a domain's tokens by which its total may miss the target
STILL = 1e-4  # and by which it must still move from step to step
SEED = 31
NEVER = -1e6  # the intercept of a domain that no text belongs to


def _with_words(df: DataFrame, text: str) -> DataFrame:
    plain = F.lower(F.coalesce(F.col(text), F.lit("")))
    for blank in "\t\n\x0b\f\r":  # splitting at one plain character needs no pattern matching
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    return df.withColumn("_words", F.array_remove(F.split(plain, " "), ""))


def _buckets() -> F.Column:
    return F.transform("_words", lambda word: F.pmod(F.hash(word), F.lit(FEATURES)))


def train_domains(labelled: DataFrame, domains: list[str], text: str = "text") -> list[tuple[float, list[float]]]:
    """A linear classifier of word shares: per domain its intercept and the weight of each bucket of words.

    It learns from at most ``MOST_LABELLED`` rows of ``labelled`` (doc_id, text,
    domain). Rows of domains that are not listed are left out; a listed domain
    without rows is never predicted.
    """
    index = F.array_position(F.array(*[F.lit(d) for d in domains]), F.col("domain")) - 1
    known = labelled.filter(F.col("domain").isin(domains)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)
    rows = cut_lineage(_with_words(known, text).select(
        _buckets().cast("array<string>").alias("_buckets"), index.cast("double").alias("_domain")))
    count = CountVectorizerModel.from_vocabulary([str(b) for b in range(FEATURES)], "_buckets", "_counts")
    shares = Normalizer(inputCol="_counts", outputCol="_shares", p=1.0).transform(count.transform(rows))
    model = LogisticRegression(featuresCol="_shares", labelCol="_domain", family="multinomial", maxIter=25,
                               regParam=1e-3).fit(shares)
    learned = list(zip(model.interceptVector.toArray().tolist(), model.coefficientMatrix.toArray().tolist()))
    found = {int(r["_domain"]) for r in rows.select("_domain").distinct().collect()}
    return [learned[k] if k in found else (NEVER, [0.0] * FEATURES) for k in range(len(domains))]


def add_memberships(df: DataFrame, model: list[tuple[float, list[float]]], text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens`` (its words) and ``membership``, the posteriors in the order of the domains."""
    def score(intercept: float, weights: list[float]) -> F.Column:
        table = F.array(*[F.lit(w) for w in weights])
        total = F.aggregate("_buckets", F.lit(0.0), lambda so_far, bucket: so_far + F.get(table, bucket))
        return F.lit(intercept) + total / F.greatest(F.size("_buckets"), F.lit(1))

    words = _with_words(df.drop("n_tokens", "membership"), text)
    scored = (words.withColumn("_buckets", _buckets()).drop("_words")
              .withColumn("_scores", F.array(*[score(*domain) for domain in model]))
              .withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores")))))
    whole = sum((F.col("_odds")[k] for k in range(1, len(model))), F.col("_odds")[0])
    return (scored.withColumns({"n_tokens": F.size("_buckets").cast("long"),
                                "membership": F.transform("_odds", lambda odds: odds / whole)})
            .drop("_buckets", "_scores", "_odds"))


def fit_rates(members: DataFrame, weights: list[float], least: float = 0.0) -> tuple[F.Column, dict[str, list[float]]]:
    """(rate, report): rates of at least ``least`` whose expected domain totals have these relative ``weights``.

    The total is set by the domain that is largest for its weight, which keeps
    a rate of about 1; all others are repeated. ``report`` has the domain
    totals that were aimed at and reached; a total that is missed is also logged
    as a warning. Domains without any token are given up.
    The gradient steps add up and the floor is applied to their sum, so the rate
    stays one short expression. Steps end when the totals are met or, where the
    floor keeps them apart, when they no longer move.
    """
    count = len(weights)
    sums = [F.coalesce(F.sum(F.col("n_tokens") * F.col("membership")[k]), F.lit(0.0)) for k in range(count)]
    held = list(members.agg(*sums).first())
    scale = max((h / w for h, w in zip(held, weights) if w > 0), default=0.0)
    targets = [w * scale if h > 0 else 0.0 for h, w in zip(held, weights)]
    rate, reached, steps, before = F.lit(1.0), held, [0.0] * count, None
    for _ in range(STEPS):
        over = [(r - t) / h if h > 0 else 0.0 for r, t, h in zip(reached, targets, held)]
        if max(map(abs, over), default=0.0) < CLOSE:
            break
        if before and max(abs(now - was) for now, was in zip(over, before)) < STILL:
            break
        steps, before = [s + o for s, o in zip(steps, over)], over
        slope = sum((F.col("membership")[k] * steps[k] for k in range(count)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), F.lit(1.0) - slope)
        reached = list(members.select("n_tokens", "membership", rate.alias("_rate")).agg(
            *[F.coalesce(F.sum(F.col("n_tokens") * F.col("membership")[k] * F.col("_rate")), F.lit(0.0))
              for k in range(count)]).first())
    if any(abs(r - t) > CLOSE * h for r, t, h in zip(reached, targets, held)):
        log.warning("domain totals %s were aimed at, %s are reached", targets, reached)
    return rate, {"targets": targets, "reached": reached}


def mix(df: DataFrame, labelled: DataFrame, weights: dict[str, float], key: str = "doc_id", text: str = "text",
        least: float = 1.0) -> DataFrame:
    """``df`` with ``n_tokens``, ``membership``, ``rate`` and ``copies``, how often to use each document.

    ``copies`` is the rate rounded up or down by a seeded draw, so that its
    expectation is the rate. With the default floor of 1 no document is lost.
    Null and empty texts have no tokens and keep what their posteriors give
    them. An empty table gives an empty result; columns of the added names are
    replaced. Without labelled rows of at least two domains, every rate is 1.
    """
    domains = list(weights)
    if labelled.filter(F.col("domain").isin(domains)).select("domain").distinct().count() < 2:
        even = F.array(*[F.lit(1.0 / len(domains))] * len(domains))
        return (_with_words(df, text).withColumns({"n_tokens": F.size("_words").cast("long"), "membership": even,
                                                   "rate": F.lit(1.0), "copies": F.lit(1)}).drop("_words"))
    model = train_domains(labelled, domains, text)
    members = cut_lineage(add_memberships(df.drop("rate", "copies"), model, text))
    rate, _ = fit_rates(members, list(weights.values()), least)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(key)), 11) + 0.5) / float(1 << 53)
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))


def repeat_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as ``copies`` says, without that column."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(copies)))).drop("_copy", copies)
