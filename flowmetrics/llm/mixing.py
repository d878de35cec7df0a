"""Document rates that bring a corpus to target weights over domains.

Domains are not read off a column. A naive Bayes classifier, learned from a table of
labelled documents, gives every document a probability per domain, so a document
counts towards several domains at once. Nonnegative rates, how often each document is
to appear, are then fitted by projected-gradient least squares so that the expected
tokens of every domain match their targets. Only sums per domain reach the driver;
a document's rate follows from the list of steps taken so far.

All data work uses Spark's own functions.
"""

from __future__ import annotations

import warnings
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm.store import keep, table

MAX_STEPS, TOLERANCE = 30, 1e-4
_BINS = 12

#: Token shares of documents labelled good and poor in the mixed corpus.
QUALITY_TARGETS = {"good": 0.94, "poor": 0.06}


def _features(docs: DataFrame) -> DataFrame:
    """doc_id, n_tokens and a few coarse measures of each text, as bins from 0 to _BINS - 1."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select(
        "doc_id",
        F.length(text).alias("length"),
        F.regexp_count(text, F.lit("[^ \\t-\\r]+")).cast("long").alias("n_tokens"),
        F.regexp_count(text, F.lit("[!-/:-@\\[-`{-~]")).alias("marks"),
        F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
    )
    words = F.greatest("n_tokens", F.lit(1))

    def binned(value: Column) -> Column:
        return F.least(F.greatest(F.floor(value), F.lit(0)), F.lit(_BINS - 1)).cast("int")

    bins = [
        binned(F.log2(1 + F.col("n_tokens"))),
        binned(F.col("length") / words),
        binned(8 * F.col("marks") / words),
        binned(12 * F.col("capitals") / words),
    ]
    return counted.select("doc_id", "n_tokens", F.array(*bins).alias("bins"))


def _classified(features: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``features`` with p, the naive Bayes probabilities of the domains in their order."""
    known = features.join(labelled.select("doc_id", "domain").filter(F.col("domain").isin(domains)), "doc_id")
    counts = known.select("domain", F.posexplode("bins")).groupBy("domain", "pos", "col").count().collect()
    n_features = 4
    seen = np.ones((len(domains), n_features, _BINS))
    for row in counts:
        seen[domains.index(row.domain), row.pos, row.col] += row["count"]
    prior = seen[:, 0].sum(axis=1)
    logs = np.log(seen / seen.sum(axis=2, keepdims=True))
    scores = [
        reduce(
            lambda total, i: total + F.element_at(F.array(*map(F.lit, logs[d, i].tolist())), F.element_at("bins", i + 1) + 1),
            range(n_features),
            F.lit(float(np.log(prior[d] / prior.sum()))),
        )
        for d in range(len(domains))
    ]
    raw, odds = F.col("raw"), F.col("odds")
    total = reduce(lambda a, b: a + b, (odds[d] for d in range(len(domains))))
    return (
        features.withColumn("raw", F.array(*scores))
        .withColumn("odds", F.array(*(F.exp(raw[d] - F.array_max(raw)) for d in range(len(domains)))))
        .withColumn("p", F.array(*(odds[d] / total for d in range(len(domains)))))
        .select("doc_id", "n_tokens", "p")
    )


def _rate(steps: list[np.ndarray], least: float) -> Column:
    """A document's rate after ``steps``: each moves it along its probabilities, then projects it."""
    rate = F.lit(max(1.0, least))
    if not steps:
        return rate
    return F.aggregate(
        F.array(*(F.array(*map(F.lit, step.tolist())) for step in steps)),
        rate,
        lambda rate, step: F.greatest(
            F.lit(least), rate + reduce(lambda a, b: a + b, (F.element_at("p", d + 1) * F.element_at(step, d + 1) for d in range(len(steps[0]))))
        ),
    )


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, total: float | None = None, least: float = 0.0) -> DataFrame:
    """Rates for ``docs`` (doc_id, text) whose expected tokens per domain match ``targets``.

    ``labelled`` (doc_id, domain) teaches the classifier; ``targets`` gives each domain's
    share. ``total`` is the size of the mix in tokens; by default the smallest one that
    shrinks no domain. No rate goes below ``least``; from 1 on the mix grows until the
    shares fit. Where they cannot, the default size holds. A remaining gap is given in
    a warning. Returns doc_id, n_tokens, domains
    (probability per domain), rate, and copies: the rate as a whole number, rounded up
    or down by a hash of doc_id so that sums stay right.

    Null and empty texts have no tokens and the rate of their class. Null labels and
    domains without a target are ignored; without labels all domains are equally
    likely. Repeated rows are documents of their own.
    """
    domains = sorted(targets)
    weights = np.array([targets[d] for d in domains]) / sum(targets.values())
    features = keep(_features(docs), "mix-features")
    known = keep(_classified(features, labelled, domains), "mix-domains")

    each = range(1, len(domains) + 1)
    tokens = [F.sum(F.col("n_tokens") * F.element_at("p", d)) for d in each]
    overlap = [F.sum(F.col("n_tokens") * F.element_at("p", a) * F.element_at("p", b)) for a in each for b in each]
    sums = np.array([x or 0.0 for x in known.agg(*(c.alias(f"s{i}") for i, c in enumerate([*tokens, *overlap]))).first()])
    now, metric = sums[: len(domains)], sums[len(domains) :].reshape(len(domains), -1)
    fixed = weights * (total if total is not None else max(now / weights, default=0.0))
    # least squares in the metric that makes every direction equally steep
    inverse = np.linalg.pinv(metric, rcond=1e-9, hermitian=True)

    def fit(grows: bool) -> tuple[list[np.ndarray], float]:
        """Steps, and the gap they leave as a share of the mix."""
        steps: list[np.ndarray] = []
        got = now * max(1.0, least)
        while True:
            goal = weights * got.sum() if grows else fixed
            gap = float(np.abs(goal - got).max(initial=0.0) / max(goal.sum(), 1.0))
            if gap <= TOLERANCE or len(steps) == MAX_STEPS:
                return steps, gap
            steps.append(inverse @ (goal - got))
            rated = known.withColumn("rate", _rate(steps, least))
            sums = rated.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.element_at("p", d)).alias(f"s{d}") for d in each)).first()
            got = np.array([x or 0.0 for x in sums])

    steps, gap = fit(grows=total is None and least >= 1)
    if gap > TOLERANCE and total is None and least >= 1:
        steps, gap = fit(grows=False)
    if gap > TOLERANCE:
        warnings.warn(f"the mix misses its targets by up to {gap:.2%} of its tokens", stacklevel=2)
    rate = _rate(steps, least)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("p"))
    rated = known.select("doc_id", "n_tokens", named.alias("domains"), rate.alias("rate"))
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def quality_domains(labels: DataFrame) -> DataFrame:
    """Labelled documents (doc_id, domain) from quality labels of 1, good, and 0, poor."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rates of all documents for QUALITY_TARGETS, by the quality that their text suggests."""
    labelled = quality_domains(table(spark, source_dir, "labels"))
    return mix(table(spark, source_dir, "documents"), labelled, QUALITY_TARGETS)
