"""Mix documents so that domains reach target shares of all tokens.

A document may belong to several domains in part: a word model learned from
labelled texts gives its posteriors. Projected-gradient least squares then
finds how often each document should be used. A document's rate is a function
of its posteriors and of the few corrections that the steps made per domain,
so each step sums over the documents and sends back one number per domain.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.quality_rules import let, words_of
from shiftwise.session import checkpoint_dir

BUCKETS = 4096


def buckets_of(text: Column) -> Column:
    """A number below `BUCKETS` for each word."""
    return F.transform(words_of(F.lower(F.coalesce(text, F.lit("")))),
                       lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))


def learn_words(labelled: DataFrame, domains: list[str]) -> Column:
    """Log probabilities of each word bucket in each domain, from `text` and `domain` of labelled rows."""
    counts = (labelled.where(F.col("domain").isin(domains))
              .select("domain", F.explode(buckets_of(F.col("text"))).alias("bucket"))
              .groupBy("domain", "bucket").count().collect())  # domains x buckets at most
    table = np.ones((len(domains), BUCKETS))
    for row in counts:
        table[domains.index(row["domain"]), row["bucket"]] += row["count"]
    scores = np.log(table / table.sum(1, keepdims=True)).round(4)
    return F.from_json(F.lit(json.dumps(scores.tolist())), "array<array<double>>")


def posteriors(buckets: Column, words: Column, n_domains: int, evidence: float) -> Column:
    """The domains' probabilities, as if the text had `evidence` words of its mean kind."""
    weight = evidence / F.greatest(F.size(buckets), F.lit(1))
    scores = F.transform(words, lambda row: weight * F.aggregate(
        buckets, F.lit(0.0), lambda total, bucket: total + F.get(row, bucket)))
    return let(scores, lambda s: let(F.transform(s, lambda x: F.exp(x - F.array_max(s))), lambda e: F.transform(
        e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda total, y: total + y))))


def rate_after(steps: list[list[float]], least_rate: float) -> Column:
    """A document's rate after the steps' corrections, kept at `least_rate` or more after each."""
    corrections = F.from_json(F.lit(json.dumps(steps)), "array<array<double>>")
    return F.aggregate(corrections, F.lit(1.0), lambda rate, step: F.greatest(F.lit(float(least_rate)), rate + F.aggregate(
        F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda total, x: total + x)))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text: str = "text", least_rate: float = 0.0,
        tokens: float | None = None, evidence: float = 20.0, tolerance: float = 1e-4) -> DataFrame:
    """Fit a rate for each row of `docs` so that domains get their target shares.

    `labelled` holds `text` and `domain`; `targets` gives each domain's share
    of `tokens`, by default as many as there are, or as many more as it takes
    to meet all targets without a rate below `least_rate`. Tokens are words here. Adds
    `n_tokens`, `posteriors` (in the order of `targets`), `rate` (no less than
    `least_rate`) and `copies`, a whole number whose mean is the rate. Steps go
    on until one changes no domain's total by more than `tolerance` of all.

    Null and empty texts have no tokens and even posteriors. Without labelled
    rows of a domain its words are all alike. Repeated rows are treated alike
    but for the rounding of their copies. An empty table stays empty. Columns
    of `docs` with the names of added ones are replaced.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    domains = list(targets)
    words = learn_words(labelled, domains)
    placed = let(buckets_of(F.col(text)), lambda buckets: F.struct(
        F.size(buckets).cast("long").alias("n_tokens"),
        posteriors(buckets, words, len(domains), evidence).alias("posteriors")))
    out = docs.withColumn("__placed", placed)
    out = out.withColumns({name: F.col("__placed")[name] for name in ("n_tokens", "posteriors")}).drop("__placed")
    fitted = out.select("n_tokens", "posteriors").checkpoint()

    share = [F.col("posteriors")[i] for i in range(len(domains))]
    n = F.col("n_tokens")
    sums = fitted.agg(*(F.coalesce(F.sum(n * a * b), F.lit(0.0)) for a in share for b in share), F.sum(n)).first()
    together, total = np.array(sums[:-1]).reshape(len(domains), -1), float(sums[-1] or 0)
    targeted = np.array([targets[d] for d in domains]) / sum(targets.values())
    if tokens is None:
        least = least_rate * together.sum(1)  # a text's posteriors add up to 1
        tokens = max([total, *(least[targeted > 0] / targeted[targeted > 0])])
    goal = targeted * tokens
    scale = np.sqrt(np.maximum(np.diag(together), 1.0))  # errors count in proportion to a domain's size
    size = 1 / max(np.linalg.eigvalsh(together / np.outer(scale, scale)).max(), 1e-9)

    steps: list[list[float]] = []
    before = None
    while total:
        rate = rate_after(steps, least_rate)
        reached = np.array(fitted.withColumn("rate", rate).agg(*(F.sum(F.col("rate") * n * p) for p in share)).first())
        if before is not None and np.abs(reached - before).max() <= tolerance * total:
            break
        before = reached
        steps.append((size * (goal - reached) / scale**2).tolist())
    chance = F.pmod(F.xxhash64(text, F.monotonically_increasing_id()), F.lit(1 << 30)) / (1 << 30)
    return (out.withColumn("rate", rate_after(steps, least_rate))
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")))
