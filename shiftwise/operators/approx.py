"""Approximate aggregates for dashboards over very large shift tables.

Both are mergeable sketches (HyperLogLog++ and quantile summaries), so they
aggregate partially on every partition and merge after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shiftwise.functions import time as T
from shiftwise.rules import DEFAULT_RULES, Rules

# Binary logarithm of the distinct-count sketch's size: its standard error
# is under 1%, and groups of a few hundred workers are counted exactly.
SKETCH_LG_SIZE = 14
# Quantile accuracy: rank error at most shifts / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_workers(shifts: DataFrame, lg_config: int = SKETCH_LG_SIZE) -> DataFrame:
    g = (shifts.filter(F.col("agency").isNotNull())
               .groupBy("agency", T.month_label("date").alias("month"))
               .agg(F.count(F.lit(1)).cast("bigint").alias("shifts"),
                    F.hll_sketch_estimate(F.hll_sketch_agg("worker_id", lg_config)).alias("_n")))
    return g.select("agency", "month", "shifts", F.greatest(F.col("_n"), F.lit(1)).cast("double")
                    .alias("approx_workers"))


def approx_paid_hours_quantiles(shifts: DataFrame, accuracy: int = QUANTILE_ACCURACY,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    h = T.hours(T.paid_minutes(rules=rules))
    g = (shifts.filter(F.col("agency").isNotNull()).select("agency", h.alias("h"))
               .groupBy("agency")
               .agg(F.count(F.lit(1)).cast("bigint").alias("shifts"),
                    F.percentile_approx("h", [0.25, 0.5, 0.75, 0.95], accuracy).alias("_q")))
    return g.select("agency", "shifts", *[F.col("_q")[i].alias(n) for i, n in
                                          enumerate(["p25", "p50", "p75", "p95"])])
