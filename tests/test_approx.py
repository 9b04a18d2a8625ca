"""Approximate aggregates against exact answers computed from the same tables."""

import os

from pyspark.sql import functions as F

from shiftwise import jobs
from shiftwise.functions import time as T
from shiftwise.sources.tables import load_table


def test_distinct_workers_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    approx = jobs.approx_distinct_workers(spark, base)
    shifts = load_table(spark, base, "shifts").filter(F.col("agency").isNotNull())
    exact = shifts.groupBy("agency", T.month_label("date").alias("month")).agg(
        F.count_distinct("worker_id").alias("n"), F.count(F.lit(1)).alias("shifts_exact"))
    rows = approx.join(exact, ["agency", "month"]).collect()
    assert len(rows) == approx.count() == exact.count()
    for r in rows:
        assert r["shifts"] == r["shifts_exact"]
        assert abs(r["approx_workers"] - r["n"]) <= 0.05 * r["n"] and r["approx_workers"] >= 1


def test_quantiles_are_shift_values_within_rank_tolerance(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    q = {r["agency"]: r for r in jobs.approx_paid_hours_quantiles(spark, base).collect()}
    shifts = load_table(spark, base, "shifts").filter(F.col("agency").isNotNull())
    hours = (shifts.select("agency", T.hours(T.paid_minutes()).alias("h")).groupBy("agency")
                   .agg(F.array_sort(F.collect_list("h")).alias("hs")).collect())
    for row in hours:
        hs, n = row["hs"], len(row["hs"])
        got = q[row["agency"]]
        assert got["shifts"] == n
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            v = got[name]
            ranks = [i + 1 for i, h in enumerate(hs) if h == v]
            assert ranks, (row["agency"], name)
            target = p * n
            lo, hi = min(ranks), max(ranks)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
