"""Ordered listings: roster, markup history and the wage-rate listing.

Ranks over a whole table use ``global_rank`` (range partitioning plus
per-partition offsets); ranks within a small group use a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shiftwise.functions.distribute import global_rank


def worker_roster(workers: DataFrame) -> DataFrame:
    """Workers ranked active first, then by worker id."""
    ranked = global_rank(workers, [F.col("is_active").desc(), F.col("worker_id")])
    return ranked.select("rank", "worker_id", "name", "is_active")


def agency_markup_history(agencies: DataFrame, agency_markups: DataFrame) -> DataFrame:
    """Each agency's markups, newest first (date, then id, descending)."""
    w = Window.partitionBy("agency_id").orderBy(F.col("effective_date").desc(), F.col("markup_id").desc())
    return (agency_markups.join(agencies, "agency_id")
                          .select("agency_id", "name", "markup_id", "markup", "effective_date",
                                  F.row_number().over(w).cast("int").alias("rank")))


def wage_rate_listing(wage_rates: DataFrame, shifts: DataFrame, workers: DataFrame,
                      agency: str | None = None, show_all: bool = False) -> DataFrame:
    """Rate rows by worker, newest date first (undated last), then id.

    Without ``show_all`` the worker must be active and have shifts, and with
    ``agency`` the agency of the worker's first stored shift must match too.
    """
    rates = wage_rates
    if agency is not None:
        rates = rates.filter(F.col("agency") == F.lit(agency))
    if not show_all:
        firsts = shifts.groupBy("worker_id").agg(F.min_by("agency", "entry_id").alias("_first_agency"))
        if agency is not None:
            firsts = firsts.filter(F.col("_first_agency") == F.lit(agency))
        active = workers.filter(F.col("is_active")).select("worker_id")
        rates = (rates.join(active, "worker_id", "left_semi")
                      .join(firsts.select("worker_id"), "worker_id", "left_semi"))
    ranked = global_rank(rates, [F.col("worker_id"), F.col("effective_date").desc_nulls_last(),
                                 F.col("rate_id")])
    return ranked.select("rank", "rate_id", "worker_id", "base_rate", "role", "agency", "markup",
                         "effective_date")
