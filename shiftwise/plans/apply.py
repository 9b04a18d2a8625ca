"""Applying plans to stored tables: back up, apply, write to a new folder.

Results are written to a new path, never over an input, and read back from
there, which also cuts the lineage between rounds of an iterative job.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftwise.operators.workers import agency_periods
from shiftwise.plans.changes import apply_corrections
from shiftwise.plans.ingest import SHIFT_FIELDS, inserted_rows, quarantined_rows
from shiftwise.plans.publish import ByMonth, kept_by_month, months_in, save_tables, with_month
from shiftwise.plans.reconcile import (PLAN_COLS, RATE_COLS, apply_rate_plan, changes_in, dedupe_plan, plan_period_sync,
                                       plan_repair, rates_with_periods)
from shiftwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules
from shiftwise.sources.files import snapshot_tables


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder and returns it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_dedupe_with_backup(spark: SparkSession, wage_rates: DataFrame, out_dir: str,
                             as_of: dt.date = DEFAULT_AS_OF, stamp: str = "20251231_000000") -> dict:
    """Snapshot, then keep one rate per worker. Returns the new table, the
    backup manifest and the counts (processed, kept, removed)."""
    manifest = snapshot_tables({"wage_rates": wage_rates}, f"{out_dir}/backup", stamp)
    plan = dedupe_plan(wage_rates, as_of)
    new = write_table(apply_rate_plan(wage_rates, plan).select(*RATE_COLS), f"{out_dir}/wage_rates")
    counts = plan.agg(F.count(F.lit(1)).alias("processed"),
                      F.count_if(F.col("action") == "keep").alias("kept"),
                      F.count_if(F.col("action") == "delete").alias("removed"))
    return {"wage_rates": new, "manifest": manifest, "counts": counts}


def reconcile_until_stable(shifts: DataFrame, wage_rates: DataFrame, agencies: DataFrame,
                           agency_markups: DataFrame, out_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The rate table for which no further change is planned.

    Every worker has one owner: the agency-period sync if the worker has
    agency periods, else the repair, so neither undoes the other. Rounds of
    plan and application go on until a round plans no change; one that
    plans the same changes as an earlier round is an error.

    Each round's plan and table are written under ``out_dir`` and read back.
    ``counts`` there has the planned changes by round, owner and action, and
    ``errors`` the rates left as they are because of an error.
    """
    periods = write_table(agency_periods(shifts), f"{out_dir}/periods")
    current, counts, seen = wage_rates, None, set()
    for turn in count(1):
        sync = plan_period_sync(shifts, current, agencies, agency_markups, rules, periods)
        _, _, others = rates_with_periods(current, periods)
        repair = plan_repair(shifts, others, agencies, agency_markups, as_of, rules)
        plan = write_table(sync.withColumn("owner", F.lit("sync")).unionByName(
            repair.withColumn("owner", F.lit("repair"))), f"{out_dir}/round{turn}/plan")
        changes = changes_in(plan)
        done = changes.groupBy(F.lit(turn).alias("round"), "owner", "action").agg(F.count(F.lit(1)).alias("rates"))
        counts = done if counts is None else counts.unionByName(done)
        mark = changes.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*PLAN_COLS).cast("decimal(38,0)"))).first()
        if mark[0] == 0:
            break
        if mark in seen:
            raise RuntimeError(f"round {turn} plans the changes of an earlier round again")
        seen.add(mark)
        current = write_table(apply_rate_plan(current, plan), f"{out_dir}/round{turn}/wage_rates")
    write_table(counts, f"{out_dir}/counts")
    write_table(plan.filter(F.col("action") == "error"), f"{out_dir}/errors")
    return write_table(current.select(*RATE_COLS), f"{out_dir}/wage_rates")


def write_ingest(result: dict, shifts: DataFrame, workers: DataFrame, wage_rates: DataFrame,
                 out_dir: str) -> dict[str, DataFrame]:
    """Saves the tables after an ingest together under ``out_dir``, with its
    failing rows as ``errors``. ``shifts`` are kept by month, and no stored
    shift is written again. Returns the tables read back."""
    shifts = kept_by_month(shifts, "shifts", out_dir)
    errors = {"errors": result["errors"]} if "errors" in result else {}
    return save_tables({
        "shifts": ByMonth(with_month(result["appended"].select("entry_id", *SHIFT_FIELDS)).select(shifts.columns)),
        "workers": workers.unionByName(result["new_workers"]),
        "wage_rates": apply_rate_plan(wage_rates, result["rate_plan"].filter(F.col("action") != "error")),
        **errors}, out_dir)


def write_lenient_ingest(uploads: DataFrame, typed: DataFrame, shifts: DataFrame, fates: DataFrame,
                         out_dir: str) -> dict[str, DataFrame]:
    """Saves the outcome of a lenient ingest under ``out_dir``: the rejected
    raw rows with their rule as ``quarantine``, and the inserted rows added to
    the ``shifts`` kept by month, with new ids above the stored maximum."""
    shifts = kept_by_month(shifts, "shifts", out_dir)
    appended = inserted_rows(typed, fates, shifts).select("entry_id", *SHIFT_FIELDS)
    return save_tables({"quarantine": quarantined_rows(uploads),
                        "shifts": ByMonth(with_month(appended).select(shifts.columns))}, out_dir)


def write_corrections(shifts: DataFrame, corrected: DataFrame, rejected: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Saves the ``corrected`` shifts under ``out_dir``, with the ``rejected``
    corrections. Of the ``shifts`` kept by month, only the months that a shift
    leaves or enters are read in full and written anew."""
    shifts = kept_by_month(shifts, "shifts", out_dir)
    left = shifts.join(corrected.select("entry_id"), "entry_id", "left_semi").select("month")
    corrected = with_month(corrected)
    touched = months_in(left.union(corrected.select("month")))
    rows = apply_corrections(shifts.filter(F.col("month").isin(touched)), corrected)
    return save_tables({"shifts": ByMonth(rows.select(shifts.columns), touched), "rejected": rejected}, out_dir)
