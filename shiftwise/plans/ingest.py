"""Timesheet ingestion: validate uploaded files, append new shifts,
register unseen workers and plan their wage rates.

Files are batches taken in (received_at, source_file) order. A shift is new
unless its natural key (trimmed worker_id, date, start minute) is already
stored or was accepted from an earlier row; the earliest row wins. That
rule is order-independent once each key's earliest accepted row is known,
so it is a grouped minimum and an anti-join, not a loop over files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from shiftwise.operators.quality import distinct_upload_rows, parsed_fields, upload_order, with_rule
from shiftwise.operators.workers import register_workers
from shiftwise.plans.changes import with_new_ids
from shiftwise.plans.reconcile import plan_rate_upserts
from shiftwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules

KEY = ["worker_id", "date", "in_minute"]
SHIFT_FIELDS = ["worker_id", "date", "in_minute", "out_minute", "lunch_minutes", "agency", "position"]
FATE = ["source_file", "row_no", "status", "rule"]


def typed_uploads(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upload rows with their first broken rule and the typed shift fields."""
    u = with_rule(distinct_upload_rows(uploads), rules)
    return u.select("source_file", "row_no", "received_at", "rule", *[c.alias(n) for n, c in parsed_fields().items()])


def _first_per_key(rows: DataFrame) -> DataFrame:
    """The earliest row of each natural key by (received_at, file, row_no):
    a partial aggregate, so a heavily repeated key is combined map-side."""
    return (rows.groupBy(*KEY)
                .agg(F.min(F.struct(*upload_order(), *[F.col(c) for c in SHIFT_FIELDS if c not in KEY]))
                      .alias("_r"))
                .select(F.col("_r.source_file").alias("source_file"), F.col("_r.row_no").alias("row_no"),
                        F.col("_r.received_at").alias("received_at"), *KEY,
                        *[F.col(f"_r.{c}").alias(c) for c in SHIFT_FIELDS if c not in KEY]))


def accepted_new_shifts(t: DataFrame, shifts: DataFrame):
    """Returns (new_shifts, file_errors) of ``typed_uploads``.

    A file with any invalid row is rejected whole; ``file_errors`` lists
    every failing row of such files. ``new_shifts`` holds one row per shift
    to append from the accepted files."""
    bad_files = t.filter(F.col("rule").isNotNull()).select("source_file").distinct()
    errors = (t.filter(F.col("rule").isNotNull())
               .select("source_file", "row_no", "rule"))
    good = t.join(bad_files, "source_file", "left_anti")
    first = _first_per_key(good)
    new = first.join(shifts.select(*KEY), KEY, "left_anti")
    return new.select("source_file", "row_no", "received_at", *SHIFT_FIELDS), errors


def ingest_timesheet_batch(uploads: DataFrame, shifts: DataFrame, workers: DataFrame, wage_rates: DataFrame,
                           agencies: DataFrame, agency_markups: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                           rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Plans one ingest. Returns the appended shifts (with new entry ids
    above the stored maximum, in upload order), the rejected rows, the new
    workers and the wage-rate plan for workers with inserted shifts (each
    worker's last inserted row sets position and agency).

    Writing order for a safe retry: workers and rates first, shifts last,
    so a rerun after a failure still finds the same shifts new."""
    new, errors = accepted_new_shifts(typed_uploads(uploads, rules), shifts)
    return {"errors": errors, **plan_ingest(new, shifts, workers, wage_rates, agencies, agency_markups, as_of, rules)}


def plan_ingest(new: DataFrame, shifts: DataFrame, workers: DataFrame, wage_rates: DataFrame, agencies: DataFrame,
                agency_markups: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """What the ``new`` shifts of accepted files add to each table."""
    appended = with_new_ids(new, shifts, "entry_id", upload_order())
    new_workers = register_workers(appended, workers)
    last = (appended.groupBy("worker_id")
                    .agg(F.max_by(F.struct("position", "agency"), F.struct(*upload_order())).alias("_l"))
                    .select("worker_id", "_l.position", "_l.agency",
                            F.lit(None).cast("decimal(8,2)").alias("base_rate_override"),
                            F.lit(dt.datetime(1970, 1, 1)).alias("requested_at"), F.lit(0).alias("request_id")))
    all_shifts = shifts.unionByName(appended.select("entry_id", *SHIFT_FIELDS), allowMissingColumns=True)
    rate_plan = plan_rate_upserts(last, all_shifts, wage_rates, agencies, agency_markups, as_of, rules)
    return {"appended": appended, "new_workers": new_workers, "rate_plan": rate_plan}


def upload_results(t: DataFrame, shifts: DataFrame, workers: DataFrame, wage_rates: DataFrame) -> DataFrame:
    """What to tell the sender of each file of ``typed_uploads``: whether it
    was accepted, and how many entries, workers and wage rates it created.

    A worker is created by the first file, in order, that brings a new entry
    for them, unless they are stored; wage rates likewise."""
    files = t.groupBy("source_file").agg((F.count_if(F.col("rule").isNotNull()) == 0).alias("accepted"))
    new, _ = accepted_new_shifts(t, shifts)
    firsts = new.groupBy("worker_id").agg(F.min(F.struct("received_at", "source_file"))["source_file"].alias("source_file"))

    def created(stored: DataFrame, name: str) -> DataFrame:
        return firsts.join(stored, "worker_id", "left_anti").groupBy("source_file").agg(F.count(F.lit(1)).alias(name))

    return (files.join(new.groupBy("source_file").agg(F.count(F.lit(1)).alias("new_entries")), "source_file", "left")
                 .join(created(workers, "workers_created"), "source_file", "left")
                 .join(created(wage_rates, "wage_rates_created"), "source_file", "left").fillna(0))


def with_status(t: DataFrame, shifts: DataFrame) -> DataFrame:
    """Every row of ``typed_uploads`` with its ``status``: 'rejected' if it breaks a
    rule, 'duplicate' when its key is stored or inserted from an earlier row,
    else 'inserted'.

    Stored keys and upload rows are lined up together, stored ones first, so
    each is shuffled once and none is joined. Rejected rows may lack a key and
    are spread by their own place instead."""
    rejected = F.col("rule").isNotNull()
    place = F.pmod(F.xxhash64("source_file", "row_no"), F.lit(2**31)) + 1
    rows = t.withColumns({"_stored": F.lit(False), "_apart": F.when(rejected, place).otherwise(F.lit(0))})
    stored = shifts.select(*KEY, F.lit(True).alias("_stored"), F.lit(0).cast("long").alias("_apart"))
    line = Window.partitionBy(*KEY, "_apart").orderBy(F.desc("_stored"), *upload_order())
    return (rows.unionByName(stored, allowMissingColumns=True).withColumn("_n", F.row_number().over(line))
                .filter(~F.col("_stored"))
                .withColumn("status", F.when(rejected, "rejected").when(F.col("_n") == 1, "inserted").otherwise("duplicate"))
                .drop("_stored", "_apart", "_n"))


def ingest_lenient(t: DataFrame, shifts: DataFrame) -> DataFrame:
    """Fate of every row of ``typed_uploads``: its status and the rule that it breaks, if any."""
    return with_status(t, shifts).select(*FATE)


def quarantined_rows(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The raw upload rows that are rejected, with their rule. Checking them again
    is cheaper than a join, which would shuffle all raw rows."""
    others = [c for c in uploads.columns if c not in FATE]
    return (with_rule(distinct_upload_rows(uploads), rules).filter(F.col("rule").isNotNull())
            .select("source_file", "row_no", *others, F.lit("rejected").alias("status"), "rule"))


def inserted_rows(t: DataFrame, fates: DataFrame, shifts: DataFrame) -> DataFrame:
    """The inserted rows of ``typed_uploads`` with entry ids above the stored
    maximum. Rows that have their ``status`` already are not joined with the fates."""
    if "status" not in t.columns:
        t = t.join(fates.select("source_file", "row_no", "status"), ["source_file", "row_no"])
    return with_new_ids(t.filter(F.col("status") == "inserted"), shifts, "entry_id", upload_order())


__all__ = ["typed_uploads", "accepted_new_shifts", "ingest_timesheet_batch", "plan_ingest", "upload_results", "ingest_lenient",
           "with_status", "quarantined_rows", "inserted_rows"]
