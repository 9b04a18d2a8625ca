"""Runnable jobs: each reads the stored tables under ``base`` and returns
the result of one report or plan as a DataFrame (nothing is collected).

``base`` is a folder holding one Parquet table per name (``shifts.parquet``,
``workers.parquet``, ...). Parameters default to the documented values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftwise.operators import approx, costs, hours, listings, presence, quality, rates, weekly, workers
from shiftwise.plans import apply, changes, ingest, reconcile
from shiftwise.plans.apply import (apply_dedupe_with_backup, write_corrections, write_ingest, write_lenient_ingest,
                                   write_table)
from shiftwise.plans.publish import save_tables, saved_tables
from shiftwise.rules import DEFAULT_AS_OF
from shiftwise.session import scratch_dir
from shiftwise.sources import files
from shiftwise.sources.tables import STORED_TABLES, counts_with_total, load_table, table_row_counts
from shiftwise.sources.tables import load_tables as _load_all


def _t(spark: SparkSession, base: str, *names: str):
    out = tuple(load_table(spark, base, n) for n in names)
    return out[0] if len(out) == 1 else out


def _in_force(spark: SparkSession, base: str, folder: str, *names: str) -> list[DataFrame]:
    """Tables as last saved under ``folder``; those not saved there yet are read from ``base``."""
    saved = saved_tables(spark, folder)
    return [saved[n] if n in saved else load_table(spark, base, n) for n in names]


# --- hours and costs ------------------------------------------------------

def shift_hours(spark, base) -> DataFrame:
    return hours.shift_hours(_t(spark, base, "shifts"))


def round_punches(spark, base, n: int = 15) -> DataFrame:
    return hours.round_punches(_t(spark, base, "shifts"), n)


def shift_detail(spark, base, worker=None, week=None) -> DataFrame:
    return hours.shift_detail(_t(spark, base, "shifts"), worker, week)


def _cost_tables(spark, base):
    return _t(spark, base, "shifts", "wage_rates", "agencies", "agency_markups")


def agency_monthly_cost(spark, base) -> DataFrame:
    return costs.agency_monthly_cost(*_cost_tables(spark, base))


def shift_costs(spark, base) -> DataFrame:
    return costs.shift_costs(*_cost_tables(spark, base))


def monthly_totals(spark, base) -> DataFrame:
    return costs.monthly_totals(*_cost_tables(spark, base))


def agency_month_grid(spark, base) -> DataFrame:
    return costs.agency_month_grid(*_cost_tables(spark, base))


def cost_rollup(spark, base) -> DataFrame:
    return costs.cost_rollup(*_cost_tables(spark, base))


def agency_invoice_lines(spark, base) -> DataFrame:
    return costs.agency_invoice_lines(*_cost_tables(spark, base))


def worker_weekly_cost(spark, base) -> DataFrame:
    return costs.worker_weekly_cost(*_cost_tables(spark, base))


def overtime_premium_cost(spark, base, factor: float = 1.5) -> DataFrame:
    return costs.overtime_premium_cost(*_cost_tables(spark, base), factor=factor)


def _edited_markups(spark, base) -> DataFrame:
    """The markup table with the submitted changes."""
    markups, agencies, submitted = _t(spark, base, "agency_markups", "agencies", "markup_changes")
    return changes.apply_row_changes(markups, "markup_id", changes.change_markups(markups, agencies, submitted), submitted)


def markup_edit_cost_impact(spark, base) -> DataFrame:
    """What the submitted markup changes would do to billed cost; nothing is saved."""
    return costs.markup_edit_cost_impact(*_cost_tables(spark, base), _edited_markups(spark, base))


def invoice_adjustments(spark, base) -> DataFrame:
    """Credits and charges that follow from all submitted edits; nothing is saved."""
    s, r, a, m, corrections, rate_edits = _t(spark, base, "shifts", "wage_rates", "agencies", "agency_markups",
                                             "entry_corrections", "rate_changes")
    folder = scratch_dir(spark, "invoice-adjustments")
    corrected, _ = changes.correct_entries(s, corrections)
    edited = (changes.apply_corrections(s, write_table(corrected, f"{folder}/corrected")),
              changes.apply_row_changes(r, "rate_id", changes.change_wage_rates(r, rate_edits), rate_edits),
              _edited_markups(spark, base))
    return costs.invoice_adjustments((s, r, m), edited, a)


def overlapping_shift_time(spark, base) -> DataFrame:
    return presence.overlapping_shift_time(_t(spark, base, "shifts"))


def hourly_headcount(spark, base) -> DataFrame:
    return presence.hourly_headcount(_t(spark, base, "shifts"))


# --- rates ----------------------------------------------------------------

def wage_as_of(spark, base) -> DataFrame:
    s, r = _t(spark, base, "shifts", "wage_rates")
    return rates.wage_as_of(s.select("entry_id", "worker_id", "date"), r).select(
        "entry_id", "base_rate", "rate_source")


def markup_as_of(spark, base) -> DataFrame:
    s, a, m = _t(spark, base, "shifts", "agencies", "agency_markups")
    return rates.markup_as_of(s.select("entry_id", "agency", "date"), a, m).select("entry_id", "markup")


def markup_validity_intervals(spark, base) -> DataFrame:
    return rates.markup_validity_intervals(_t(spark, base, "agency_markups"))


def wage_rate_intervals(spark, base) -> DataFrame:
    return rates.wage_rate_intervals(_t(spark, base, "wage_rates"))


def bill_rates(spark, base) -> DataFrame:
    return rates.bill_rates(*_t(spark, base, "shifts", "agencies", "agency_markups"))


def static_markups(spark, base) -> DataFrame:
    return rates.static_markups(_t(spark, base, "wage_rates"))


def flag_rate_overrides(spark, base) -> DataFrame:
    return rates.flag_rate_overrides(_t(spark, base, "wage_rates"))


def attach_positions(spark, base) -> DataFrame:
    return rates.attach_positions(*_t(spark, base, "shifts", "wage_rates"))


def agency_markup_coverage(spark, base) -> DataFrame:
    return rates.agency_markup_coverage(*_t(spark, base, "shifts", "agencies", "agency_markups"))


def rate_history_gaps(spark, base) -> DataFrame:
    return rates.rate_history_gaps(*_t(spark, base, "shifts", "wage_rates"))


# --- weekly ---------------------------------------------------------------

def weekly_summary(spark, base) -> DataFrame:
    return weekly.weekly_summary(_t(spark, base, "shifts"))


def overtime_split(spark, base) -> DataFrame:
    return weekly.overtime_split(_t(spark, base, "shifts"))


def agency_monthly_hours(spark, base) -> DataFrame:
    return weekly.agency_monthly_hours(_t(spark, base, "shifts"))


def active_worker_shifts(spark, base) -> DataFrame:
    s, w = _t(spark, base, "shifts", "workers")
    return weekly.active_worker_shifts(s, w).select("entry_id", "worker_id")


def latest_week(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return weekly.latest_week(_t(spark, base, "shifts"), as_of)


def weekly_dashboard(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return weekly.weekly_dashboard(*_t(spark, base, "shifts", "workers"), as_of=as_of)


def filter_weekly(spark, base, week=None, agency=None, worker=None) -> DataFrame:
    return weekly.filter_weekly(*_t(spark, base, "shifts", "workers"), week=week, agency=agency, worker=worker)


def week_over_week_chart(spark, base) -> DataFrame:
    return weekly.week_over_week_chart(_t(spark, base, "shifts"))


def weekly_kpis(spark, base) -> DataFrame:
    return weekly.weekly_kpis(*_t(spark, base, "shifts", "workers"))


def ordered_weekly_report(spark, base) -> DataFrame:
    return weekly.ordered_weekly_report(_t(spark, base, "shifts"))


def weekly_hours_report(spark, base, show_all: bool = True, order_by: str = "worker",
                        descending: bool = False) -> DataFrame:
    return weekly.weekly_hours_report(*_t(spark, base, "shifts", "workers"), show_all=show_all, order_by=order_by,
                                      descending=descending)


def agency_weekly_overtime(spark, base) -> DataFrame:
    return weekly.agency_weekly_overtime(_t(spark, base, "shifts"))


def worker_weekly_trend(spark, base) -> DataFrame:
    return weekly.worker_weekly_trend(_t(spark, base, "shifts"))


def overtime_weeks(spark, base) -> DataFrame:
    return weekly.overtime_weeks(_t(spark, base, "shifts"))


# --- workers --------------------------------------------------------------

def worker_month_averages(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return workers.worker_month_averages(_t(spark, base, "shifts"), as_of)


def shift_mix(spark, base) -> DataFrame:
    return workers.shift_mix(_t(spark, base, "shifts"))


def worker_day_stats(spark, base) -> DataFrame:
    return workers.worker_day_stats(_t(spark, base, "shifts"))


def longest_streak(spark, base) -> DataFrame:
    return workers.longest_streak(_t(spark, base, "shifts"))


def worker_profile(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return workers.worker_profile(_t(spark, base, "shifts"), as_of)


def worker_tenure(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return workers.worker_tenure(*_t(spark, base, "shifts", "wage_rates"), as_of=as_of)


def agency_transfers(spark, base) -> DataFrame:
    return workers.agency_transfers(_t(spark, base, "shifts"))


def agency_periods(spark, base) -> DataFrame:
    return workers.agency_periods(_t(spark, base, "shifts"))


def forecast_worker_hours(spark, base, active_only: bool = False) -> DataFrame:
    return workers.forecast_worker_hours(*_t(spark, base, "shifts", "workers"), active_only=active_only)


def forecast_backtest(spark, base) -> DataFrame:
    return workers.forecast_backtest(_t(spark, base, "shifts"))


def register_workers(spark, base, out_dir: str | None = None) -> DataFrame:
    """The new workers; the table with them is written under ``out_dir``."""
    shifts_df, registered = _t(spark, base, "shifts", "workers")
    folder = out_dir or scratch_dir(spark, "register-workers")
    new = write_table(workers.register_workers(shifts_df, registered), f"{folder}/new")
    write_table(registered.unionByName(new), f"{folder}/workers")
    return new


def unregistered_worker_shifts(spark, base) -> DataFrame:
    return workers.unregistered_worker_shifts(*_t(spark, base, "shifts", "workers"))


# --- quality, listings, approximate ----------------------------------------



def load_tables(spark, base) -> DataFrame:
    return table_row_counts(_load_all(spark, base, STORED_TABLES))


def table_counts(spark, base) -> DataFrame:
    s, r, w = _t(spark, base, "shifts", "wage_rates", "workers")
    return counts_with_total({"shifts": s, "wage_rates": r, "workers": w})


def normalize_timesheets(spark, base) -> DataFrame:
    return quality.normalize_timesheets(_t(spark, base, "timesheet_uploads"))


def validate_timesheets(spark, base) -> DataFrame:
    return quality.validate_timesheets(_t(spark, base, "timesheet_uploads"))


def new_entries(spark, base) -> DataFrame:
    return quality.new_entries(*_t(spark, base, "timesheet_uploads", "shifts"))


def upload_batch_summary(spark, base) -> DataFrame:
    return quality.upload_batch_summary(_t(spark, base, "timesheet_uploads"))


def late_upload_report(spark, base, max_days: int = 14) -> DataFrame:
    return quality.late_upload_report(_t(spark, base, "timesheet_uploads"), max_days)


def duplicate_shift_report(spark, base) -> DataFrame:
    return quality.duplicate_shift_report(_t(spark, base, "shifts"))


def unknown_agency_shifts(spark, base) -> DataFrame:
    return quality.unknown_agency_shifts(*_t(spark, base, "shifts", "agencies"))


def wage_table_audit(spark, base) -> DataFrame:
    return quality.wage_table_audit(_t(spark, base, "wage_rates"))


def wage_coverage(spark, base) -> DataFrame:
    return quality.wage_coverage(*_t(spark, base, "workers", "wage_rates", "shifts", "agencies", "agency_markups"))


def report_domains(spark, base) -> DataFrame:
    return quality.report_domains(_t(spark, base, "shifts"))


def worker_roster(spark, base) -> DataFrame:
    return listings.worker_roster(_t(spark, base, "workers"))


def agency_markup_history(spark, base) -> DataFrame:
    return listings.agency_markup_history(*_t(spark, base, "agencies", "agency_markups"))


def wage_rate_listing(spark, base, agency=None, show_all: bool = False) -> DataFrame:
    return listings.wage_rate_listing(*_t(spark, base, "wage_rates", "shifts", "workers"), agency=agency,
                                      show_all=show_all)


def approx_distinct_workers(spark, base) -> DataFrame:
    return approx.approx_distinct_workers(_t(spark, base, "shifts"))


def approx_paid_hours_quantiles(spark, base) -> DataFrame:
    return approx.approx_paid_hours_quantiles(_t(spark, base, "shifts"))


# --- change plans ------------------------------------------------------------
# These jobs return what each change does. The tables after the changes are
# written under ``out_dir`` (by default a new scratch folder), never over the input.

def change_wage_rates(spark, base, out_dir: str | None = None) -> DataFrame:
    rates_df, submitted = _t(spark, base, "wage_rates", "rate_changes")
    folder = out_dir or scratch_dir(spark, "change-wage-rates")
    plan = write_table(changes.change_wage_rates(rates_df, submitted), f"{folder}/plan")
    write_table(changes.apply_row_changes(rates_df, "rate_id", plan, submitted), f"{folder}/wage_rates")
    return plan


def change_markups(spark, base, out_dir: str | None = None) -> DataFrame:
    markups, agencies, submitted = _t(spark, base, "agency_markups", "agencies", "markup_changes")
    folder = out_dir or scratch_dir(spark, "change-markups")
    plan = write_table(changes.change_markups(markups, agencies, submitted), f"{folder}/plan")
    write_table(changes.apply_row_changes(markups, "markup_id", plan, submitted), f"{folder}/agency_markups")
    return plan


def change_workers(spark, base, out_dir: str | None = None) -> DataFrame:
    registered, submitted = _t(spark, base, "workers", "worker_changes")
    folder = out_dir or scratch_dir(spark, "change-workers")
    changed = write_table(changes.change_workers(registered, submitted), f"{folder}/changed")
    write_table(changes.apply_worker_updates(registered, changed), f"{folder}/workers")
    return changed


def save_form_edits(spark, base, out_dir: str | None = None) -> DataFrame:
    """Saves all submitted edits of wage rates, markups and workers together;
    returns what changed in each table. ``plans.publish.saved_tables`` reads
    the new tables from ``out_dir``, and ``rejected`` there lists the rejected
    changes with their reason. If the job stops early, what was saved before
    stays in force."""
    r, rate_edits, m, a, markup_edits, w, worker_edits = _t(
        spark, base, "wage_rates", "rate_changes", "agency_markups", "agencies", "markup_changes", "workers",
        "worker_changes")
    folder, plans = out_dir or scratch_dir(spark, "form-edits"), scratch_dir(spark, "form-edits-plans")
    stored = {"wage_rates": ("rate_id", r), "agency_markups": ("markup_id", m), "workers": ("worker_id", w)}
    judged = {"wage_rates": changes.judge_wage_rate_changes(r, rate_edits),
              "agency_markups": changes.judge_markup_changes(m, a, markup_edits),
              "workers": changes.judge_worker_changes(w, worker_edits)}
    judged = {name: write_table(plan, f"{plans}/{name}") for name, plan in judged.items()}
    rejected = [plan.filter(F.col("outcome") == "error").select(F.lit(name).alias("table_name"), "change_id", "reason")
                for name, plan in judged.items()]
    saved = save_tables({
        "wage_rates": changes.apply_row_changes(r, "rate_id", judged["wage_rates"], rate_edits),
        "agency_markups": changes.apply_row_changes(m, "markup_id", judged["agency_markups"], markup_edits),
        "workers": changes.apply_worker_updates(w, changes.change_workers(w, worker_edits)),
        "rejected": rejected[0].unionByName(rejected[1]).unionByName(rejected[2])}, folder)
    counts = [changes.count_saved_changes(name, key, before, judged[name], saved[name])
              for name, (key, before) in stored.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def correct_entries(spark, base, out_dir: str | None = None) -> DataFrame:
    """The corrected shifts. The shift table is saved by month under ``out_dir``,
    where later corrections go on from it; ``plans.publish.saved_tables`` reads it,
    and the ``rejected`` corrections with their reason."""
    folder, plans = out_dir or scratch_dir(spark, "correct-entries"), scratch_dir(spark, "corrected")
    [shifts_df], submitted = _in_force(spark, base, folder, "shifts"), _t(spark, base, "entry_corrections")
    corrected, rejected = changes.correct_entries(shifts_df, submitted)
    corrected = write_table(corrected, plans)
    write_corrections(shifts_df, corrected, rejected, folder)
    return corrected


def purge_records(spark, base, worker_ids=None, out_dir: str | None = None) -> DataFrame:
    """The rows to delete. Only with ``out_dir`` are the reduced tables written."""
    keys = {"shifts": "entry_id", "workers": "worker_id", "wage_rates": "rate_id"}
    tables = dict(zip(keys, _t(spark, base, *keys)))
    plan = changes.purge_records(*tables.values(), worker_ids)
    if out_dir:
        plan = write_table(plan, f"{out_dir}/plan")
        for name, df in tables.items():
            write_table(changes.apply_purge(df, plan, name, keys[name]), f"{out_dir}/{name}")
    return plan


def activate_agency_workers(spark, base, agency: str = "Northgate", limit: int = 10,
                            out_dir: str | None = None) -> DataFrame:
    """The activated workers; ``active`` has the number of active ones afterwards."""
    registered, rates_df = _t(spark, base, "workers", "wage_rates")
    folder = out_dir or scratch_dir(spark, "activate-workers")
    activated = write_table(changes.activate_agency_workers(registered, rates_df, agency=agency, limit=limit),
                            f"{folder}/activated")
    after = write_table(changes.apply_worker_updates(registered, activated), f"{folder}/workers")
    write_table(after.agg(F.count_if("is_active").alias("active_workers")), f"{folder}/active")
    return activated


def dedupe_wage_rates(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reconcile.dedupe_wage_rates(_t(spark, base, "wage_rates"), as_of)


def rule_impact_report(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reconcile.rule_impact_report(*_t(spark, base, "shifts", "wage_rates"), as_of=as_of)


def rule_impact_counts(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reconcile.rule_impact_counts(*_t(spark, base, "shifts", "wage_rates"), as_of=as_of)


def upsert_wage_rates(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    req, s, r, a, m = _t(spark, base, "wage_requests", "shifts", "wage_rates", "agencies", "agency_markups")
    return reconcile.plan_rate_upserts(req, s, r, a, m, as_of)


def onboard_workers(spark, base, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """One row per requested worker: created or updated, and the billed rate.
    The new workers and rates are saved together under ``out_dir``, where
    ``plans.publish.saved_tables`` reads them with the report."""
    req, w, s, r, a, m = _t(spark, base, "wage_requests", "workers", "shifts", "wage_rates", "agencies",
                            "agency_markups")
    folder, plans = out_dir or scratch_dir(spark, "onboard"), scratch_dir(spark, "onboard-plans")
    report, new_workers, plan = reconcile.plan_onboarding(req, w, s, r, a, m, as_of)
    plan = write_table(plan, f"{plans}/rates")
    return save_tables({"workers": w.unionByName(new_workers), "wage_rates": reconcile.apply_rate_plan(r, plan),
                        "report": report}, folder)["report"]


def wage_rate_backfill(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reconcile.plan_backfill(*_t(spark, base, "shifts", "workers", "wage_rates", "agencies",
                                       "agency_markups"), as_of=as_of)


def wage_rate_repair(spark, base, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return reconcile.plan_repair(*_t(spark, base, "shifts", "wage_rates", "agencies", "agency_markups"),
                                 as_of=as_of)


def agency_period_rate_sync(spark, base) -> DataFrame:
    s, r, a, m = _t(spark, base, "shifts", "wage_rates", "agencies", "agency_markups")
    # the plan reads the periods several times, and they take much more work than their rows do
    periods = write_table(workers.agency_periods(s), f"{scratch_dir(spark, 'period-sync')}/periods")
    return reconcile.plan_period_sync(s, r, a, m, periods=periods)


def apply_change_plan(spark, base, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Backs up wage_rates, applies the deduplication plan and writes the new
    table to a new folder; returns the new table read back from it. The rows
    processed, kept and removed are in ``counts``."""
    folder = out_dir or scratch_dir(spark, "apply-change-plan")
    result = apply_dedupe_with_backup(spark, _t(spark, base, "wage_rates"), folder, as_of)
    write_table(result["counts"], f"{folder}/counts")
    return result["wage_rates"]


def reconcile_until_stable(spark, base, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    s, r, a, m = _t(spark, base, "shifts", "wage_rates", "agencies", "agency_markups")
    return apply.reconcile_until_stable(s, r, a, m, out_dir or scratch_dir(spark, "reconcile"), as_of)


# --- ingestion and files -------------------------------------------------------

def ingest_timesheet_batch(spark, base, as_of: dt.date = DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The appended shifts. The tables after the ingest and every failing row
    of the rejected files (``errors``) are saved together under ``out_dir``,
    where later ingests go on from them, so that a rerun inserts nothing."""
    folder, plans = out_dir or scratch_dir(spark, "ingest"), scratch_dir(spark, "ingest-plans")
    s, w, r = _in_force(spark, base, folder, "shifts", "workers", "wage_rates")
    u, a, m = _t(spark, base, "timesheet_uploads", "agencies", "agency_markups")
    new, errors = ingest.accepted_new_shifts(write_table(ingest.typed_uploads(u), f"{plans}/typed"), s)
    out = ingest.plan_ingest(write_table(new, f"{plans}/new"), s, w, r, a, m, as_of)
    out["appended"] = write_table(out["appended"], f"{plans}/appended")
    write_ingest({**out, "errors": errors}, s, w, r, folder)
    return out["appended"].select("source_file", "row_no", *ingest.SHIFT_FIELDS)


def ingest_timesheet_batch_lenient(spark, base, out_dir: str | None = None) -> DataFrame:
    """Each upload row's fate. Rejected rows (``quarantine``) and the shifts with
    the inserted ones are saved under ``out_dir``, where later ingests go on from them."""
    folder, plans = out_dir or scratch_dir(spark, "ingest-lenient"), scratch_dir(spark, "lenient-plans")
    [s], u = _in_force(spark, base, folder, "shifts"), _t(spark, base, "timesheet_uploads")
    judged = write_table(ingest.with_status(ingest.typed_uploads(u), s), f"{plans}/judged")
    fates = judged.select(*ingest.FATE)
    write_lenient_ingest(u, judged, s, fates, folder)
    return fates


def upload_results(spark, base) -> DataFrame:
    """What each uploaded file would create, without saving anything."""
    u, s, w, r = _t(spark, base, "timesheet_uploads", "shifts", "workers", "wage_rates")
    typed = write_table(ingest.typed_uploads(u), f"{scratch_dir(spark, 'upload-results')}/typed")
    return ingest.upload_results(typed, s, w, r)


def export_timesheets(spark, base, out_dir: str | None = None) -> DataFrame:
    path = f"{out_dir or scratch_dir(spark, 'export')}/timesheets_csv"
    return files.export_timesheets(_t(spark, base, "shifts"), path)


def backup_snapshot(spark, base, stamp: str = "20251231_000000", out_dir: str | None = None) -> DataFrame:
    s, w, r = _t(spark, base, "shifts", "workers", "wage_rates")
    return files.snapshot_tables({"shifts": s, "workers": w, "wage_rates": r},
                                 out_dir or scratch_dir(spark, "backup"), stamp)
