"""Per-worker reports: profile measures, tenure, agency periods and
transfers, the hours forecast, and register checks.

Every per-worker window runs over data already reduced to at most one row
per worker and calendar day or week, so a badge shared by many people (a
very large worker group) never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from shiftwise.functions import time as T
from shiftwise.functions.distribute import number_kept_runs
from shiftwise.functions.parsing import is_blank
from shiftwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules


def worker_days(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (worker_id, date): shift count, paid minutes, longest and
    shortest shift, morning shifts. A partial aggregate, so map-side combine
    shrinks the data before the shuffle."""
    m = T.paid_minutes(rules=rules)
    return (shifts.select("worker_id", "date", "in_minute", m.alias("m"))
                  .groupBy("worker_id", "date")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("m").alias("m"),
                       F.max("m").alias("max_m"), F.min("m").alias("min_m"),
                       F.count_if(F.col("in_minute") < 720).alias("morning")))


def _streaks(days: DataFrame) -> DataFrame:
    # Islands of consecutive dates: date minus its rank is constant in a run.
    w = Window.partitionBy("worker_id").orderBy("date")
    isl = days.select("worker_id", F.date_sub("date", F.row_number().over(w).cast("int")).alias("_island"))
    return (isl.groupBy("worker_id", "_island").agg(F.count(F.lit(1)).alias("_len"))
               .groupBy("worker_id").agg(F.max("_len").cast("bigint").alias("longest_streak")))


def longest_streak(shifts: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar days with a shift per worker."""
    days = shifts.select("worker_id", "date").distinct()
    return _streaks(days)


def _month_avg(days: DataFrame, start: dt.date, rules_hours=True):
    in_month = (F.col("date") >= F.lit(start)) & (F.col("date") < F.add_months(F.lit(start), 1))
    return T.hours(F.sum(F.when(in_month, F.col("m")))) / F.sum(F.when(in_month, F.col("n")))


def _month_bounds(as_of: dt.date):
    this_month = as_of.replace(day=1)
    last_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    return this_month, last_month


def worker_month_averages(shifts: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean hours per shift in the month of ``as_of`` and the month before;
    null when the worker has no shift in that month."""
    this_month, last_month = _month_bounds(as_of)
    days = worker_days(shifts, rules)
    return days.groupBy("worker_id").agg(_month_avg(days, this_month).alias("avg_hours_this_month"),
                                         _month_avg(days, last_month).alias("avg_hours_last_month"))


def shift_mix(shifts: DataFrame) -> DataFrame:
    """Share of each worker's shifts starting before noon, and at or after."""
    g = shifts.groupBy("worker_id").agg(F.count(F.lit(1)).alias("shifts"),
                                        F.count_if(F.col("in_minute") < 720).alias("_am"))
    return g.select("worker_id", F.col("shifts").cast("bigint"),
                    (F.col("_am") / F.col("shifts")).alias("morning_ratio"),
                    ((F.col("shifts") - F.col("_am")) / F.col("shifts")).alias("afternoon_ratio"))


def worker_day_stats(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct days worked, and the longest and shortest single shift."""
    days = worker_days(shifts, rules)
    return days.groupBy("worker_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_days_worked"),
        T.hours(F.max("max_m")).alias("max_hours"), T.hours(F.min("min_m")).alias("min_hours"))


def worker_profile(shifts: DataFrame, as_of: dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All profile measures in one row per worker, from one pass over the
    shifts: they are reduced to worker-days, whose weeks and runs of days are
    marked within each worker before one last aggregate."""
    this_month, last_month = _month_bounds(as_of)
    worker, day = Window.partitionBy("worker_id"), F.col("date")
    week = Window.partitionBy("worker_id", T.week_start("date"))
    days = (worker_days(shifts, rules)
            .withColumn("_run", F.date_sub(day, F.row_number().over(worker.orderBy("date"))))
            .withColumns({"_week_minutes": F.sum("m").over(week), "_week_begins": F.min("date").over(week) == day,
                          "_run_days": F.count(F.lit(1)).over(Window.partitionBy("worker_id", "_run"))}))
    overtime = F.col("_week_begins") & (F.col("_week_minutes") > rules.weekly_cap_minutes)
    return days.groupBy("worker_id").agg(
        _month_avg(days, this_month).alias("avg_hours_this_month"),
        _month_avg(days, last_month).alias("avg_hours_last_month"),
        (F.sum("morning") / F.sum("n")).alias("morning_ratio"),
        (F.lit(1.0) - F.sum("morning") / F.sum("n")).alias("afternoon_ratio"),
        F.count(F.lit(1)).cast("bigint").alias("total_days_worked"),
        T.hours(F.max("max_m")).alias("max_hours"), T.hours(F.min("min_m")).alias("min_hours"),
        F.count_if(overtime).cast("bigint").alias("overtime_weeks"), F.max("_run_days").alias("longest_streak"))


def worker_tenure(shifts: DataFrame, wage_rates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Hire date (first shift, else ``as_of``), last shift date, and current
    agency: that of the latest shift with one by (date, entry_id), else of
    the lowest-id rate row with one."""
    s = shifts.groupBy("worker_id").agg(
        F.min("date").alias("_first"), F.max("date").alias("last_date"),
        F.max_by("agency", F.when(F.col("agency").isNotNull(), F.struct("date", "entry_id"))).alias("_sa"))
    r = (wage_rates.filter(F.col("agency").isNotNull()).groupBy("worker_id")
                   .agg(F.min_by("agency", "rate_id").alias("_ra")))
    rated = wage_rates.select("worker_id").distinct().join(r, "worker_id", "left")
    return (s.join(rated, "worker_id", "full_outer")
               .select("worker_id", F.coalesce(F.col("_first"), F.lit(as_of)).alias("hire_date"),
                       "last_date", F.coalesce(F.col("_sa"), F.col("_ra")).alias("current_agency")))


def agency_transfers(shifts: DataFrame) -> DataFrame:
    """Workers with two or more distinct non-blank agencies, sorted."""
    g = (shifts.filter(~is_blank("agency")).groupBy("worker_id")
               .agg(F.array_sort(F.collect_set("agency")).alias("agencies")))
    return (g.withColumn("n_agencies", F.size("agencies").cast("int"))
             .filter(F.col("n_agencies") >= 2))


def agency_periods(shifts: DataFrame) -> DataFrame:
    """Each worker's agency periods: a new period at every change of agency
    in (date, entry_id) order. Runs of a null or blank agency are dropped but
    still end the period before them, so A, null, A is two periods."""
    runs = number_kept_runs(shifts.select("worker_id", "date", "entry_id", "agency"),
                            "worker_id", "date", "entry_id", "agency",
                            keep=lambda v: ~is_blank(v), out_col="period_no")
    return (runs.filter(F.col("period_no").isNotNull())
                .groupBy("worker_id", "period_no")
                .agg(F.min_by("agency", F.struct("date", "entry_id")).alias("agency"),
                     F.min("date").alias("start_date"), F.max("date").alias("end_date"))
                .select("worker_id", F.col("period_no").cast("int"), "agency", "start_date", "end_date"))


def forecast_worker_hours(shifts: DataFrame, workers: DataFrame | None = None, active_only: bool = False,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Next week's hours per worker from a least-squares line over the
    observed weeks numbered 0..n-1, evaluated at n (one week predicts
    itself). With y in minutes the prediction is exactly
    (6*sum(x*y) - 2*(n-1)*sum(y)) / (n*(n-1)); the risk flag compares that
    numerator with 2400*n*(n-1), so it never flips by float error."""
    if active_only and workers is not None:
        shifts = shifts.join(workers.filter(F.col("is_active")).select("worker_id"), "worker_id", "left_semi")
    wk = (shifts.select("worker_id", T.week_start("date").alias("ws"), T.paid_minutes(rules=rules).alias("m"))
                .groupBy("worker_id", "ws").agg(F.sum("m").alias("y")))
    w = Window.partitionBy("worker_id").orderBy("ws")
    wk = wk.withColumn("x", (F.row_number().over(w) - 1).cast("long"))
    g = wk.groupBy("worker_id").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"),
                                    F.sum(F.col("x") * F.col("y")).alias("sxy"))
    n = F.col("n")
    num = F.when(n == 1, F.col("sy")).otherwise(6 * F.col("sxy") - 2 * (n - 1) * F.col("sy"))
    den = F.when(n == 1, F.lit(1)).otherwise(n * (n - 1))
    pred = F.round(num.cast("decimal(20,0)") / (den * 60).cast("decimal(12,0)"), 2).cast("double")
    return g.select("worker_id", n.cast("bigint").alias("n_weeks"), pred.alias("predicted_hours"),
                    (num >= den * rules.weekly_cap_minutes).alias("overtime_risk"))


def forecast_backtest(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How well the forecast would have met each past week, and how often it
    missed overtime.

    Every week of a worker but the first is predicted from the worker's
    earlier weeks alone. Their sums of y and x*y run along with the weeks, so
    one pass over the worker-weeks fits all lines. A prediction is the fraction
    that ``forecast_worker_hours`` uses, so overtime is decided exactly.
    """
    by_week = Window.partitionBy("worker_id").orderBy("week_start")
    earlier = by_week.rowsBetween(Window.unboundedPreceding, -1)
    n = F.col("n")
    weeks = (shifts.select("worker_id", T.week_start("date").alias("week_start"), T.paid_minutes(rules=rules).alias("m"))
                   .groupBy("worker_id", "week_start").agg(F.sum("m").alias("y"))
                   .withColumn("n", (F.row_number().over(by_week) - 1).cast("long"))
                   .select("week_start", "n", "y", F.sum("y").over(earlier).alias("sy"),
                           F.sum(n * F.col("y")).over(earlier).alias("sxy"))
                   .filter(n > 0))
    top = F.when(n == 1, F.col("sy")).otherwise(6 * F.col("sxy") - 2 * (n - 1) * F.col("sy"))
    bottom = F.when(n == 1, F.lit(1)).otherwise(n * (n - 1))
    cap = rules.weekly_cap_minutes
    weeks = weeks.select("week_start", "y", (F.abs(top - F.col("y") * bottom) / bottom).alias("error"),
                         (top >= bottom * cap).alias("predicted"), (F.col("y") >= cap).alias("actual"))
    return weeks.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("workers"), (F.sum("y") / F.count(F.lit(1)) / 60).alias("mean_actual_hours"),
        (F.avg("error") / 60).alias("mean_abs_error"),
        F.count_if(F.col("predicted") & F.col("actual")).alias("overtime_hit"),
        F.count_if(~F.col("predicted") & F.col("actual")).alias("overtime_missed"),
        F.count_if(F.col("predicted") & ~F.col("actual")).alias("false_alarm"))


def register_workers(shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """New worker rows for ids seen in shifts but not registered: active,
    no name."""
    new = shifts.select("worker_id").distinct().join(workers.select("worker_id"), "worker_id", "left_anti")
    return new.select("worker_id", F.lit(None).cast("string").alias("name"), F.lit(True).alias("is_active"))


def unregistered_worker_shifts(shifts: DataFrame, workers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Workers with shifts but no register row: shifts, dates and hours."""
    per_worker = shifts.groupBy("worker_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("shifts"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), T.hours(F.sum(T.paid_minutes(rules=rules))).alias("hours"))
    return per_worker.join(workers.select("worker_id"), "worker_id", "left_anti")
