"""Weekly hours reports: summaries, the 40-hour cap, the dashboard week,
week-over-week comparison and KPIs.

Weeks are keyed by their Monday (``week_start``), so weeks of different
years never merge. All sums are integer minutes, divided by 60 on output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from shiftwise.functions import time as T
from shiftwise.functions.distribute import global_rank
from shiftwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules


def _worker_weeks(shifts: DataFrame, rules: Rules, week_key: str = "start") -> DataFrame:
    """(worker_id, week_start, week, minutes, agencies array) per worker-week.

    ``week_key="number"`` groups by the bare ISO week number instead, so the
    same week number of different years merges (``week_start`` is then the
    earliest Monday of the group)."""
    df = shifts.select("worker_id", "agency", T.week_start("date").alias("week_start"),
                       T.iso_week("date").alias("_wk"), T.paid_minutes(rules=rules).alias("m"))
    aggs = [F.sum("m").alias("minutes"), F.array_sort(F.collect_set("agency")).alias("agency_set")]
    if week_key == "number":
        return (df.groupBy("worker_id", F.col("_wk").alias("week"))
                  .agg(F.min("week_start").alias("week_start"), *aggs))
    return df.groupBy("worker_id", "week_start").agg(*aggs).withColumn("week", T.iso_week("week_start"))


def _summary_columns(rules: Rules):
    return dict(
        total_hours=T.hours(F.col("minutes")),
        agencies=F.array_join(F.col("agency_set"), ", "),
        agencies_worked=F.size(F.col("agency_set")).cast("int"),
        remaining_hours=T.hours(F.lit(rules.weekly_cap_minutes) - F.col("minutes")),
        alert=T.weekly_alert(F.col("minutes"), rules),
    )


def weekly_summary(shifts: DataFrame, rules: Rules = DEFAULT_RULES, week_key: str = "start") -> DataFrame:
    """Hours per worker-week with the agencies worked (sorted, joined by
    ', '), remaining hours to the cap and the overtime alert. Weeks are keyed
    by their Monday; ``week_key="number"`` keys them by ISO week number."""
    c = _summary_columns(rules)
    return _worker_weeks(shifts, rules, week_key).select(
        "worker_id", "week_start", "week", c["total_hours"].alias("total_hours"),
        c["agencies"].alias("agencies"), c["agencies_worked"].alias("agencies_worked"),
        c["remaining_hours"].alias("remaining_hours"), c["alert"].alias("alert"))


def overtime_split(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Regular and overtime hours per (worker, week, agency, month); the cap
    restarts at agency and month changes inside a week."""
    df = (shifts.filter(F.col("agency").isNotNull())
                .select("worker_id", "agency", T.week_start("date").alias("week_start"),
                        T.month_label("date").alias("month"), T.paid_minutes(rules=rules).alias("m")))
    g = df.groupBy("worker_id", "week_start", "agency", "month").agg(F.sum("m").alias("_m"))
    return g.select("worker_id", "week_start", "agency", "month",
                    T.hours(T.regular_minutes(F.col("_m"), rules)).alias("regular_hours"),
                    T.hours(T.overtime_minutes(F.col("_m"), rules)).alias("overtime_hours"))


def agency_monthly_hours(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Regular, overtime and total hours per (agency, month)."""
    df = (shifts.filter(F.col("agency").isNotNull())
                .select("worker_id", "agency", T.week_start("date").alias("week_start"),
                        T.month_label("date").alias("month"), T.paid_minutes(rules=rules).alias("m")))
    g = df.groupBy("worker_id", "week_start", "agency", "month").agg(F.sum("m").alias("_m"))
    a = g.groupBy("agency", "month").agg(
        F.sum(T.regular_minutes(F.col("_m"), rules)).alias("r"),
        F.sum(T.overtime_minutes(F.col("_m"), rules)).alias("o"))
    return a.select("agency", "month", T.hours(F.col("r")).alias("total_regular_hours"),
                    T.hours(F.col("o")).alias("total_overtime_hours"),
                    T.hours(F.col("r") + F.col("o")).alias("total_hours"))


def active_worker_shifts(shifts: DataFrame, workers: DataFrame) -> DataFrame:
    """Shifts of workers registered as active (a semi-join: never adds rows)."""
    active = workers.filter(F.col("is_active")).select("worker_id")
    return shifts.join(active, "worker_id", "left_semi")


def _latest_week_of(shifts: DataFrame) -> DataFrame:
    """Shifts of the latest week with any. Its Monday is a scalar subquery,
    so the scan can skip files and row groups of earlier dates."""
    return shifts.filter(F.col("date") >= shifts.agg(T.week_start(F.max("date"))).scalar())


def _with_week_before(weeks: DataFrame, **columns: str) -> DataFrame:
    """Adds the given columns of the week before, null if it has no data
    (``weeks`` has one row a week)."""
    before = Window.orderBy("week_start")
    follows = F.lag("week_start").over(before) == F.date_sub("week_start", 7)
    return weeks.withColumns({new: F.when(follows, F.lag(old).over(before)) for new, old in columns.items()})


def latest_week(shifts: DataFrame, as_of: dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hours of each worker in the latest week with data, flagged when that
    week is not the week containing ``as_of``."""
    weeks = _worker_weeks(_latest_week_of(shifts), rules)
    return weeks.select("worker_id", "week_start", T.hours(F.col("minutes")).alias("total_hours"),
                        (F.col("week_start") != T.week_start(F.lit(as_of))).alias("week_auto_selected"))


def weekly_dashboard(shifts: DataFrame, workers: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Active workers' summary rows for the latest week among their shifts."""
    active = active_worker_shifts(shifts, workers)
    weeks = _worker_weeks(_latest_week_of(active), rules)
    c = _summary_columns(rules)
    return weeks.select("worker_id", "week_start", "week", c["total_hours"].alias("total_hours"),
                        c["agencies"].alias("agencies"), c["agencies_worked"].alias("agencies_worked"),
                        c["remaining_hours"].alias("remaining_hours"), c["alert"].alias("alert"),
                        (F.col("week_start") != T.week_start(F.lit(as_of))).alias("week_auto_selected"))


def filter_weekly(shifts: DataFrame, workers: DataFrame, week: dt.date | None = None,
                  agency: str | None = None, worker: str | None = None,
                  rules: Rules = DEFAULT_RULES, match: str = "exact") -> DataFrame:
    """The active workers' summary for one week (default: the latest),
    optionally only rows whose agency set holds ``agency`` exactly and only
    ``worker``. A kept row keeps its hours from all agencies.
    ``match="regex"`` instead searches the joined agency names with
    ``agency`` as a regular expression, so 'Acme' also keeps 'Acme West'."""
    active = active_worker_shifts(shifts, workers)
    if week is not None:
        monday = F.lit(week).cast("date")
        chosen = active.filter((F.col("date") >= monday) & (F.col("date") < F.date_add(monday, 7)))
    else:
        chosen = _latest_week_of(active)
    if worker is not None:
        chosen = chosen.filter(F.col("worker_id") == F.lit(worker))
    weeks = _worker_weeks(chosen, rules)
    if agency is not None and match == "regex":
        weeks = weeks.filter(F.array_join(F.col("agency_set"), ", ").rlike(agency))
    elif agency is not None:
        weeks = weeks.filter(F.array_contains(F.col("agency_set"), F.lit(agency)))
    c = _summary_columns(rules)
    return weeks.select("worker_id", "week_start", c["total_hours"].alias("total_hours"),
                        c["agencies"].alias("agencies"), c["remaining_hours"].alias("remaining_hours"),
                        c["alert"].alias("alert"))


def _weekly_regular_overtime(shifts: DataFrame, rules: Rules) -> DataFrame:
    ww = _worker_weeks(shifts, rules)
    return ww.groupBy("week_start").agg(
        F.sum(T.regular_minutes(F.col("minutes"), rules)).alias("r"),
        F.sum(T.overtime_minutes(F.col("minutes"), rules)).alias("o"))


def week_over_week_chart(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every week with data against the week before (0 when it has none):
    regular and overtime hours, change and overtime percentages, bands and
    trend labels. The previous week is found by date, not by position, so a
    gap week compares with zero."""
    j = _with_week_before(_weekly_regular_overtime(shifts, rules), pr="r", po="o").fillna(0, ["pr", "po"])
    total = F.col("r") + F.col("o")
    ptotal = F.col("pr") + F.col("po")
    change = F.when(ptotal == 0, F.lit(0.0)).otherwise(100.0 * (total - ptotal).cast("double") / ptotal)
    ot_pct = F.when(total == 0, F.lit(0.0)).otherwise(100.0 * F.col("o").cast("double") / total)
    out = j.select(
        "week_start", T.hours(F.col("r")).alias("regular_hours"), T.hours(F.col("o")).alias("overtime_hours"),
        T.hours(total).alias("total_hours"), T.hours(F.col("pr")).alias("prev_regular_hours"),
        T.hours(F.col("po")).alias("prev_overtime_hours"), T.hours(ptotal).alias("prev_total_hours"),
        change.alias("change_pct"), ot_pct.alias("overtime_pct"))
    return (out.withColumn("overtime_band", F.when(F.col("overtime_pct") < 10, "low")
                           .when(F.col("overtime_pct") < 25, "medium").otherwise("high"))
               .withColumn("trend", F.when(F.abs(F.col("change_pct")) < 5, "flat")
                           .when(F.col("change_pct") > 0, "up").otherwise("down")))


def weekly_kpis(shifts: DataFrame, workers: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per week with shifts: total hours over everyone against the week
    before (change null on a zero base), and staffing figures over active
    workers (all 0 when none worked)."""
    active = workers.filter(F.col("is_active")).select("worker_id", F.lit(True).alias("_active")).distinct()
    own = F.when(F.col("_active"), F.col("minutes"))
    weeks = (_worker_weeks(shifts, rules).join(active, "worker_id", "left").groupBy("week_start")
             .agg(F.sum("minutes").alias("t"), F.count(own).alias("n"), F.sum(own).alias("s"),
                  F.max(own).alias("mx"), F.min(own).alias("mn"), F.sum(T.overtime_minutes(own, rules)).alias("ot")))
    j = _with_week_before(weeks, p="t")
    p = F.coalesce(F.col("p"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    return j.select(
        "week_start", T.hours(F.col("t")).alias("total_hours"), T.hours(p).alias("prev_total_hours"),
        F.when(p == 0, F.lit(None).cast("double"))
         .otherwise(100.0 * (F.col("t") - p).cast("double") / p).alias("change_pct"),
        n.cast("bigint").alias("active_workers"),
        F.when(n == 0, F.lit(0.0)).otherwise(T.hours(F.col("s")) / n).alias("avg_hours_per_worker"),
        T.hours(F.coalesce(F.col("mx"), F.lit(0))).alias("max_worker_hours"),
        T.hours(F.coalesce(F.col("mn"), F.lit(0))).alias("min_worker_hours"),
        T.hours(F.coalesce(F.col("ot"), F.lit(0))).alias("overtime_hours"))


def ordered_weekly_report(shifts: DataFrame, rules: Rules = DEFAULT_RULES, limit: int | None = None) -> DataFrame:
    """Worker-week rows ranked by remaining hours ascending, then worker id
    ignoring case, then worker id, then week: the report's default order.
    With ``limit``, only the first ``limit`` ranks (a top-N sample)."""
    ww = _worker_weeks(shifts, rules).select(
        "worker_id", "week_start", T.hours(F.col("minutes")).alias("total_hours"),
        T.hours(F.lit(rules.weekly_cap_minutes) - F.col("minutes")).alias("remaining_hours"),
        F.col("minutes"))
    ranked = global_rank(ww, [F.col("minutes").desc(), F.lower(F.col("worker_id")), F.col("worker_id"),
                              F.col("week_start")])
    if limit is not None:
        ranked = ranked.filter(F.col("rank") <= limit)
    return ranked.select("rank", "worker_id", "week_start", "total_hours", "remaining_hours")


#: What the weekly hours can be ordered by; ids are compared ignoring case.
REPORT_ORDERS = {"worker": "lower(worker_id)", "week": "week_start", "total": "minutes", "remaining": "-minutes"}


def weekly_hours_report(shifts: DataFrame, workers: DataFrame, show_all: bool = True, order_by: str = "worker",
                        descending: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hours per worker and week, ranked by the chosen column: 'worker',
    'week', 'total' or 'remaining'. Ties go by worker id ignoring case, worker
    id and week, always ascending.

    ``show_all`` includes inactive workers and those not registered, whose
    ``is_active`` is null; without it only active ones are listed."""
    if order_by not in REPORT_ORDERS:
        raise ValueError(f"order_by must be one of {', '.join(REPORT_ORDERS)}, not {order_by}")
    weeks = (shifts.select("worker_id", T.week_start("date").alias("week_start"), T.paid_minutes(rules=rules).alias("m"))
                   .groupBy("worker_id", "week_start").agg(F.sum("m").alias("minutes")))
    weeks = weeks.join(workers.select("worker_id", "is_active"), "worker_id", "left")
    if not show_all:
        weeks = weeks.filter(F.col("is_active"))
    chosen = F.expr(REPORT_ORDERS[order_by])
    ranked = global_rank(weeks, [chosen.desc() if descending else chosen.asc(), F.lower("worker_id"),
                                 F.col("worker_id"), F.col("week_start")])
    return ranked.select("rank", "worker_id", "is_active", "week_start", T.hours("minutes").alias("total_hours"),
                         T.hours(F.lit(rules.weekly_cap_minutes) - F.col("minutes")).alias("remaining_hours"))


def agency_weekly_overtime(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (agency, week): workers, hours and overtime with each worker's
    hours capped per agency and week (not split at month ends)."""
    df = (shifts.filter(F.col("agency").isNotNull())
                .select("worker_id", "agency", T.week_start("date").alias("week_start"),
                        T.paid_minutes(rules=rules).alias("m")))
    g = df.groupBy("agency", "week_start", "worker_id").agg(F.sum("m").alias("h"))
    a = g.groupBy("agency", "week_start").agg(
        F.count(F.lit(1)).alias("workers"), F.sum("h").alias("h"),
        F.sum(T.overtime_minutes(F.col("h"), rules)).alias("o"),
        F.count_if(F.col("h") > rules.weekly_cap_minutes).alias("workers_over_cap"))
    return a.select("agency", "week_start", F.col("workers").cast("bigint").alias("workers"),
                    T.hours(F.col("h")).alias("hours"), T.hours(F.col("o")).alias("overtime_hours"),
                    F.col("workers_over_cap").cast("bigint").alias("workers_over_cap"))


def worker_weekly_trend(shifts: DataFrame, rules: Rules = DEFAULT_RULES, week_key: str = "start") -> DataFrame:
    """Each worker's hours per week worked, numbered in time order. The
    window runs over the aggregated worker-weeks, at most one row per
    calendar week per worker, so a worker with many shifts stays small."""
    ww = _worker_weeks(shifts, rules, week_key)
    w = Window.partitionBy("worker_id").orderBy("week_start")
    return ww.select("worker_id", "week_start", F.row_number().over(w).cast("int").alias("week_no"),
                     T.hours(F.col("minutes")).alias("hours"))


def overtime_weeks(shifts: DataFrame, rules: Rules = DEFAULT_RULES, week_key: str = "start") -> DataFrame:
    """Number of weeks each worker was paid strictly more than the cap."""
    ww = _worker_weeks(shifts, rules, week_key)
    return ww.groupBy("worker_id").agg(
        F.count_if(F.col("minutes") > rules.weekly_cap_minutes).cast("bigint").alias("overtime_weeks"))
