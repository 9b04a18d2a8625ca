"""Reconciliation of the wage-rate table with the shift history.

Every operator returns a change plan with one row per affected rate:
``action`` (insert, update, delete, keep, error), the rate's key, its new
values and ``reasons``. Reading a plan is the dry run; ``apply_rate_plan``
applies it. A worker that cannot be planned becomes an ``error`` row and the
others go on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from shiftwise.functions import parsing as P
from shiftwise.functions.distribute import chunked_row_number
from shiftwise.operators.rates import flag_rate_overrides, markup_as_of, standard_rate
from shiftwise.operators.workers import agency_periods, worker_tenure
from shiftwise.plans.changes import with_new_ids
from shiftwise.rules import DEFAULT_AS_OF, DEFAULT_RULES, Rules

RATE_COLS = ["rate_id", "worker_id", "base_rate", "role", "agency", "markup", "effective_date"]
PLAN_COLS = ["action"] + RATE_COLS + ["reasons"]


def _reasons(*pairs: tuple[Column, str]) -> Column:
    """array of the reason names whose condition holds."""
    return F.filter(F.array(*[F.when(c, F.lit(name)) for c, name in pairs]), lambda x: x.isNotNull())


def _typed_plan(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("action").cast("string"), F.col("rate_id").cast("bigint"), F.col("worker_id").cast("string"),
        F.col("base_rate").cast("decimal(8,2)"), F.col("role").cast("string"), F.col("agency").cast("string"),
        F.col("markup").cast("decimal(6,4)"), F.col("effective_date").cast("date"),
        F.col("reasons").cast("array<string>"))


# --- deduplication ---------------------------------------------------------

def _score_days(as_of: dt.date) -> Column:
    """Score x 365 as an exact integer: 3650 per present field, plus
    5 x max(0, 365 - age in days) when dated."""
    present = sum(F.col(c).isNotNull().cast("int") for c in ["role", "base_rate", "markup", "effective_date"])
    age = F.datediff(F.lit(as_of), F.col("effective_date"))
    recency = F.when(F.col("effective_date").isNotNull(), F.greatest(F.lit(0), F.lit(365) - age)).otherwise(0)
    return present * 3650 + recency * 5


def dedupe_wage_rates(wage_rates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """keep / delete per rate row: each worker keeps its highest score, the
    lowest rate_id on a tie. Score = 10 per present field among role, rate,
    markup and date, plus max(0, 365 - age days) / 365 x 5 when dated."""
    s = wage_rates.withColumn("_s", _score_days(as_of).cast("long"))
    best = s.groupBy("worker_id").agg(F.max(F.struct(F.col("_s").alias("s"), (-F.col("rate_id")).alias("nid"))).alias("_b"))
    j = s.join(best, "worker_id")
    keep = (F.col("_s") == F.col("_b.s")) & (-F.col("rate_id") == F.col("_b.nid"))
    return j.select("rate_id", "worker_id", F.when(keep, "keep").otherwise("delete").alias("action"),
                    (F.col("_s") / F.lit(365.0)).alias("score"))


def dedupe_plan(wage_rates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    d = dedupe_wage_rates(wage_rates, as_of).select("rate_id", "action")
    return _typed_plan(wage_rates.join(d, "rate_id").withColumn(
        "reasons", F.when(F.col("action") == "delete", F.array(F.lit("duplicate"))).otherwise(F.array())))


# --- applying plans ----------------------------------------------------------

def apply_rate_plan(wage_rates: DataFrame, plan: DataFrame) -> DataFrame:
    """The rate table after a plan: deletes removed, updates replace their
    row, inserts get new ids above the stored maximum; other rows unchanged."""
    touched = plan.filter(F.col("action").isin("delete", "update") & F.col("rate_id").isNotNull()) \
                  .select("rate_id").distinct()
    untouched = wage_rates.join(touched, "rate_id", "left_anti").select(*RATE_COLS)
    updates = plan.filter(F.col("action") == "update").select(*RATE_COLS)
    inserts = with_new_ids(plan.filter(F.col("action") == "insert").drop("rate_id"), wage_rates, "rate_id",
                           [F.col("worker_id"), F.col("effective_date"), F.col("agency")]).select(*RATE_COLS)
    return untouched.unionByName(updates).unionByName(inserts)


def plan_summary(plan: DataFrame) -> DataFrame:
    """Counts of a plan: processed rows and rows per action."""
    return plan.groupBy("action").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


# --- upserts from requests ---------------------------------------------------

def _first_rate(wage_rates: DataFrame) -> DataFrame:
    """Each worker's lowest-id rate row with its override flag."""
    flagged = wage_rates.join(flag_rate_overrides(wage_rates), "rate_id")
    return (flagged.groupBy("worker_id")
                   .agg(F.min_by(F.struct(*[F.col(c) for c in RATE_COLS], F.col("is_override")), "rate_id")
                         .alias("_old")))


def plan_rate_upserts(requests: DataFrame, shifts: DataFrame, wage_rates: DataFrame, agencies: DataFrame,
                      agency_markups: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      rules: Rules = DEFAULT_RULES, typed: bool = True) -> DataFrame:
    """One plan row per requested worker (the latest request wins, ids of
    ``typed`` requests without surrounding blanks): update
    the worker's first rate row or insert one. Date = hire date; agency =
    requested, else current, else an error; role = normalized position
    (unknown is an error); markup in force at ``as_of``; rate = explicit
    override, else the row's existing override, else standard."""
    req = (requests.withColumn("worker_id", P.strip("worker_id") if typed else F.col("worker_id"))
                   .groupBy("worker_id")
                   .agg(F.max_by(F.struct("position", "agency", "base_rate_override"),
                                 F.struct("requested_at", "request_id")).alias("_r")))
    req = req.select("worker_id", "_r.*")
    ids = req.select("worker_id")
    tenure = worker_tenure(shifts, wage_rates.join(ids, "worker_id", "left_semi"), as_of)
    j = (req.join(tenure, "worker_id", "left").join(_first_rate(wage_rates.join(ids, "worker_id", "left_semi")),
                                                     "worker_id", "left"))
    agency = F.coalesce(F.when(~P.is_blank("agency"), F.col("agency")), F.col("current_agency"))
    j = (j.withColumn("_agency", agency)
          .withColumn("_role", P.normalize_position("position"))
          .withColumn("_hire", F.coalesce(F.col("hire_date"), F.lit(as_of)))
          .withColumn("_asof", F.lit(as_of)))
    j = markup_as_of(j, agencies, agency_markups, "_agency", "_asof")
    std = standard_rate(F.col("_role"), rules)
    rate = F.coalesce(F.col("base_rate_override"),
                      F.when(F.col("_old.is_override"), F.col("_old.base_rate")), std)
    bad = F.col("_agency").isNull() | std.isNull()
    action = F.when(bad, "error").when(F.col("_old").isNotNull(), "update").otherwise("insert")
    reasons = _reasons((F.col("_agency").isNull(), "no_agency"), (std.isNull(), "unknown_position"),
                       (F.col("base_rate_override").isNotNull(), "override"),
                       (F.col("base_rate_override").isNull() & F.coalesce(F.col("_old.is_override"), F.lit(False)),
                        "kept_override"))
    return _typed_plan(j.select(
        action.alias("action"), F.col("_old.rate_id").alias("rate_id"), "worker_id",
        F.when(~bad, rate).alias("base_rate"), F.when(~bad, F.col("_role")).alias("role"),
        F.col("_agency").alias("agency"), F.when(~bad, F.col("markup")).alias("markup"),
        F.when(~bad, F.col("_hire")).alias("effective_date"), reasons.alias("reasons")))


def plan_onboarding(requests: DataFrame, workers: DataFrame, shifts: DataFrame, wage_rates: DataFrame,
                    agencies: DataFrame, agency_markups: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    rules: Rules = DEFAULT_RULES):
    """Returns (report, new_workers, rate_plan). New workers are active and
    named by the request, else by their id; existing names stay. The report
    has one row per requested worker with the worker and rate outcomes and
    the billed rate base x (1 + markup). A worker whose rate can't be set is
    neither created nor updated: both outcomes are 'error'."""
    req = (requests.withColumn("worker_id", P.strip("worker_id"))
                   .groupBy("worker_id")
                   .agg(F.max_by(F.struct(F.when(~P.is_blank("name"), P.strip("name")).alias("name")),
                                 F.struct("requested_at", "request_id")).alias("_n")))
    known = workers.select("worker_id", F.lit(True).alias("_known"))
    w = req.join(known, "worker_id", "left")
    plan = plan_rate_upserts(requests, shifts, wage_rates, agencies, agency_markups, as_of, rules)
    failed = plan.filter(F.col("action") == "error").select("worker_id")
    new_workers = (w.filter(F.col("_known").isNull()).join(failed, "worker_id", "left_anti")
                    .select("worker_id", F.coalesce(F.col("_n.name"), F.col("worker_id")).alias("name"),
                            F.lit(True).alias("is_active")))
    report = (w.join(plan, "worker_id", "left")
               .select("worker_id",
                       F.when(F.col("action") == "error", "error").when(F.col("_known").isNull(), "created")
                        .otherwise("updated").alias("worker_action"),
                       F.col("action").alias("rate_action"), "base_rate", "markup", "agency", "effective_date",
                       (F.col("base_rate") * (F.lit(1) + F.col("markup"))).cast("decimal(16,6)").alias("total_rate"),
                       "reasons"))
    return report, new_workers, plan


def plan_backfill(shifts: DataFrame, workers: DataFrame, wage_rates: DataFrame, agencies: DataFrame,
                  agency_markups: DataFrame, as_of: dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES):
    """Upserts for every worker seen in shifts whose rate is missing,
    incomplete, at another agency than the latest worked, or dated other
    than the hire date. Position: the first non-null position of the
    worker's shifts, else the role of its first rate, else the default."""
    per = shifts.groupBy("worker_id").agg(
        F.min_by("position", F.when(F.col("position").isNotNull(), F.col("entry_id"))).alias("_pos"),
        F.max_by("agency", F.when(F.col("agency").isNotNull(), F.struct("date", "entry_id"))).alias("agency"))
    first_role = wage_rates.groupBy("worker_id").agg(F.min_by("role", "rate_id").alias("_role"))
    req = (per.join(first_role, "worker_id", "left")
              .select("worker_id", F.coalesce("_pos", "_role", F.lit(rules.default_position)).alias("position"),
                      "agency", F.lit(None).cast("decimal(8,2)").alias("base_rate_override"),
                      F.lit(dt.datetime(1970, 1, 1)).alias("requested_at"), F.lit(0).alias("request_id")))
    plan = plan_rate_upserts(req, shifts, wage_rates, agencies, agency_markups, as_of, rules, typed=False)
    old = _first_rate(wage_rates).select("worker_id", "_old")
    p = plan.join(old, "worker_id", "left")
    needed = (F.col("_old").isNull() | ~F.col("agency").eqNullSafe(F.col("_old.agency"))
              | ~F.col("effective_date").eqNullSafe(F.col("_old.effective_date"))
              | F.col("_old.role").isNull() | F.col("_old.base_rate").isNull() | F.col("_old.markup").isNull())
    return _typed_plan(p.filter(needed | (F.col("action") == "error")).drop("_old"))


# --- repair ------------------------------------------------------------------

def plan_repair(shifts: DataFrame, wage_rates: DataFrame, agencies: DataFrame, agency_markups: DataFrame,
                as_of: dt.date = DEFAULT_AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicates to one rate per worker, then fixes the kept row: current
    agency, hire date, normalized role, markup in force at ``as_of`` and a
    filled rate (overrides kept). Reasons name every fix; a row with no
    agency or an unknown role is an error."""
    dd = dedupe_wage_rates(wage_rates, as_of).select("rate_id", "action")
    rated = wage_rates.join(dd, "rate_id")
    deletes = rated.filter(F.col("action") == "delete").withColumn("reasons", F.array(F.lit("duplicate")))
    kept = rated.filter(F.col("action") == "keep").drop("action")
    kept = kept.join(flag_rate_overrides(wage_rates), "rate_id")
    # shifts are summed up per worker before any join, so a shared badge's never gather
    k = kept.join(worker_tenure(shifts, wage_rates, as_of), "worker_id", "left")
    k = (k.withColumn("_agency", F.coalesce(F.col("current_agency"), F.col("agency")))
          .withColumn("_role", P.normalize_position(F.coalesce(F.col("role"), F.lit(rules.default_position))))
          .withColumn("_asof", F.lit(as_of)))
    k = markup_as_of(k.withColumnRenamed("markup", "_old_markup"), agencies, agency_markups, "_agency", "_asof")
    std = standard_rate(F.col("_role"), rules)
    new_rate = F.when(F.col("is_override"), F.col("base_rate")).otherwise(std)
    tol = F.lit(str(rules.markup_tolerance)).cast("decimal(6,4)")
    reasons = _reasons(
        (F.col("role").isNull(), "missing_role"), (F.col("base_rate").isNull(), "missing_rate"),
        (F.col("_old_markup").isNull(), "missing_markup"), (F.col("effective_date").isNull(), "missing_date"),
        (F.col("current_agency").isNotNull() & ~F.col("current_agency").eqNullSafe(F.col("agency")),
         "agency_transfer"),
        (F.col("effective_date").isNotNull() & (F.col("effective_date") != F.col("hire_date")), "wrong_date"),
        (F.col("role").isNotNull() & (F.col("role") != F.col("_role")), "unnormalized_role"),
        (F.col("_old_markup").isNotNull() & (F.abs(F.col("_old_markup") - F.col("markup")) > tol), "wrong_markup"),
        (F.col("base_rate").isNotNull() & ~F.col("is_override") & std.isNotNull()
         & (F.col("base_rate") != std), "nonstandard_rate"))
    bad = F.col("_agency").isNull() | std.isNull()
    errors = _reasons((F.col("_agency").isNull(), "no_agency"), (std.isNull(), "unknown_role"))
    fixed = k.select(
        F.when(bad, "error").when(F.size(reasons) > 0, "update").otherwise("keep").alias("action"),
        "rate_id", "worker_id",
        F.when(bad, F.col("base_rate")).otherwise(new_rate).alias("base_rate"),
        F.when(bad, F.col("role")).otherwise(F.col("_role")).alias("role"),
        F.when(bad, F.col("agency")).otherwise(F.col("_agency")).alias("agency"),
        F.when(bad, F.col("_old_markup")).otherwise(F.col("markup")).alias("markup"),
        F.when(bad, F.col("effective_date")).otherwise(F.col("hire_date")).alias("effective_date"),
        F.when(bad, F.concat(errors, reasons)).otherwise(reasons).alias("reasons"))
    return _typed_plan(fixed).unionByName(_typed_plan(deletes))


# --- type-2 history per agency period -----------------------------------------

def rates_with_periods(wage_rates: DataFrame, periods: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rates parted in three: those at an agency that their worker has a
    period at, other rates of workers with periods, and rates of other workers.

    A shared badge can have a period, and so a rate, for most of its shifts.
    Rates meet the periods by worker and agency first, so only those at agencies
    never worked are gathered by worker alone."""
    key = ["worker_id", "agency"]
    worked = periods.select(*key).distinct()
    synced = worked.select("worker_id").distinct()
    elsewhere = wage_rates.join(worked, key, "left_anti")
    return (wage_rates.join(worked, key, "left_semi"), elsewhere.join(synced, "worker_id", "left_semi"),
            elsewhere.join(synced, "worker_id", "left_anti"))


def plan_period_sync(shifts: DataFrame, wage_rates: DataFrame, agencies: DataFrame, agency_markups: DataFrame,
                     rules: Rules = DEFAULT_RULES, periods: DataFrame | None = None) -> DataFrame:
    """One rate per agency period, dated at the period start, at the markup
    in force then. A period first takes the highest-id rate already dated at
    its start at that agency; remaining periods and rates of the same
    (worker, agency) pair up in order. Role: that of the worker's first rate
    at the agency, else the default. An amount that departs from the standard
    of that role is an override and stays; a missing one, and a new period's,
    is the first rate's override or else the standard. A role without a
    standard amount is an error and leaves the rate as it is. Extra periods
    insert, extra rates at a worked agency stay, rates at agencies never
    worked are deleted. Workers without periods are left alone."""
    if periods is None:
        periods = agency_periods(shifts)
    periods = periods.select("worker_id", "agency", "start_date", "period_no")
    rates, stray, _ = rates_with_periods(wage_rates, periods)
    key = ["worker_id", "agency"]
    # Exact pairs: the first period starting on a date takes the highest-id
    # rate dated at that start.
    firsts = periods.groupBy(*key, "start_date").agg(F.min("period_no").alias("period_no"))
    exact = (firsts.join(rates.select(*key, F.col("effective_date").alias("start_date"), "rate_id"),
                         key + ["start_date"])
                   .groupBy(*key, "start_date", "period_no").agg(F.max("rate_id").alias("rate_id")))
    rest_p = periods.join(exact.select(*key, "period_no"), key + ["period_no"], "left_anti")
    undated = F.lit(2**31 - 1)  # later than the day number of any date
    rest_r = (rates.select(*key, "rate_id", F.coalesce(F.unix_date("effective_date"), undated).alias("_day"))
                   .join(exact.select("rate_id"), "rate_id", "left_anti"))
    rest_p = chunked_row_number(rest_p, key, "start_date", "period_no", "_n").drop("period_no")
    rest_r = chunked_row_number(rest_r, key, "_day", "rate_id", "_n").drop("_day")
    paired = rest_p.join(rest_r, key + ["_n"], "full_outer")
    pairs = exact.select(*key, "start_date", "rate_id").unionByName(paired.select(*key, "start_date", "rate_id"))
    # Role and override inherited from the worker's first rate at the agency.
    first_at = (rates.groupBy(*key)
                     .agg(F.min_by(F.struct("role", "base_rate"), "rate_id").alias("_first")))
    old = rates.select("rate_id", *[F.col(c).alias(f"_o_{c}") for c in ["base_rate", "role", "markup",
                                                                         "effective_date"]])
    j = (pairs.join(old, "rate_id", "left").join(first_at, key, "left"))
    j = markup_as_of(j, agencies, agency_markups, "agency", "start_date")
    role = F.when(~P.is_blank("_first.role"), F.col("_first.role")).otherwise(F.lit(rules.default_position))
    std = standard_rate(P.normalize_position(role), rules)
    tolerance = F.lit(str(rules.rate_tolerance)).cast("decimal(8,2)")

    def override(amount: Column) -> Column:
        return F.when(F.abs(amount - std) > tolerance, amount)

    missing = F.when(F.col("_o_base_rate").isNull(), override(F.col("_first.base_rate")))
    rate = F.coalesce(override(F.col("_o_base_rate")), missing, std)
    has_p, has_r = F.col("start_date").isNotNull(), F.col("rate_id").isNotNull()
    differs = (~F.col("_o_effective_date").eqNullSafe(F.col("start_date"))
               | ~F.col("_o_markup").eqNullSafe(F.col("markup"))
               | ~F.col("_o_role").eqNullSafe(role) | ~F.col("_o_base_rate").eqNullSafe(rate))
    action = (F.when(has_p & std.isNull(), "error").when(has_p & ~has_r, "insert").when(has_p & differs, "update")
               .otherwise("keep"))
    reasons = _reasons((has_p & std.isNull(), "unknown_role"), (has_p & ~has_r, "new_period"),
                       (has_p & has_r & differs, "period_mismatch"), (~has_p, "extra_rate_at_worked_agency"))
    changed = has_p & std.isNotNull()
    synced = j.select(
        action.alias("action"), "rate_id", "worker_id",
        F.when(changed, rate).otherwise(F.col("_o_base_rate")).alias("base_rate"),
        F.when(changed, role).otherwise(F.col("_o_role")).alias("role"), "agency",
        F.when(changed, F.col("markup")).otherwise(F.col("_o_markup")).alias("markup"),
        F.when(changed, F.col("start_date")).otherwise(F.col("_o_effective_date")).alias("effective_date"),
        reasons.alias("reasons"))
    stray = stray.select(F.lit("delete").alias("action"), *RATE_COLS,
                         F.array(F.lit("agency_not_worked")).alias("reasons"))
    return _typed_plan(synced).unionByName(_typed_plan(stray))


# --- read-only impact ----------------------------------------------------------

def rule_impact_report(shifts: DataFrame, wage_rates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rates dated other than the hire date ('date') or at an agency other
    than the non-null current one ('agency'), with old and new values."""
    t = worker_tenure(shifts, wage_rates, as_of)
    j = wage_rates.join(t, "worker_id", "left")
    d = j.filter(~F.col("effective_date").eqNullSafe(F.col("hire_date"))).select(
        "rate_id", "worker_id", F.lit("date").alias("kind"),
        F.date_format("effective_date", "yyyy-MM-dd").alias("old_value"),
        F.date_format("hire_date", "yyyy-MM-dd").alias("new_value"))
    a = j.filter(F.col("current_agency").isNotNull() & ~F.col("agency").eqNullSafe(F.col("current_agency"))).select(
        "rate_id", "worker_id", F.lit("agency").alias("kind"), F.col("agency").alias("old_value"),
        F.col("current_agency").alias("new_value"))
    return d.unionByName(a)


def rule_impact_counts(shifts: DataFrame, wage_rates: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """How many rates ``rule_impact_report`` would change, in all and by kind:
    one row, with zeros if there are no rates."""
    rates = wage_rates.join(worker_tenure(shifts, wage_rates, as_of), "worker_id", "left").select(
        (~F.col("effective_date").eqNullSafe(F.col("hire_date"))).alias("date"),
        (F.col("current_agency").isNotNull() & ~F.col("agency").eqNullSafe(F.col("current_agency"))).alias("agency"))
    return rates.agg(F.count(F.lit(1)).alias("wage_rates"), F.count_if(F.col("date") | F.col("agency")).alias("to_change"),
                     F.count_if("date").alias("date_changes"), F.count_if("agency").alias("agency_changes"),
                     F.count_if(F.col("date") & F.col("agency")).alias("both_changes"))


def changes_in(plan: DataFrame) -> DataFrame:
    return plan.filter(F.col("action").isin("insert", "update", "delete"))
