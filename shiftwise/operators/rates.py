"""Effective-dated wage rates and agency markups, and as-of lookups.

A rate or markup is in force from its effective date until the next one of
the same key. The as-of lookups join shifts to these validity intervals with
an equi-join on the key and the interval bounds as a residual condition, so
every shift finds at most one row and the shift count never changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shiftwise.functions import time as T
from shiftwise.functions.distribute import BROADCAST_MAX_ROWS, as_of_join, broadcast_if_small, validity_intervals
from shiftwise.functions.parsing import normalize_position
from shiftwise.rules import DEFAULT_RULES, Rules


def _decimal_map(mapping: dict, type_name: str):
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(str(v)).cast(type_name)]
    return F.create_map(*pairs)


def markup_validity_intervals(agency_markups: DataFrame) -> DataFrame:
    """One row per markup row with [valid_from, valid_to) within its agency."""
    return (validity_intervals(agency_markups, ["agency_id"], "effective_date", "markup_id")
            .select("markup_id", "agency_id", "markup", "valid_from", "valid_to"))


def wage_rate_intervals(wage_rates: DataFrame) -> DataFrame:
    """One row per dated rate with [valid_from, valid_to) within its worker.
    Undated rates never apply and get no interval."""
    dated = wage_rates.filter(F.col("effective_date").isNotNull())
    return (validity_intervals(dated, ["worker_id"], "effective_date", "rate_id")
            .select("rate_id", "worker_id", "base_rate", "valid_from", "valid_to"))


def named_markup_intervals(agencies: DataFrame, agency_markups: DataFrame) -> DataFrame:
    """Markup intervals keyed by agency name (names are unique)."""
    return (markup_validity_intervals(agency_markups)
            .join(agencies.select("agency_id", F.col("name").alias("_agency_name")), "agency_id")
            .select("_agency_name", F.col("markup").alias("_markup"),
                    F.col("valid_from").alias("_m_from"), F.col("valid_to").alias("_m_to")))


def markup_as_of(df: DataFrame, agencies: DataFrame, agency_markups: DataFrame,
                 agency_col: str = "agency", date_col: str = "date",
                 max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Adds ``markup``: the markup in force on the date for the agency whose
    name equals the row's agency exactly; 0 when none applies.

    The markup dimension is small and fixed in size, so it is broadcast after
    a row-count check and the shifts are never shuffled for this join.
    """
    intervals = named_markup_intervals(agencies, agency_markups)
    return (as_of_join(df, intervals, agency_col, "_agency_name", date_col, "_m_from", "_m_to",
                       max_broadcast_rows)
              .withColumn("markup", F.coalesce(F.col("_markup"), F.lit("0").cast("decimal(6,4)"))
                          .cast("decimal(6,4)"))
              .drop("_agency_name", "_markup", "_m_from", "_m_to"))


def wage_as_of(df: DataFrame, wage_rates: DataFrame, rules: Rules = DEFAULT_RULES,
               worker_col: str = "worker_id", date_col: str = "date", role_col: str | None = None,
               max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Adds ``base_rate`` and ``rate_source``: the worker's rate in force on
    the date, whatever its agency ('matched'); the fallback rate when that
    rate has no amount ('null_rate') or none is in force ('no_rate').
    With ``role_col`` (for example "position") the fallback is the standard
    rate of that column's role when it has one.

    Broadcast when the interval table is small; otherwise joined on
    (worker, month), which spreads a worker holding many shifts over the
    months of its history.
    """
    intervals = wage_rate_intervals(wage_rates).select(
        F.col("worker_id").alias("_r_worker"), F.col("base_rate").alias("_r_rate"),
        F.col("valid_from").alias("_r_from"), F.col("valid_to").alias("_r_to"),
        F.lit(True).alias("_r_hit"))
    fallback = F.lit(str(rules.fallback_rate)).cast("decimal(8,2)")
    if role_col is not None:
        fallback = F.coalesce(standard_rate(normalize_position(role_col), rules), fallback)
    joined = as_of_join(df, intervals, worker_col, "_r_worker", date_col, "_r_from", "_r_to", max_broadcast_rows)
    return (joined
              .withColumn("base_rate", F.coalesce(F.col("_r_rate"), fallback).cast("decimal(8,2)"))
              .withColumn("rate_source",
                          F.when(F.col("_r_hit").isNull(), F.lit("no_rate"))
                           .when(F.col("_r_rate").isNull(), F.lit("null_rate"))
                           .otherwise(F.lit("matched")))
              .drop("_r_worker", "_r_rate", "_r_from", "_r_to", "_r_hit"))


def standard_rate(position, rules: Rules = DEFAULT_RULES):
    """Standard rate of a normalized position, null for any other."""
    return F.try_element_at(_decimal_map(rules.standard_rates, "decimal(8,2)"), position)


def bill_rates(shifts: DataFrame, agencies: DataFrame, agency_markups: DataFrame,
               rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prices each distinct (position, agency, date) of shifts at the standard
    rate of the position times one plus the agency markup in force."""
    keys = (shifts.filter(F.col("position").isNotNull() & F.col("agency").isNotNull())
                  .select("position", "agency", "date").distinct())
    priced = markup_as_of(keys, agencies, agency_markups)
    base = standard_rate(normalize_position("position"), rules)
    ok = base.isNotNull()
    return priced.select(
        "position", "agency", "date",
        F.when(ok, base).cast("decimal(8,2)").alias("base_rate"),
        F.when(ok, F.col("markup")).cast("decimal(6,4)").alias("markup"),
        F.when(ok, base * (F.lit(1) + F.col("markup"))).cast("decimal(16,6)").alias("total_rate"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.lit("unknown position")).alias("error"),
    )


def static_markup(agency, rules: Rules = DEFAULT_RULES):
    """The fixed alias markup of an agency name (exact match), else 0."""
    return F.coalesce(F.try_element_at(_decimal_map(rules.static_markups, "decimal(6,4)"), agency),
                      F.lit("0").cast("decimal(6,4)")).cast("decimal(6,4)")


def static_markups(wage_rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return wage_rates.select("rate_id", "agency",
                             static_markup(F.col("agency"), rules).alias("static_markup"))


def flag_rate_overrides(wage_rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """standard_rate of the row's role and whether base_rate departs from it
    by more than the tolerance, compared exactly in decimals."""
    std = standard_rate(normalize_position("role"), rules)
    over = (F.col("base_rate").isNotNull() & std.isNotNull()
            & (F.abs(F.col("base_rate") - std) > F.lit(str(rules.rate_tolerance)).cast("decimal(8,2)")))
    return wage_rates.select("rate_id", std.cast("decimal(8,2)").alias("standard_rate"),
                             F.coalesce(over, F.lit(False)).alias("is_override"))


def attach_positions(shifts: DataFrame, wage_rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Gives each shift the role of the worker's lowest-id rate row, or the
    default position. One row per shift: rates are reduced to one row per
    worker before the join."""
    first_role = wage_rates.groupBy("worker_id").agg(F.min_by("role", "rate_id").alias("_role"))
    return (shifts.join(broadcast_if_small(first_role), "worker_id", "left")
                  .select("entry_id", "worker_id", "date", "agency",
                          F.coalesce(F.col("_role"), F.lit(rules.default_position)).alias("position")))


def agency_markup_coverage(shifts: DataFrame, agencies: DataFrame, agency_markups: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Agencies and months with shifts for which no markup was in force, why,
    and from when the agency has one.

    Only an agency's first markup date matters, so the shifts are reduced to
    one row per agency and date before they meet it."""
    firsts = agencies.select("agency_id", F.col("name").alias("agency")).join(
        agency_markups.groupBy("agency_id").agg(F.min("effective_date").alias("first_markup_date")), "agency_id", "left")
    days = (shifts.filter(F.col("agency").isNotNull()).groupBy("agency", "date")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(T.paid_minutes(rules=rules)).alias("m")))
    first = F.col("first_markup_date")
    return (days.join(broadcast_if_small(firsts), "agency", "left").filter(first.isNull() | (F.col("date") < first))
                .groupBy("agency", T.month_label("date").alias("month"),
                         F.when(F.col("agency_id").isNull(), "unknown_agency").when(first.isNull(), "no_markup")
                          .otherwise("starts_later").alias("reason"), "first_markup_date")
                .agg(F.sum("n").alias("shifts"), F.array_sort(F.collect_list("date")).alias("dates"),
                     T.hours(F.sum("m")).alias("hours"))
                .select("agency", "month", "reason", "shifts", "dates", "hours", "first_markup_date"))


def rate_history_gaps(shifts: DataFrame, wage_rates: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Workers and months with shifts before the worker's first dated rate,
    which are priced at the fallback. Workers without dated rates have no gaps.

    The shifts are reduced to one row per worker and date before they meet
    the first rate dates, so a shared badge stays small."""
    firsts = (wage_rates.filter(F.col("effective_date").isNotNull()).groupBy("worker_id")
                        .agg(F.min("effective_date").alias("first_rate_date")))
    days = shifts.groupBy("worker_id", "date").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum(T.paid_minutes(rules=rules)).alias("m"))
    return (days.join(firsts, "worker_id").filter(F.col("date") < F.col("first_rate_date"))
                .groupBy("worker_id", T.month_label("date").alias("month"), "first_rate_date")
                .agg(F.sum("n").alias("shifts"), T.hours(F.sum("m")).alias("hours"), F.min("date").alias("first_date"),
                     F.max("date").alias("last_date"))
                .select("worker_id", "month", "shifts", "hours", "first_date", "last_date", "first_rate_date"))


__all__ = ["markup_validity_intervals", "wage_rate_intervals", "markup_as_of", "wage_as_of",
           "agency_markup_coverage", "rate_history_gaps", "bill_rates", "static_markups", "flag_rate_overrides", "attach_positions",
           "standard_rate", "static_markup"]
