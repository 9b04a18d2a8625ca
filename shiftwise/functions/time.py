"""Hours, weeks and months of a shift, as Spark column expressions.

Times of day are integer minutes since midnight. A shift whose end punch is
not after its start punch ends on the next day; the whole shift belongs to
its start date. Sums are kept in integer minutes and divided by 60 once.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from shiftwise.rules import DEFAULT_RULES, Rules

MINUTES_PER_DAY = 1440


def lunch_or_default(lunch: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.coalesce(lunch, F.lit(rules.default_lunch))


def span_minutes(in_minute: Column, out_minute: Column) -> Column:
    """Minutes from start to end; an end at or before the start wraps a day
    (equal punches give 0)."""
    return F.pmod(out_minute - in_minute, F.lit(MINUTES_PER_DAY))


def paid_minutes(in_minute: Column | str = "in_minute", out_minute: Column | str = "out_minute",
                 lunch: Column | str = "lunch_minutes", rules: Rules = DEFAULT_RULES) -> Column:
    """max(0, span - lunch), with a null lunch meaning the default."""
    i, o, lu = (F.col(c) if isinstance(c, str) else c for c in (in_minute, out_minute, lunch))
    return F.greatest(F.lit(0), span_minutes(i, o) - lunch_or_default(lu, rules)).cast("int")


def hours(minutes: Column | str) -> Column:
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return (m.cast("double") / F.lit(60.0))


def week_start(date: Column | str = "date") -> Column:
    """Monday on or before the date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "week")


def iso_week(date: Column | str = "date") -> Column:
    d = F.col(date) if isinstance(date, str) else date
    return F.weekofyear(d)


def month_label(date: Column | str = "date") -> Column:
    """'YYYY-MM' of the date."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, "yyyy-MM")


def at_minute(date: Column | str, minute: Column | str) -> Column:
    """Naive timestamp of a date at a minute of the day (may pass midnight)."""
    d = F.col(date) if isinstance(date, str) else date
    m = F.col(minute) if isinstance(minute, str) else minute
    base = F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))
    return F.timestamp_add("MINUTE", m, base)


def regular_minutes(minutes: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.least(minutes, F.lit(rules.weekly_cap_minutes))


def overtime_minutes(minutes: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return F.greatest(minutes - F.lit(rules.weekly_cap_minutes), F.lit(0))


def weekly_alert(minutes: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """'Overtime' at or above the cap, 'Approaching overtime' at or above the
    warning level, else ''."""
    return (F.when(minutes >= rules.weekly_cap_minutes, F.lit("Overtime"))
            .when(minutes >= rules.warning_minutes, F.lit("Approaching overtime"))
            .otherwise(F.lit("")))


def with_shift_fields(shifts, rules: Rules = DEFAULT_RULES):
    """Adds paid_minutes, week_start, week and month to a shifts table."""
    return (shifts
            .withColumn("paid_minutes", paid_minutes(rules=rules))
            .withColumn("week_start", week_start("date"))
            .withColumn("week", iso_week("date"))
            .withColumn("month", month_label("date")))
