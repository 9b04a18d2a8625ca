"""Per-shift derivations: timestamps, paid minutes, week and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shiftwise.functions import time as T
from shiftwise.rules import DEFAULT_RULES, Rules


def shift_hours(shifts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Start and end timestamps, paid minutes and hours, week and month.

    The end moves to the next day when the end punch is before the start;
    the whole shift belongs to its start date.
    """
    start = T.at_minute("date", "in_minute")
    end_day = F.when(F.col("out_minute") < F.col("in_minute"), F.date_add("date", 1)).otherwise(F.col("date"))
    return shifts.select(
        "entry_id", "worker_id",
        start.alias("start_ts"),
        T.at_minute(end_day, F.col("out_minute")).alias("end_ts"),
        T.paid_minutes(rules=rules).alias("paid_minutes"),
        T.hours(T.paid_minutes(rules=rules)).alias("daily_hours"),
        T.week_start("date").alias("week_start"),
        T.iso_week("date").alias("week"),
        T.month_label("date").alias("month"),
    )


def round_punches(shifts: DataFrame, n: int = 15, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rounds both punches to the nearest ``n`` minutes from their own
    midnight (halves up; may reach the next midnight) and recomputes paid
    minutes. The shift keeps its date."""

    def rounded(m):
        return (F.floor((m * 2 + n) / (2 * n)) * n).cast("int")

    # Rounding within a day: the day offset is a multiple of 1440, and a
    # whole day is not always a multiple of n, so round the minute of day.
    start_min = rounded(F.col("in_minute"))
    end_day_offset = F.when(F.col("out_minute") < F.col("in_minute"), F.lit(T.MINUTES_PER_DAY)).otherwise(F.lit(0))
    end_min = end_day_offset + rounded(F.col("out_minute"))
    paid = F.greatest(F.lit(0), end_min - start_min - T.lunch_or_default(F.col("lunch_minutes"), rules)).cast("int")
    return shifts.select(
        "entry_id",
        T.at_minute("date", start_min).alias("start_ts"),
        T.at_minute("date", end_min).alias("end_ts"),
        paid.alias("paid_minutes"),
    )


def shift_detail(shifts: DataFrame, worker: str | None = None, week=None,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shifts with paid hours and a length band: 'danger' at 10 h or more,
    'warning' at 8 h or more. Optional worker and week (a Monday) filters
    are date ranges, so they reach the Parquet scan."""
    df = shifts
    if worker is not None:
        df = df.filter(F.col("worker_id") == F.lit(worker))
    if week is not None:
        monday = F.lit(week).cast("date")
        df = df.filter((F.col("date") >= monday) & (F.col("date") < F.date_add(monday, 7)))
    minutes = T.paid_minutes(rules=rules)
    return df.select(
        "entry_id", "worker_id", "date",
        T.hours(minutes).alias("daily_hours"),
        F.when(minutes >= 600, F.lit("danger")).when(minutes >= 480, F.lit("warning"))
         .otherwise(F.lit("")).alias("band"),
    )
