"""Who was clocked in when: time paid twice, and how many were on site.

A shift covers the minutes from its start up to its end punch; an end before
the start is on the next day, and equal punches cover nothing. Lunch plays no
part, as its time of day is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shiftwise.functions import time as T


def clocked_in(shifts: DataFrame) -> DataFrame:
    """Shifts that cover time, with ``start`` and ``end`` in minutes since 1970."""
    start = F.unix_date("date").cast("long") * T.MINUTES_PER_DAY + F.col("in_minute")
    return (shifts.withColumn("start", start)
                  .withColumn("end", F.col("start") + T.span_minutes(F.col("in_minute"), F.col("out_minute")))
                  .filter(F.col("end") > F.col("start")))


def overlapping_shift_time(shifts: DataFrame) -> DataFrame:
    """Shifts that cover minutes of an earlier shift of the same worker, and
    how many such minutes. Shifts are taken by (start, entry_id), whatever
    their agency; a minute that several earlier shifts cover counts once.

    All earlier shifts start no later, so the latest of their ends tells what
    they cover. It is found hour by hour: within the starts of an hour by a
    window, and from the hours before by a running maximum over one row an
    hour. So a badge shared by many people is spread over many tasks.
    """
    hour = ["worker_id", "_hour"]
    x = clocked_in(shifts).withColumn("_hour", F.floor(F.col("start") / 60))
    before = Window.partitionBy("worker_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = x.groupBy(*hour).agg(F.max("end").alias("_end")).select(*hour, F.max("_end").over(before).alias("_carried"))
    within = Window.partitionBy(*hour).orderBy("start", "entry_id").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_within", F.max("end").over(within)).join(hours, hour)
    covered = F.least(F.col("end"), F.coalesce(F.greatest("_within", "_carried"), "start")) - F.col("start")
    return (x.select("entry_id", "worker_id", "date", "agency", covered.cast("int").alias("overlap_minutes"))
             .filter(F.col("overlap_minutes") > 0))


def hourly_headcount(shifts: DataFrame) -> DataFrame:
    """Per clock hour with anyone on site: distinct workers, the most at any
    one minute, and the minutes worked.

    Shifts are cut at midnight, and the parts of a worker's day are made to
    follow each other: each begins where the earlier ones have ended. So every
    part adds to its hours on its own, as 60 counts, and a worker counts in an
    hour with the first part there. Only whole parts are dealt over tasks.
    """
    x = clocked_in(shifts.select("worker_id", "date", "in_minute", "out_minute"))
    days = F.explode(F.sequence(F.floor(F.col("start") / T.MINUTES_PER_DAY), F.floor((F.col("end") - 1) / T.MINUTES_PER_DAY)))
    x = x.select("worker_id", "start", "end", days.alias("day")).select(
        "worker_id", "day", F.greatest("start", F.col("day") * T.MINUTES_PER_DAY).alias("start"),
        F.least("end", (F.col("day") + 1) * T.MINUTES_PER_DAY).alias("end"))
    earlier = Window.partitionBy("worker_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("covered", F.coalesce(F.max("end").over(earlier), F.col("day") * T.MINUTES_PER_DAY))
    x = x.withColumn("start", F.greatest("start", "covered")).filter(F.col("end") > F.col("start"))
    # an hour is met before if minutes of it are covered; none are where the day begins
    met = F.when(F.col("covered") > F.col("day") * T.MINUTES_PER_DAY, F.floor((F.col("covered") - 1) / 60))
    hours = F.explode(F.sequence(F.floor(F.col("start") / 60), F.floor((F.col("end") - 1) / 60)))
    x = x.select("start", "end", met.alias("met"), hours.alias("hour"))
    first = F.greatest(F.col("start") - F.col("hour") * 60, F.lit(0)).cast("int")
    last = F.least(F.col("end") - F.col("hour") * 60, F.lit(60)).cast("int")
    minutes = F.call_function("shiftleft", F.call_function("shiftleft", F.lit(1).cast("long"), last - first) - 1, first)
    parts = x.select("hour", minutes.alias("minutes"), (F.col("met").isNull() | (F.col("met") < F.col("hour"))).alias("new"))
    per_minute = [F.sum(F.call_function("getbit", F.col("minutes"), F.lit(i)).cast("long")) for i in range(60)]
    hour_start = T.at_minute(F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")),
                             (F.pmod("hour", F.lit(24)) * 60).cast("int"))
    return (parts.groupBy("hour").agg(F.count_if("new").alias("workers"), F.greatest(*per_minute).alias("peak_workers"),
                                      F.sum(F.bit_count("minutes").cast("long")).alias("worked_minutes"))
                   .select(hour_start.alias("hour_start"), "workers", "peak_workers", "worked_minutes"))
