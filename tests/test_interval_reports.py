"""Reports over time intervals, checked by hand on small tables."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from shiftwise.operators import presence, rates, weekly, workers
from shiftwise.plans import reconcile
from tests.helpers import rates_df, rows_by, shifts_df

D = dt.date
MONDAY = D(2025, 3, 3)


@pytest.fixture(scope="module")
def agencies(spark):
    return spark.createDataFrame([(1, "Quay"), (2, "Mill"), (3, "Bare")], "agency_id long, name string")


def markups_df(spark, *rows):
    return spark.createDataFrame([(i, a, Decimal(m), d) for i, a, m, d in rows],
                                 "markup_id long, agency_id long, markup decimal(6,4), effective_date date")


def shift(entry_id, worker, date, start, end, lunch=0, agency="Quay"):
    return entry_id, worker, date, start, end, lunch, agency, None


def test_time_covered_by_earlier_shifts(spark):
    rows = [shift(1, "a", MONDAY, 480, 720), shift(2, "a", MONDAY, 540, 600, agency=None),  # inside the first
            shift(3, "a", MONDAY, 690, 780), shift(4, "a", MONDAY, 780, 800),               # 30 minutes; only touches
            shift(5, "a", MONDAY, 1380, 120), shift(6, "a", MONDAY + dt.timedelta(1), 60, 180),  # over midnight
            shift(7, "b", MONDAY, 480, 720), shift(8, "b", MONDAY, 480, 720),               # stored twice
            shift(9, "b", MONDAY, 500, 500), shift(10, "c", MONDAY, 480, 720)]              # no time; another worker
    got = {r.entry_id: r.overlap_minutes for r in presence.overlapping_shift_time(shifts_df(spark, rows)).collect()}
    assert got == {2: 60, 3: 30, 6: 60, 8: 240}


def test_time_less_overlaps_is_time_covered(spark, data_dir):
    """Over all shifts of a worker, lengths less overlaps add up to the minutes with anyone clocked in."""
    s = spark.read.parquet(f"{data_dir}/sf0.001/shifts.parquet")
    clocked = presence.clocked_in(s)
    minutes = clocked.select("worker_id", F.explode(F.sequence(F.col("start"), F.col("end") - 1)).alias("m"))
    covered = {r.worker_id: r.n for r in minutes.distinct().groupBy("worker_id").agg(F.count("*").alias("n")).collect()}
    over = presence.overlapping_shift_time(s).groupBy("worker_id").agg(F.sum("overlap_minutes").alias("o"))
    length = clocked.groupBy("worker_id").agg(F.sum(F.col("end") - F.col("start")).alias("n")).join(over, "worker_id", "left")
    assert covered and covered == {r.worker_id: r.n - (r.o or 0) for r in length.collect()}


def test_headcount_of_each_hour(spark):
    rows = [shift(1, "a", MONDAY, 480, 570), shift(2, "a", MONDAY, 500, 570), shift(3, "b", MONDAY, 530, 550),
            shift(4, "c", MONDAY, 1430, 10), shift(5, "d", MONDAY, 600, 600)]
    got = [tuple(r) for r in presence.hourly_headcount(shifts_df(spark, rows)).orderBy("hour_start").collect()]
    hour = lambda h: dt.datetime(2025, 3, 3) + dt.timedelta(hours=h)
    assert got == [(hour(8), 2, 2, 70), (hour(9), 2, 2, 40), (hour(23), 1, 1, 10), (hour(24), 1, 1, 10)]


def test_backtest_of_a_worker_with_a_trend(spark):
    # weekly hours 10, 20, 30, 45: predicted 10, 30, 40
    rows = [shift(i, "a", MONDAY + dt.timedelta(7 * week + day), 0, minutes)
            for i, (week, day, minutes) in enumerate([(0, 0, 600), (1, 0, 1200), (2, 0, 1200), (2, 1, 600),
                                                      (4, 0, 1200), (4, 1, 1200), (4, 2, 300)])]
    got = [tuple(r) for r in workers.forecast_backtest(shifts_df(spark, rows)).orderBy("week_start").collect()]
    assert got == [(MONDAY + dt.timedelta(7), 1, 20.0, 10.0, 0, 0, 0), (MONDAY + dt.timedelta(14), 1, 30.0, 0.0, 0, 0, 0),
                   (MONDAY + dt.timedelta(28), 1, 45.0, 5.0, 1, 0, 0)]


def test_markups_and_wages_that_start_too_late(spark, agencies):
    rows = [shift(1, "a", D(2025, 1, 10), 0, 600), shift(2, "a", D(2025, 1, 10), 0, 600), shift(3, "a", D(2025, 2, 1), 0, 60),
            shift(4, "b", D(2025, 1, 5), 0, 60, agency="Bare"), shift(5, "b", D(2025, 1, 5), 0, 60, agency="quay"),
            shift(6, "b", D(2025, 1, 5), 0, 60, agency=None)]
    s = shifts_df(spark, rows)
    got = rows_by(rates.agency_markup_coverage(s, agencies, markups_df(spark, (1, 1, "0", D(2025, 2, 1)))), "agency")
    assert {k[0]: (r["reason"], r["shifts"], r["dates"], r["hours"], r["first_markup_date"]) for k, r in got.items()} == {
        "Quay": ("starts_later", 2, [D(2025, 1, 10)], 20.0, D(2025, 2, 1)),
        "Bare": ("no_markup", 1, [D(2025, 1, 5)], 1.0, None), "quay": ("unknown_agency", 1, [D(2025, 1, 5)], 1.0, None)}
    wages = rates_df(spark, [(1, "a", None, None, None, None, D(2025, 2, 1)), (2, "b", 17.0, None, None, None, None)])
    assert [tuple(r) for r in rates.rate_history_gaps(s, wages).collect()] == [
        ("a", "2025-01", 2, 20.0, D(2025, 1, 10), D(2025, 1, 10), D(2025, 2, 1))]


def test_weekly_hours_in_every_order(spark):
    s = shifts_df(spark, [shift(1, "b", MONDAY, 0, 600), shift(2, "A", MONDAY, 0, 300), shift(3, "c", MONDAY, 0, 900),
                          shift(4, "b", MONDAY + dt.timedelta(7), 0, 300)])
    registered = spark.createDataFrame([("b", None, True), ("c", None, False)], "worker_id string, name string, is_active boolean")

    def listed(**kwargs):
        report = weekly.weekly_hours_report(s, registered, **kwargs)
        return [(r.worker_id, r.total_hours, r.is_active) for r in report.orderBy("rank").collect()]

    rows = [("A", 5.0, None), ("b", 10.0, True), ("b", 5.0, True), ("c", 15.0, False)]
    assert listed() == rows
    assert listed(descending=True) == [rows[3], rows[1], rows[2], rows[0]]
    assert listed(order_by="total") == listed(order_by="remaining", descending=True) == [rows[0], rows[2], rows[1], rows[3]]
    assert listed(order_by="week") == [rows[0], rows[1], rows[3], rows[2]]
    assert listed(show_all=False) == rows[1:3]
    with pytest.raises(ValueError):
        listed(order_by="name")


def test_rule_impact_counts_by_kind(spark):
    s = shifts_df(spark, [shift(1, "a", D(2025, 1, 10), 0, 600, agency="Mill"), shift(2, "a", D(2025, 2, 10), 0, 600)])
    wages = rates_df(spark, [(1, "a", 16.0, None, "Quay", None, D(2025, 1, 10)), (2, "a", 16.0, None, "Mill", None, D(2025, 1, 10)),
                             (3, "a", 16.0, None, None, None, None), (4, "x", 16.0, None, None, None, D(2025, 12, 31))])
    assert tuple(reconcile.rule_impact_counts(s, wages).first()) == (4, 2, 1, 2, 1)
    assert tuple(reconcile.rule_impact_counts(s, wages.limit(0)).first()) == (0, 0, 0, 0, 0)


def test_headcount_of_overlapping_shifts_equals_a_count_by_minute(spark, capsys):
    rng, monday = random.Random(7), dt.date(2025, 3, 3)
    rows = [(i, rng.choice(["a", "b", "c", None]), monday + dt.timedelta(days=rng.randrange(3)), rng.randrange(1440),
             rng.randrange(1440), 0, "X", None) for i in range(40)]
    on_site = defaultdict(set)
    for _, worker, day, start, end, *_ in rows:
        first = (day - monday).days * 1440 + start
        for minute in range(first, first + (end - start) % 1440):
            on_site[minute].add(worker)
    hours = defaultdict(list)
    for minute, workers in on_site.items():
        hours[minute // 60].append(workers)
    expected = {(dt.datetime(2025, 3, 3) + dt.timedelta(hours=hour), len(set().union(*found)), max(map(len, found)), sum(map(len, found)))
                for hour, found in hours.items()}
    headcount = presence.hourly_headcount(shifts_df(spark, rows))
    headcount.explain()  # shifts are dealt over tasks whole, and not each of their hours by itself
    assert capsys.readouterr().out.count("hashpartitioning(hour#") == 1
    assert {tuple(r) for r in headcount.collect()} == expected
