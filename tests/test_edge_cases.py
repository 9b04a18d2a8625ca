"""Hand-worked edge cases of parsing, hours, as-of lookups, runs and plans."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shiftwise.functions import parsing as P
from shiftwise.operators import hours, rates, weekly, workers
from shiftwise.operators.quality import validate_timesheets
from shiftwise.plans.reconcile import dedupe_wage_rates
from tests.helpers import hm, rates_df, rows_by, shifts_df

D = dt.date


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_dates(spark):
    got = _one_col(spark, ["6/1/68", "6/1/69", "2023-6-1", "2023-02-30", "6/1/2023", " 2023-06-01", None],
                   P.parse_date)
    assert got == [D(2068, 6, 1), D(1969, 6, 1), D(2023, 6, 1), None, None, None, None]


def test_parse_times_and_lunch(spark):
    assert _one_col(spark, ["8:00", "08:30", "24:00", "08:00:00", "23:59", "7:5"], P.parse_time) == [
        480, 510, None, None, 1439, None]
    assert _one_col(spark, ["", "  ", None, "0", "30.5", "-0.5", "abc", "1e2"], P.parse_lunch) == [
        30, 30, 30, 0, 30, 0, None, 100]


def test_strip_removes_tabs_and_unicode_spaces(spark):
    assert _one_col(spark, ["\t a b ", "　x"], P.strip) == ["a b", "x"]


def _upload(spark, rows):
    cols = "worker_id, date, time_in, time_out, lunch_minutes, agency, position".split(", ")
    data = [tuple(r) + (None, "f.csv", i + 2, dt.datetime(2024, 1, 1)) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols)
                                 + ", note string, source_file string, row_no bigint, received_at timestamp_ntz")


def test_validation_rules_in_order(spark):
    good = ["w1", "2023-06-01", "08:00", "16:00", "30", "Acme", "general labor"]
    cases = {
        "missing_worker_id": [" "] + good[1:],
        "missing_agency": good[:5] + ["\t"] + good[6:],
        "bad_date": ["w1", "2023-02-30"] + good[2:],
        "bad_time_in": good[:2] + ["24:00"] + good[3:],
        "bad_time_out": good[:3] + ["08:00:00"] + good[4:],
        "bad_position": good[:6] + ["forklift"],
        "bad_lunch": good[:4] + ["121"] + good[5:],
        "too_short": good[:2] + ["08:00", "08:29"] + good[4:],
    }
    accepted = [good, good[:2] + ["8:00", "8:30"] + good[4:], good[:4] + ["120"] + good[5:],
                good[:6] + [" General Labor "], good[:2] + ["08:00", "08:00"] + good[4:]]
    rows = list(cases.values()) + accepted
    out = {r["row_no"]: r["rule"] for r in validate_timesheets(_upload(spark, rows)).collect()}
    assert out == {i + 2: name for i, name in enumerate(cases)}


def test_overnight_and_zero_hour_shifts(spark):
    s = shifts_df(spark, [(1, "w", D(2024, 3, 1), hm("22:00"), hm("06:00"), 30, "A", None),
                          (2, "w", D(2024, 3, 2), hm("08:00"), hm("08:00"), None, "A", None),
                          (3, "w", D(2024, 3, 3), hm("08:00"), hm("08:30"), 60, "A", None)])
    out = rows_by(hours.shift_hours(s), "entry_id")
    assert out[(1,)]["daily_hours"] == 7.5 and out[(1,)]["end_ts"] == dt.datetime(2024, 3, 2, 6, 0)
    assert out[(1,)]["week_start"] == D(2024, 2, 26) and out[(1,)]["month"] == "2024-03"
    assert out[(2,)]["paid_minutes"] == 0 and out[(3,)]["paid_minutes"] == 0


def test_round_punches(spark):
    s = shifts_df(spark, [(1, "w", D(2024, 3, 1), hm("08:07"), hm("16:08"), 0, "A", None),
                          (2, "w", D(2024, 3, 1), hm("23:53"), hm("07:00"), 0, "A", None)])
    out = rows_by(hours.round_punches(s), "entry_id")
    assert out[(1,)]["start_ts"] == dt.datetime(2024, 3, 1, 8, 0)
    assert out[(1,)]["end_ts"] == dt.datetime(2024, 3, 1, 16, 15)
    assert out[(2,)]["start_ts"] == dt.datetime(2024, 3, 2, 0, 0) and out[(2,)]["paid_minutes"] == 420


def test_weekly_alerts_and_year_boundary(spark):
    rows = []
    eid = 1
    for monday, total in [(D(2024, 1, 8), 2085), (D(2024, 1, 15), 2100), (D(2024, 1, 22), 2400),
                          (D(2024, 1, 29), 2700)]:
        for day in range(5):
            rows.append((eid, "w", monday + dt.timedelta(days=day), 0, total // 5, 0, "A", None))
            eid += 1
    rows += [(10, "y", D(2024, 1, 2), hm("08:00"), hm("16:30"), 30, None, None),
             (11, "y", D(2024, 12, 31), hm("08:00"), hm("16:30"), 30, None, None)]
    out = rows_by(weekly.weekly_summary(shifts_df(spark, rows)), "worker_id", "week_start")
    assert [out[("w", d)]["alert"] for d in [D(2024, 1, 8), D(2024, 1, 15), D(2024, 1, 22), D(2024, 1, 29)]] == [
        "", "Approaching overtime", "Overtime", "Overtime"]
    assert out[("y", D(2024, 1, 1))]["week"] == 1 and out[("y", D(2024, 12, 30))]["week"] == 1
    assert out[("y", D(2024, 1, 1))]["agencies"] == "" and out[("y", D(2024, 1, 1))]["agencies_worked"] == 0
    ot = rows_by(weekly.overtime_weeks(shifts_df(spark, rows)), "worker_id")
    assert ot[("w",)]["overtime_weeks"] == 1


def test_markup_as_of_boundaries_and_ties(spark):
    agencies = spark.createDataFrame([(1, "Acme"), (2, "Acme West")], "agency_id bigint, name string")
    markups = spark.createDataFrame(
        [(1, 1, Decimal("0.25"), D(2025, 1, 1)), (2, 1, Decimal("0.27"), D(2025, 2, 5)),
         (3, 1, Decimal("0.29"), D(2025, 2, 5))],
        "markup_id bigint, agency_id bigint, markup decimal(6,4), effective_date date")
    s = shifts_df(spark, [(1, "w", D(2024, 12, 31), 0, 60, 0, "Acme", None),
                          (2, "w", D(2025, 2, 4), 0, 60, 0, "Acme", None),
                          (3, "w", D(2025, 2, 5), 0, 60, 0, "Acme", None),
                          (4, "w", D(2025, 2, 5), 0, 60, 0, "Acme West", None),
                          (5, "w", D(2025, 2, 5), 0, 60, 0, None, None)])
    out = {r["entry_id"]: r["markup"] for r in rates.markup_as_of(s, agencies, markups).collect()}
    assert out == {1: Decimal("0"), 2: Decimal("0.25"), 3: Decimal("0.29"), 4: Decimal("0"), 5: Decimal("0")}


def test_wage_as_of_fallbacks(spark):
    r = rates_df(spark, [(1, "a", 17.0, "general labor", "X", 0.25, None),
                         (2, "b", 16.0, "general labor", "X", 0.25, D(2024, 1, 1)),
                         (3, "b", 19.0, "general labor", "X", 0.25, D(2024, 1, 1)),
                         (4, "c", None, "general labor", "X", 0.25, D(2024, 1, 1))])
    s = shifts_df(spark, [(1, "a", D(2024, 6, 1), 0, 60, 0, "X", None),
                          (2, "b", D(2024, 6, 1), 0, 60, 0, "X", None),
                          (3, "c", D(2024, 6, 1), 0, 60, 0, "X", None),
                          (4, "b", D(2023, 6, 1), 0, 60, 0, "X", None)])
    out = {x["entry_id"]: (x["base_rate"], x["rate_source"]) for x in rates.wage_as_of(s, r).collect()}
    assert out == {1: (Decimal("16.00"), "no_rate"), 2: (Decimal("19.00"), "matched"),
                   3: (Decimal("16.00"), "null_rate"), 4: (Decimal("16.00"), "no_rate")}


def test_longest_streak_and_periods(spark):
    days = [1, 2, 2, 3, 5, 6]
    s = shifts_df(spark, [(i + 1, "w", D(2024, 5, d), 0, 60, 0, "A", None) for i, d in enumerate(days)])
    assert workers.longest_streak(s).collect()[0]["longest_streak"] == 3
    ag = [(1, "A"), (2, "A"), (3, "B"), (4, "A")]
    s2 = shifts_df(spark, [(i, "p", D(2024, 5, i), 0, 60, 0, a, None) for i, a in ag]
                   + [(10 + i, "q", D(2024, 5, i), 0, 60, 0, a, None) for i, a in [(1, "A"), (2, None), (3, "A")]])
    got = sorted((r["worker_id"], r["period_no"], r["agency"], r["start_date"].day, r["end_date"].day)
                 for r in workers.agency_periods(s2).collect())
    assert got == [("p", 1, "A", 1, 2), ("p", 2, "B", 3, 3), ("p", 3, "A", 4, 4),
                   ("q", 1, "A", 1, 1), ("q", 2, "A", 3, 3)]


def test_periods_across_chunks_match_single_chunk(spark):
    # The same history numbered with tiny chunks (many chunk boundaries) and
    # with one chunk per day must give the same periods.
    from shiftwise.functions.distribute import number_kept_runs
    agencies = ["A", "A", "B", None, "B", "A", "", "A", "C", "C"]
    s = shifts_df(spark, [(i + 1, "w", D(2024, 5, 1 + i // 4), 0, 60, 0, a, None) for i, a in enumerate(agencies)])

    def keep(v):
        return v.isNotNull() & (v != "")

    small = {r["entry_id"]: r["n"] for r in number_kept_runs(s, "worker_id", "date", "entry_id", "agency", keep,
                                                              "n", chunk_rows=2).collect()}
    big = {r["entry_id"]: r["n"] for r in number_kept_runs(s, "worker_id", "date", "entry_id", "agency", keep,
                                                            "n").collect()}
    assert small == big == {1: 1, 2: 1, 3: 2, 4: None, 5: 3, 6: 4, 7: None, 8: 5, 9: 6, 10: 6}


def test_forecast(spark):
    cases = {"a": [38], "b": [30, 35], "c": [40, 10], "d": [30, 40, 35]}
    rows, eid = [], 1
    for w, hrs in cases.items():
        for k, h in enumerate(hrs):
            for day in range(2):
                rows.append((eid, w, D(2024, 1, 1) + dt.timedelta(weeks=k, days=day), 0, h * 30, 0, "A", None))
                eid += 1
    out = rows_by(workers.forecast_worker_hours(shifts_df(spark, rows)), "worker_id")
    assert {k: (v["predicted_hours"], v["overtime_risk"]) for k, v in
            ((k[0], v) for k, v in out.items())} == {"a": (38.0, False), "b": (40.0, True), "c": (-20.0, False),
                                                     "d": (40.0, True)}


def test_dedupe_prefers_complete_then_lowest_id(spark):
    r = rates_df(spark, [(5, "w", 16.0, "general labor", "A", 0.25, D(2020, 1, 1)),
                         (3, "w", 16.0, "general labor", "A", 0.25, D(2021, 1, 1)),
                         (7, "w", None, "general labor", "A", None, None)])
    out = {x["rate_id"]: x["action"] for x in dedupe_wage_rates(r, D(2025, 12, 31)).collect()}
    assert out == {3: "keep", 5: "delete", 7: "delete"}


def test_opt_in_legacy_behaviours(spark):
    s = shifts_df(spark, [(1, "y", D(2024, 1, 2), hm("08:00"), hm("16:30"), 30, "Acme West", None),
                          (2, "y", D(2024, 12, 31), hm("08:00"), hm("16:30"), 30, "Acme West", None)])
    by_number = weekly.weekly_summary(s, week_key="number").collect()
    assert [(r["week"], r["total_hours"]) for r in by_number] == [(1, 16.0)]
    w = spark.createDataFrame([("y", None, True)], "worker_id string, name string, is_active boolean")
    exact = weekly.filter_weekly(s, w, week=D(2024, 12, 30), agency="Acme").count()
    regex = weekly.filter_weekly(s, w, week=D(2024, 12, 30), agency="Acme", match="regex").count()
    assert (exact, regex) == (0, 1)
    s2 = shifts_df(spark, [(1, "z", D(2024, 1, 2), 0, 60, 0, "A", "Forklift Driver")])
    r = rates_df(spark, [])
    assert rates.wage_as_of(s2, r, role_col="position").collect()[0]["base_rate"] == Decimal("18.00")
    assert rates.wage_as_of(s2, r).collect()[0]["base_rate"] == Decimal("16.00")
