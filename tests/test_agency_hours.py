"""Regular and overtime hours per agency and month: where the 40-hour cap begins anew."""

import datetime as dt

from shiftwise.operators.weekly import agency_monthly_hours, overtime_split
from tests.helpers import rows_by, shifts_df

MONDAY = dt.date(2025, 6, 2)


def shift(entry, worker, agency, day, minutes, lunch=0, start=6 * 60):
    """A shift of `minutes` from `start`, on the `day`th day from the first Monday."""
    return (entry, worker, MONDAY + dt.timedelta(days=day), start, (start + minutes) % 1440, lunch, agency, None)


def hours(spark, rows):
    out = rows_by(agency_monthly_hours(shifts_df(spark, rows)), "agency", "month")
    return {k: (r["total_regular_hours"], r["total_overtime_hours"], r["total_hours"]) for k, r in out.items()}


def test_cap_is_per_worker_not_per_agency(spark):
    rows = [shift(i, "ana", "Quay", i, 690, lunch=45) for i in range(4)]  # 43 h
    rows += [shift(10 + i, "ben", "Quay", i, 500, lunch=20) for i in range(3)]  # 24 h
    assert hours(spark, rows) == {("Quay", "2025-06"): (64.0, 3.0, 67.0)}


def test_cap_begins_anew_at_another_agency_and_week(spark):
    rows = [shift(i, "ana", "Quay", i, 720) for i in range(3)]  # 36 h at the first agency
    rows += [shift(10 + i, "ana", "Mill", 3 + i, 660) for i in range(4)]  # 44 h at the second, the same week
    rows += [shift(20 + i, "ana", "Quay", 7 + i, 600) for i in range(4)]  # 40 h the week after: just at the cap
    assert hours(spark, rows) == {("Quay", "2025-06"): (76.0, 0.0, 76.0), ("Mill", "2025-06"): (40.0, 4.0, 44.0)}


def test_cap_begins_anew_at_the_end_of_a_month(spark):
    # Monday 30 June has 13 h; Tuesday to Thursday in July have 14 h each
    rows = [shift(1, "ana", "Quay", 28, 780)] + [shift(1 + i, "ana", "Quay", 28 + i, 840) for i in (1, 2, 3)]
    assert hours(spark, rows) == {("Quay", "2025-06"): (13.0, 0.0, 13.0), ("Quay", "2025-07"): (40.0, 2.0, 42.0)}
    assert overtime_split(shifts_df(spark, rows)).count() == 2


def test_night_shift_counts_on_its_first_day(spark):
    rows = [shift(1, "ana", "Quay", 27, 480, start=22 * 60), shift(2, "ana", "Quay", 28, 480, start=22 * 60)]
    assert hours(spark, rows) == {("Quay", "2025-06"): (16.0, 0.0, 16.0)}


def test_no_shifts_give_no_rows(spark):
    out = agency_monthly_hours(shifts_df(spark, []))
    assert out.count() == 0
    assert out.columns == ["agency", "month", "total_regular_hours", "total_overtime_hours", "total_hours"]
