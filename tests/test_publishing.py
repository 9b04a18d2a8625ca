"""Jobs that save several tables together, and what they tell about it."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shiftwise import jobs
from shiftwise.plans import ingest, publish
from shiftwise.session import scratch_dir
from shiftwise.sources.tables import SCHEMAS
from tests.helpers import RATE_SCHEMA, SHIFT_SCHEMA

AT = dt.datetime(2025, 5, 1)


def write(spark, base, name, rows):
    schema = ", ".join(f"{c} {t}" for c, t in SCHEMAS[name])
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")


def test_a_save_that_stops_changes_nothing(spark):
    folder = scratch_dir(spark, "publish-test")
    assert publish.saved_tables(spark, folder) == {}
    one, two = spark.range(1), spark.range(2)
    publish.save_tables({"a": one, "b": one}, folder)
    failing = two.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish.save_tables({"a": two, "b": failing}, folder)
    assert {name: df.count() for name, df in publish.saved_tables(spark, folder).items()} == {"a": 1, "b": 1}
    publish.save_tables({"b": two}, folder)
    assert {name: df.count() for name, df in publish.saved_tables(spark, folder).items()} == {"a": 1, "b": 2}


def shift(i, month, worker="w", day=3):
    return i, worker, dt.date(2025, month, day), 480, 960, 30, "Quay", None


def files_of(spark, folder):
    """The files of the saved shifts, by month."""
    rows = publish.saved_tables(spark, folder)["shifts"].select("month", "_metadata.file_path").distinct().collect()
    return {month: {r.file_path for r in rows if r.month == month} for month in {r.month for r in rows}}


def test_corrections_write_only_the_months_that_shifts_leave_or_enter(spark):
    base, out = scratch_dir(spark, "months-in"), scratch_dir(spark, "months-out")
    write(spark, base, "shifts", [shift(1, 1), shift(2, 2), shift(3, 2), shift(4, 3), shift(5, 4)])
    correct = lambda i, date: [(i, i, "w", date, "9:00", "17:00", "", AT)]
    write(spark, base, "entry_corrections", correct(1, "2025-01-09"))
    jobs.correct_entries(spark, base, out)
    before = files_of(spark, out)
    assert set(before) == {"2025-01", "2025-02", "2025-03", "2025-04"}

    later = scratch_dir(spark, "months-later")
    write(spark, later, "entry_corrections", correct(2, "2025-03-09"))
    jobs.correct_entries(spark, later, out)
    after = files_of(spark, out)
    assert {month for month in before if before[month] != after[month]} == {"2025-02", "2025-03"}
    saved = publish.saved_tables(spark, out)["shifts"]
    assert {r.entry_id: (r.date.month, r.date.day, r.in_minute) for r in saved.collect()} == {
        1: (1, 9, 540), 2: (3, 9, 540), 3: (2, 3, 480), 4: (3, 3, 480), 5: (4, 3, 480)}
    one_month = saved.filter("month = '2025-03'")
    assert {f.rsplit("month=")[1][:7] for f in one_month.select("_metadata.file_path").distinct().toPandas().file_path} == {"2025-03"}
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


def test_an_ingest_adds_to_its_months_and_a_rerun_adds_nothing(spark):
    base, out = scratch_dir(spark, "adds-in"), scratch_dir(spark, "adds-out")
    write(spark, base, "shifts", [shift(1, 1), shift(7, 2)])
    for name, rows in (("workers", [("w", None, True)]), ("wage_rates", []), ("agencies", [(1, "Quay")]), ("agency_markups", [])):
        write(spark, base, name, rows)
    line = lambda n, worker, date, time="8:00": (worker, date, time, "16:00", "", "Quay", "general labor", None, "a.csv", n, AT)
    write(spark, base, "timesheet_uploads", [line(2, "w", "2025-02-03"), line(3, "v", "2025-02-04"), line(4, "w", "2025-05-01")])
    assert {r.row_no for r in jobs.ingest_timesheet_batch(spark, base, out_dir=out).collect()} == {3, 4}
    saved, files = publish.saved_tables(spark, out), files_of(spark, out)
    assert {r.entry_id: r.month for r in saved["shifts"].collect()} == {1: "2025-01", 7: "2025-02", 8: "2025-02", 9: "2025-05"}
    assert {r.worker_id for r in saved["workers"].collect()} == {"v", "w"} and saved["wage_rates"].count() == 2
    assert jobs.ingest_timesheet_batch(spark, base, out_dir=out).count() == 0
    assert files_of(spark, out) == files


def test_tables_by_month_may_be_empty_or_lose_all_rows(spark):
    folder = scratch_dir(spark, "empty-months")
    none = spark.createDataFrame([], SHIFT_SCHEMA)
    assert publish.kept_by_month(none, "shifts", folder).select(none.columns).schema == none.schema
    undated = spark.createDataFrame([shift(1, 1), (2, "w", None, 480, 960, 30, None, None)], SHIFT_SCHEMA)
    rows = publish.with_month(undated)
    assert publish.save_tables({"shifts": publish.ByMonth(rows)}, folder)["shifts"].count() == 2
    emptied = publish.ByMonth(rows.limit(0), ["2025-01", publish.NO_MONTH])
    assert publish.save_tables({"shifts": emptied}, folder)["shifts"].count() == 0
    assert publish.save_tables({"shifts": publish.ByMonth(rows)}, folder)["shifts"].count() == 2


def test_form_edits_are_saved_together(spark):
    base, out = scratch_dir(spark, "forms-in"), scratch_dir(spark, "forms-out")
    rate = lambda i, amount: (i, "w", Decimal(amount), "general labor", "Quay", Decimal("0.2"), dt.date(2024, 1, 1))
    write(spark, base, "wage_rates", [rate(1, "16"), rate(2, "17"), rate(7, "18")])
    write(spark, base, "agencies", [(1, "Quay")])
    write(spark, base, "agency_markups", [(4, 1, Decimal("0.2"), dt.date(2024, 1, 1))])
    write(spark, base, "workers", [("w", None, True), ("v", "Vee", True)])
    edit = lambda n, action, i, amount="20", date="2024-02-01": (n, action, i, "w", amount, "", "Quay", date, AT)
    write(spark, base, "rate_changes", [
        edit(1, "edit", 1), edit(2, "edit", 1, " 21 ", " 2/1/24 "), edit(3, "edit", 2), edit(4, "delete", 2),
        edit(5, "edit", 2), edit(6, "add", None), edit(7, "add", None, "much"), edit(8, "edit", 7, date="2024-02-30")])
    write(spark, base, "markup_changes", [(1, "add", None, 9, "0.3", "2024-02-01", AT), (2, "add", None, 1, "0.3", "2024-02-01", AT)])
    write(spark, base, "worker_changes", [(1, "w", "toggle", None, AT), (2, "w", "toggle", None, AT), (3, "x", "rename", "X", AT)])

    report = {r.table_name: tuple(r)[1:] for r in jobs.save_form_edits(spark, base, out).collect()}
    assert report == {"wage_rates": (3, 1, 1, 1, 3, 3), "agency_markups": (1, 1, 0, 0, 1, 2), "workers": (2, 0, 1, 0, 1, 2)}
    saved = publish.saved_tables(spark, out)
    assert {r.rate_id: (r.base_rate, r.role) for r in saved["wage_rates"].collect()} == {
        1: (Decimal("21.00"), None), 7: (Decimal("18.00"), "general labor"), 8: (Decimal("20.00"), None)}
    assert {(r.table_name, r.change_id): r.reason for r in saved["rejected"].collect()} == {
        ("wage_rates", 5): "unknown_row", ("wage_rates", 7): "bad_amount", ("wage_rates", 8): "bad_date",
        ("agency_markups", 1): "unknown_agency", ("workers", 3): "unknown_row"}
    assert {tuple(r) for r in saved["workers"].collect()} == {("w", None, True), ("v", "Vee", True)}


def test_onboarding_saves_workers_and_rates(spark, data_dir):
    base, out = f"{data_dir}/sf0.001", scratch_dir(spark, "onboard-test")
    done = {(r.worker_action, r.rate_action): r["count"]
            for r in jobs.onboard_workers(spark, base, out_dir=out).groupBy("worker_action", "rate_action").count().collect()}
    saved, (w, r) = publish.saved_tables(spark, out), jobs._t(spark, base, "workers", "wage_rates")
    created = sum(n for (worker, _), n in done.items() if worker == "created")
    assert created and saved["workers"].count() == w.count() + created
    assert saved["wage_rates"].count() == r.count() + sum(n for (_, rate), n in done.items() if rate == "insert")


def test_results_of_each_upload(spark):
    line = lambda file, n, worker, day, hour=1, position="general labor": (
        worker, f"2024-01-0{day}", "08:00", "16:00", "", "Quay", position, None, file, n, dt.datetime(2024, 2, 1, hour))
    rows = [line("b", 2, "new", 1), line("b", 3, "new", 2), line("b", 4, "old", 1),      # first by time
            line("a", 2, " new ", 3, 2), line("a", 3, "rated", 1, 2), line("a", 4, "new", 1, 2),
            line("bad", 2, "fresh", 1, 0), line("bad", 3, "fresh", 2, 0, "cook"), line("again", 2, "new", 1, 3)]
    uploads = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in SCHEMAS["timesheet_uploads"]))
    shifts = spark.createDataFrame([(1, "old", dt.date(2024, 1, 1), 480, 960, 30, "Quay", None)], SHIFT_SCHEMA)
    workers = spark.createDataFrame([("old", None, True)], "worker_id string, name string, is_active boolean")
    wages = spark.createDataFrame([(1, "rated", None, None, None, None, None)], RATE_SCHEMA)
    got = ingest.upload_results(ingest.typed_uploads(uploads), shifts, workers, wages)
    assert {tuple(r) for r in got.collect()} == {
        ("b", True, 2, 1, 1), ("a", True, 2, 1, 0), ("bad", False, 0, 0, 0), ("again", True, 0, 0, 0)}


def test_upload_results_agree_with_the_ingest(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    told = jobs.upload_results(spark, base).agg(F.sum("new_entries"), F.sum("workers_created")).first()
    out = scratch_dir(spark, "results-test")
    new = jobs.ingest_timesheet_batch(spark, base, out_dir=out).count()
    workers = publish.saved_tables(spark, out)["workers"].count() - jobs._t(spark, base, "workers").count()
    assert tuple(told) == (new, workers) and new and workers
