"""Jobs that change stored tables: what they write, read back from there."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shiftwise import jobs
from shiftwise.operators.quality import wage_table_audit
from shiftwise.operators.workers import forecast_worker_hours
from shiftwise.plans import apply, reconcile
from shiftwise.plans.publish import saved_tables
from shiftwise.session import checkpoint_dir, scratch_dir
from shiftwise.sources.files import export_timesheets, read_timesheets
from shiftwise.sources.tables import project
from shiftwise.streaming.uploads import streaming_weekly_hours
from tests.helpers import RATE_SCHEMA, SHIFT_SCHEMA, rates_df

D, AS_OF = dt.date, dt.date(2025, 12, 31)


@pytest.fixture(scope="module")
def agencies(spark):
    names = spark.createDataFrame([(1, "Quay"), (2, "Mill")], "agency_id long, name string")
    markups = spark.createDataFrame([(1, 1, Decimal("0.2"), D(2024, 1, 1)), (2, 2, Decimal("0.3"), D(2024, 1, 1))],
                                    "markup_id long, agency_id long, markup decimal(6,4), effective_date date")
    return names, markups


def days(worker, *agencies):
    return [(1000 * sum(map(ord, worker)) + i, worker, D(2025, 3, 3) + dt.timedelta(days=i), 480, 960, 30, a, None)
            for i, a in enumerate(agencies)]


def test_reconciling_ends_and_keeps_every_amount(spark, agencies):
    shifts = spark.createDataFrame(
        days("back", "Quay", "Mill", "Quay") + days("norole", "Quay") + days("legacy", "Mill") + days("none", None),
        SHIFT_SCHEMA)
    rates = rates_df(spark, [
        (1, "back", 21.5, "general labor", "Quay", None, None), (2, "back", 16.0, "general labor", "Gone", None, None),
        (3, "norole", 19.0, None, "Quay", None, None), (4, "legacy", 17.0, "forklift", "Mill", None, None),
        (5, "none", 20.0, "General Labor", "Quay", None, None), (6, "none", None, None, None, None, None)])
    folder = scratch_dir(spark, "reconcile-test")
    after = apply.reconcile_until_stable(shifts, rates, *agencies, folder, AS_OF)
    rows = {(r.worker_id, r.agency, r.effective_date): (r.base_rate, r.role) for r in after.collect()}
    assert rows == {
        ("back", "Quay", D(2025, 3, 3)): (Decimal("21.50"), "general labor"),
        ("back", "Mill", D(2025, 3, 4)): (Decimal("16.00"), "general labor"),
        ("back", "Quay", D(2025, 3, 5)): (Decimal("21.50"), "general labor"),
        ("norole", "Quay", D(2025, 3, 3)): (Decimal("19.00"), "general labor"),
        ("legacy", "Mill", None): (Decimal("17.00"), "forklift"),
        ("none", "Quay", D(2025, 3, 3)): (Decimal("20.00"), "general labor")}
    assert [r.rate_id for r in spark.read.parquet(f"{folder}/errors").collect()] == [4]
    assert reconcile.changes_in(reconcile.plan_period_sync(shifts, after, *agencies)).filter(
        F.col("worker_id") != "none").count() == 0


def test_jobs_write_the_tables_they_change(spark, data_dir):
    base, folder = f"{data_dir}/sf0.001", scratch_dir(spark, "saved-test")
    saved = lambda *parts: spark.read.parquet("/".join([folder, *parts]))
    stored = {name: jobs._t(spark, base, name) for name in ("wage_rates", "agency_markups", "workers", "shifts")}

    for name, job in (("wage_rates", jobs.change_wage_rates), ("agency_markups", jobs.change_markups)):
        outcomes = dict(job(spark, base, out_dir=f"{folder}/{name}").groupBy("outcome").count().collect())
        expected = stored[name].count() + outcomes.get("insert", 0) - outcomes.get("delete", 0)
        assert saved(name, name).count() == expected
    toggled = {r.worker_id: (r.name, r.is_active) for r in jobs.change_workers(spark, base, out_dir=f"{folder}/w").collect()}
    assert toggled.items() <= {r.worker_id: (r.name, r.is_active) for r in saved("w", "workers").collect()}.items()

    corrected, c = jobs.correct_entries(spark, base, out_dir=f"{folder}/c"), saved_tables(spark, f"{folder}/c")
    untouched = stored["shifts"].join(corrected, "entry_id", "left_anti")
    assert c["shifts"].count() == stored["shifts"].count()
    assert untouched.unionByName(corrected).exceptAll(c["shifts"].select(corrected.columns)).count() == 0
    assert c["rejected"].filter("reason is null").count() == 0 < c["rejected"].count()

    new = jobs.register_workers(spark, base, out_dir=f"{folder}/r").count()
    assert saved("r", "workers").count() == stored["workers"].count() + new
    jobs.activate_agency_workers(spark, base, out_dir=f"{folder}/a")
    assert saved("a", "active").first()[0] == saved("a", "workers").filter("is_active").count()
    jobs.purge_records(spark, base, ["nobody"], out_dir=f"{folder}/p")
    assert saved("p", "shifts").count() == stored["shifts"].count()

    fates = dict(jobs.ingest_timesheet_batch_lenient(spark, base, out_dir=f"{folder}/i").groupBy("status").count().collect())
    i = saved_tables(spark, f"{folder}/i")
    assert i["quarantine"].count() == fates["rejected"]
    assert i["shifts"].count() == stored["shifts"].count() + fates["inserted"]
    again = jobs.ingest_timesheet_batch_lenient(spark, base, out_dir=f"{folder}/i")
    assert again.filter("status = 'inserted'").count() == 0


def test_exported_cells_keep_blanks_quotes_and_commas(spark):
    agencies = [" Quay ", 'the "Mill"', "a, b", None, "\\", "two\nlines", "two\nlines"]
    shifts = spark.createDataFrame([(i, " w ", D(2024, 1, 2), 5, 1439, None, a, None) for i, a in enumerate(agencies)], SHIFT_SCHEMA)
    folder = scratch_dir(spark, "export-test")
    back = export_timesheets(shifts, folder).collect()
    assert sorted((r.worker_id, r.agency or "") for r in back) == sorted((" w ", a or "") for a in agencies)


def test_files_are_read_by_their_own_headers(spark):
    root = tempfile.mkdtemp(prefix="headers-", dir=checkpoint_dir(spark))
    files = {"a b+c.csv": "worker_id,date,time_in,time_out,lunch_minutes,agency,position\nw1,d,i,o,30,A,p\n",
             "late.csv": "position,worker_id,date,time_in,time_out,agency,shoe\np,w2,d,i,o,,42\n"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as file:
            file.write(text)
    rows = {r.source_file: r.asDict() for r in read_timesheets(spark, root).collect()}
    assert rows["a b+c.csv"]["lunch_minutes"] == "30" and rows["a b+c.csv"]["shoe"] is None
    late = rows["late.csv"]
    assert (late["worker_id"], late["lunch_minutes"], late["agency"], late["shoe"], late["row_no"]) == ("w2", None, None, "42", 2)
    with open(os.path.join(root, "short.csv"), "w", encoding="utf-8") as file:
        file.write("worker_id,date,time_in,agency\nw,d,i,A\n")
    with pytest.raises(ValueError, match="time_out, position"):
        read_timesheets(spark, root)


def test_onboarding_creates_nobody_without_a_rate(spark, agencies):
    requests = spark.createDataFrame(
        [(1, "new ", "general labor", "Quay", None, None, None, dt.datetime(2025, 1, 1)),
         (2, "odd", "acrobat", "Quay", None, None, None, dt.datetime(2025, 1, 1))],
        "request_id long, worker_id string, position string, agency string, name string, effective_date date, "
        "base_rate_override decimal(8,2), requested_at timestamp")
    empty = spark.createDataFrame([], SHIFT_SCHEMA), spark.createDataFrame([], RATE_SCHEMA)
    workers = spark.createDataFrame([], "worker_id string, name string, is_active boolean")
    report, new, _ = reconcile.plan_onboarding(requests, workers, *empty, *agencies, AS_OF)
    assert {r.worker_id: (r.worker_action, r.rate_action) for r in report.collect()} == {
        "new": ("created", "insert"), "odd": ("error", "error")}
    assert [r.worker_id for r in new.collect()] == ["new"]


def test_backfill_uses_stored_ids_as_they_are(spark, agencies):
    shifts = spark.createDataFrame(days("p ", "Quay"), SHIFT_SCHEMA)
    workers = spark.createDataFrame([], "worker_id string, name string, is_active boolean")
    plan = reconcile.plan_backfill(shifts, workers, spark.createDataFrame([], RATE_SCHEMA), *agencies, as_of=AS_OF)
    assert [(r.worker_id, r.action) for r in plan.collect()] == [("p ", "insert")]


def test_edges_of_small_reports(spark):
    assert wage_table_audit(spark.createDataFrame([], RATE_SCHEMA)).first()["total_rows"] == 0
    with pytest.raises(ValueError, match="agency_id"):
        project(spark.createDataFrame([("not-a-number", "Quay")], "agency_id string, name string"), "agencies")
    weeks = [(i, "w", D(2024, 1, 1) + dt.timedelta(weeks=i), 0, 601, 0, "Quay", None) for i in range(2)]
    assert forecast_worker_hours(spark.createDataFrame(weeks, SHIFT_SCHEMA)).first()["predicted_hours"] == 10.02
    waiting = tempfile.mkdtemp(prefix="no-files-", dir=checkpoint_dir(spark))
    assert streaming_weekly_hours(spark, waiting, scratch_dir(spark, "stream-test")).count() == 0


def test_rate_sync_works_out_the_periods_once(spark, agencies):
    tables = {"shifts": spark.createDataFrame(days("back", "Quay", "Mill", "Quay"), SHIFT_SCHEMA),
              "wage_rates": rates_df(spark, [(1, "back", 21.5, "general labor", "Quay", None, None)]),
              "agencies": agencies[0], "agency_markups": agencies[1]}
    base = scratch_dir(spark, "rate-sync-test")
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}.parquet")
    plan = jobs.agency_period_rate_sync(spark, base)
    assert not [file for file in plan.inputFiles() if "/shifts.parquet/" in file]
    assert sorted((r.action, r.agency, r.effective_date) for r in plan.collect()) == [
        ("insert", "Mill", D(2025, 3, 4)), ("insert", "Quay", D(2025, 3, 5)), ("update", "Quay", D(2025, 3, 3))]
