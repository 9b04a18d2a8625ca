"""CSV round trips and restart-safe streaming over small files the tests write."""

import datetime as dt
import os
import re
import tempfile

import pytest

from shiftwise.plans import ingest
from shiftwise.session import checkpoint_dir
from shiftwise.sources.files import export_timesheets, read_timesheets, snapshot_tables
from shiftwise.streaming import uploads
from shiftwise.streaming.uploads import stored_shifts, stream_ingest, streaming_overtime_alerts, streaming_weekly_hours
from tests.helpers import SHIFT_SCHEMA

D = dt.date


def _fresh(spark, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=checkpoint_dir(spark))


def test_export_round_trip(spark):
    shifts = spark.createDataFrame([(1, "w", D(2024, 1, 2), 5, 1439, None, None, None),
                                    (2, "x,y", D(2024, 1, 3), 480, 960, 0, "A & B", None)], SHIFT_SCHEMA)
    path = os.path.join(_fresh(spark, "export"), "out")
    rows = {tuple(r) for r in export_timesheets(shifts, path).collect()}
    back = spark.read.option("header", True).csv(path).collect()
    assert {tuple(r) for r in back} == rows
    assert ("w", "2024-01-02", "00:05", "23:59", None, None) in rows


def test_read_timesheets_tags_file_and_line(spark):
    root = _fresh(spark, "csv")
    os.makedirs(os.path.join(root, "uploads"))
    with open(os.path.join(root, "uploads", "a.csv"), "w", encoding="utf-8") as fh:
        fh.write('worker_id,date,time_in,time_out,agency,position,extra\n'
                 '" w1 ",2024-01-02,08:00,16:00,A,general labor,"two\nlines"\n'
                 'w2,1/2/24,8:00,16:00,Ådal,forklift driver,\n')
    df = read_timesheets(spark, root)
    got = sorted((r["source_file"], r["row_no"], r["worker_id"], r["agency"], r["extra"]) for r in df.collect())
    assert got == [("uploads/a.csv", 2, " w1 ", "A", "two\nlines"), ("uploads/a.csv", 3, "w2", "Ådal", None)]


def test_read_timesheets_names_every_missing_column(spark):
    root = _fresh(spark, "csv-missing")
    with open(os.path.join(root, "b.csv"), "w", encoding="utf-8") as fh:
        fh.write("worker_id,date,time_in\nw,2024-01-01,08:00\n")
    with pytest.raises(ValueError, match="time_out, agency, position"):
        read_timesheets(spark, root)


def test_snapshot_never_overwrites(spark):
    shifts = spark.createDataFrame([(1, "w", D(2024, 1, 2), 480, 960, 30, "A", None)], SHIFT_SCHEMA)
    empty = spark.createDataFrame([], "worker_id string, name string, is_active boolean")
    out = _fresh(spark, "snap")
    manifest = snapshot_tables({"shifts": shifts, "workers": empty}, out, "20240101_000000").collect()
    assert [(m["table_name"], m["row_count"]) for m in manifest] == [("shifts", 1)]
    with pytest.raises(Exception):
        snapshot_tables({"shifts": shifts}, out, "20240101_000000")


UPLOAD_SCHEMA = ("worker_id string, date string, time_in string, time_out string, lunch_minutes string, "
                 "agency string, position string, note string, source_file string, row_no bigint, "
                 "received_at timestamp_ntz")


def _batches():
    t = [dt.datetime(2024, 1, 10 + i) for i in range(3)]
    return [
        [("a", "2024-01-08", "08:00", "19:00", "0", "A", "general labor", None, "f1", 2, t[0]),
         ("a", "2024-01-09", "08:00", "19:00", "0", "A", "general labor", None, "f1", 3, t[0]),
         ("a", "2024-01-09", "08:00", "20:00", "0", "A", "general labor", None, "f1", 4, t[0])],
        [("a", "2024-01-10", "06:00", "19:00", "0", "A", "general labor", None, "f2", 2, t[1]),
         ("b", "2024-01-10", "08:00", "08:10", "0", "A", "general labor", None, "f2", 3, t[1])],
        [("a", "2024-01-11", "08:00", "16:00", "", "A", "general labor", None, "f3", 2, t[2]),
         ("a", "2024-01-08", "08:00", "16:00", "", "A", "general labor", None, "f3", 3, t[2])],
    ]


def _drop(spark, src, i, rows):
    staging = os.path.join(_fresh(spark, "stage"), "d")
    spark.createDataFrame(rows, UPLOAD_SCHEMA).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    target = os.path.join(src, f"batch_{i:03d}.parquet")
    with open(os.path.join(staging, part), "rb") as a, open(target, "wb") as b:
        b.write(a.read())
    os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_stream_ingest_survives_a_restart(spark):
    shifts = spark.createDataFrame([(1, "z", D(2024, 1, 1), 480, 960, 30, "A", None)], SHIFT_SCHEMA)
    src, state = _fresh(spark, "src"), _fresh(spark, "state")
    batches = _batches()
    _drop(spark, src, 0, batches[0])
    stream_ingest(spark, src, shifts, state).count()
    for i in (1, 2):
        _drop(spark, src, i, batches[i])
    streamed = stream_ingest(spark, src, shifts, state)
    all_rows = spark.createDataFrame([r for b in batches for r in b], UPLOAD_SCHEMA)
    batch, _errors = ingest.accepted_new_shifts(ingest.typed_uploads(all_rows), shifts)
    cols = ["source_file", "row_no", "worker_id", "date", "in_minute", "out_minute", "lunch_minutes"]
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == \
        sorted(tuple(r) for r in batch.select(*cols).collect())
    assert sorted((r["source_file"], r["row_no"]) for r in streamed.collect()) == [
        ("f1", 2), ("f1", 3), ("f3", 2)]
    stored = sorted((r.entry_id, r.worker_id, r.date) for r in stored_shifts(spark, state).collect())
    assert stored == [(1, "z", D(2024, 1, 1)), (2, "a", D(2024, 1, 8)), (3, "a", D(2024, 1, 9)), (4, "a", D(2024, 1, 11))]


def test_stream_touches_only_months_with_new_shifts(spark, capsys):
    days = [D(2023, m, 5) for m in range(1, 13)] + [D(2024, 1, 8)]
    shifts = spark.createDataFrame([(i, "a", day, 480, 960, 30, "A", None) for i, day in enumerate(days)], SHIFT_SCHEMA)
    src, state = _fresh(spark, "src"), _fresh(spark, "state")
    _drop(spark, src, 0, _batches()[0])
    assert [(r.source_file, r.row_no) for r in stream_ingest(spark, src, shifts, state).collect()] == [("f1", 3)]
    written = sorted(x for x in os.listdir(f"{state}/shifts/batch_id=0") if x.startswith("month="))
    assert written == ["month=2024-01"]
    assert uploads.months_of(shifts.filter("entry_id >= 11"), whole_weeks=True) and sorted(
        uploads.months_of(shifts.filter("entry_id = 12"), whole_weeks=True)) == ["2024-01"]
    uploads._read_state(spark, f"{state}/shifts", uploads.STORED_SCHEMA, 1, ["2024-01"]).explain()
    filters = re.search(r"PartitionFilters: \[(.*?)\], ", capsys.readouterr().out)[1]
    assert "month" in filters and "2024-01" in filters


def test_weekly_hours_and_alerts_stream(spark):
    src, state, state2 = _fresh(spark, "src"), _fresh(spark, "state"), _fresh(spark, "state")
    for i, rows in enumerate(_batches()):
        _drop(spark, src, i, rows)
    weekly = {(r["worker_id"], r["week_start"]): (r["shifts"], r["hours"])
              for r in streaming_weekly_hours(spark, src, state).collect()}
    # a: 11 + 11 + 13 + 7.5 = 42.5 hours; the repeated 2024-01-09 and 2024-01-08 keys count once.
    assert weekly == {("a", D(2024, 1, 8)): (4, 42.5)}
    alerts = sorted((r["alert"], r["source_file"], r["row_no"])
                    for r in streaming_overtime_alerts(spark, src, state2).collect())
    assert alerts == [("Approaching overtime", "f2", 2), ("Overtime", "f3", 2)]


def test_rows_of_few_files_are_parsed_by_many_tasks(spark):
    seen = []
    src, state = _fresh(spark, "src"), _fresh(spark, "state")
    _drop(spark, src, 0, _batches()[0])
    uploads.run_stream(spark, src, state, lambda batch, _: seen.extend(
        rows.rdd.getNumPartitions() for rows in (batch, uploads._spread(batch))))
    assert seen == [1, 2 * spark.sparkContext.defaultParallelism]
