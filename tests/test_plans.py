"""Change plans and ingestion on small hand-built tables, odd rows included."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from shiftwise.plans import ingest
from shiftwise.plans.apply import write_ingest
from shiftwise.plans.reconcile import apply_rate_plan, changes_in, plan_repair
from tests.helpers import RATE_SCHEMA, SHIFT_SCHEMA, hm

D = dt.date
T0 = dt.datetime(2024, 1, 1, 9, 0)


def _rates(spark, rows):
    return spark.createDataFrame(rows, RATE_SCHEMA)


def _uploads(spark, rows):
    return spark.createDataFrame(
        rows, "worker_id string, date string, time_in string, time_out string, lunch_minutes string, "
              "agency string, position string, note string, source_file string, row_no bigint, "
              "received_at timestamp_ntz")


def test_ingest_rejects_bad_files_and_a_rerun_inserts_nothing(spark):
    shifts = spark.createDataFrame([(5, "s", D(2024, 1, 1), hm("08:00"), hm("16:00"), 30, "A", None)], SHIFT_SCHEMA)
    workers = spark.createDataFrame([("s", None, True)], "worker_id string, name string, is_active boolean")
    rates = _rates(spark, [])
    agencies = spark.createDataFrame([(1, "A")], "agency_id bigint, name string")
    marks = spark.createDataFrame([(1, 1, Decimal("0.25"), D(2020, 1, 1))],
                                  "markup_id bigint, agency_id bigint, markup decimal(6,4), effective_date date")
    t1, t2 = dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 11)
    up = _uploads(spark, [
        (" n ", "2024-1-2", "8:00", "16:00", "", "A", "General Labor ", None, "f1.csv", 2, t1),
        ("n", "2024-01-02", "08:00", "17:00", "0", "A", "general labor", None, "f1.csv", 3, t1),
        ("s", "1/1/24", "08:00", "16:00", "30", "A", "general labor", None, "f1.csv", 4, t1),
        ("m", "2024-01-03", "08:00", "16:00", "30", "A", "forklift driver", None, "f2.csv", 2, t2),
        ("m", "2024-01-04", "24:00", "16:00", "30", "A", "forklift driver", None, "f2.csv", 3, t2),
        ("n", "2024-01-02", "08:00", "16:00", "30", "A", "general labor", None, "f3.csv", 2, t2),
    ])
    res = ingest.ingest_timesheet_batch(up, shifts, workers, rates, agencies, marks, D(2025, 12, 31))
    app = res["appended"].collect()
    assert [(r["source_file"], r["row_no"], r["worker_id"], r["lunch_minutes"], r["position"], r["entry_id"])
            for r in app] == [("f1.csv", 2, "n", 30, "general labor", 6)]
    assert {(e["source_file"], e["row_no"]) for e in res["errors"].collect()} == {("f2.csv", 3)}
    assert [w["worker_id"] for w in res["new_workers"].collect()] == ["n"]
    plan = res["rate_plan"].collect()
    assert [(p["action"], p["worker_id"], p["base_rate"], p["markup"], p["effective_date"]) for p in plan] == [
        ("insert", "n", Decimal("16.00"), Decimal("0.2500"), D(2024, 1, 2))]
    out = write_ingest(res, shifts, workers, rates, tempfile.mkdtemp(prefix="ingest-", dir=_ckpt(spark)))
    again = ingest.ingest_timesheet_batch(up, out["shifts"], out["workers"], out["wage_rates"], agencies, marks)
    assert again["appended"].count() == 0 and again["new_workers"].count() == 0
    fates = {(r["source_file"], r["row_no"]): (r["status"], r["rule"])
             for r in ingest.ingest_lenient(ingest.typed_uploads(up), shifts).collect()}
    assert fates[("f1.csv", 2)] == ("inserted", None) and fates[("f1.csv", 3)] == ("duplicate", None)
    assert fates[("f1.csv", 4)] == ("duplicate", None) and fates[("f2.csv", 3)] == ("rejected", "bad_time_in")
    assert fates[("f2.csv", 2)] == ("inserted", None) and fates[("f3.csv", 2)] == ("duplicate", None)
    from shiftwise.plans.apply import write_lenient_ingest
    typed = ingest.typed_uploads(up)
    lenient = write_lenient_ingest(up, typed, shifts, ingest.ingest_lenient(typed, shifts),
                                   tempfile.mkdtemp(prefix="lenient-", dir=_ckpt(spark)))
    assert [(q["source_file"], q["row_no"], q["rule"]) for q in lenient["quarantine"].collect()] == [
        ("f2.csv", 3, "bad_time_in")]
    assert sorted(r["entry_id"] for r in lenient["shifts"].collect()) == [5, 6, 7]


def _ckpt(spark):
    from shiftwise.session import checkpoint_dir
    return checkpoint_dir(spark)


def test_repair_applied_twice_plans_no_change(spark):
    shifts = spark.createDataFrame([(1, "w", D(2024, 3, 1), 480, 960, 30, "B", None),
                                    (2, "w", D(2024, 1, 1), 480, 960, 30, "A", None)], SHIFT_SCHEMA)
    rates = _rates(spark, [(1, "w", Decimal("16.00"), "General Labor", "A", Decimal("0.2"), D(2023, 1, 1)),
                           (2, "w", None, None, "A", None, None),
                           (3, "x", Decimal("17.50"), "general labor", "A", Decimal("0.25"), D(2024, 1, 1))])
    agencies = spark.createDataFrame([(1, "A"), (2, "B")], "agency_id bigint, name string")
    marks = spark.createDataFrame([(1, 1, Decimal("0.25"), D(2020, 1, 1)), (2, 2, Decimal("0.30"), D(2020, 1, 1))],
                                  "markup_id bigint, agency_id bigint, markup decimal(6,4), effective_date date")
    plan = plan_repair(shifts, rates, agencies, marks, D(2025, 12, 31))
    by_id = {r["rate_id"]: r for r in plan.collect()}
    assert by_id[2]["action"] == "delete"
    assert by_id[1]["action"] == "update" and by_id[1]["agency"] == "B" and by_id[1]["role"] == "general labor"
    assert by_id[1]["effective_date"] == D(2024, 1, 1) and by_id[1]["markup"] == Decimal("0.3000")
    assert "agency_transfer" in by_id[1]["reasons"] and "unnormalized_role" in by_id[1]["reasons"]
    assert by_id[3]["base_rate"] == Decimal("17.50")
    after = apply_rate_plan(rates, plan)
    assert changes_in(plan_repair(shifts, after, agencies, marks, D(2025, 12, 31))).count() == 0


def _dims(spark):
    agencies = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "agency_id bigint, name string")
    marks = spark.createDataFrame([(1, 1, Decimal("0.25"), D(2020, 1, 1)), (2, 2, Decimal("0.30"), D(2020, 1, 1)),
                                   (3, 1, Decimal("0.27"), D(2024, 3, 1))],
                                  "markup_id bigint, agency_id bigint, markup decimal(6,4), effective_date date")
    return agencies, marks


def test_upsert_promotion_keeps_overrides(spark):
    from shiftwise.plans.reconcile import plan_rate_upserts
    agencies, marks = _dims(spark)
    shifts = spark.createDataFrame([(1, "p", D(2024, 1, 5), 480, 960, 30, "A", None),
                                    (2, "q", D(2024, 2, 5), 480, 960, 30, "A", None)], SHIFT_SCHEMA)
    rates = _rates(spark, [(1, "p", Decimal("16.00"), "general labor", "A", Decimal("0.25"), D(2024, 1, 5)),
                           (2, "q", Decimal("17.50"), "general labor", "A", Decimal("0.25"), D(2024, 2, 5))])
    req = spark.createDataFrame(
        [(1, " p ", "Forklift Driver", None, None, None, None, T0), (2, "q", "forklift driver", "", None, None, None, T0),
         (3, "new", "welder", "A", None, None, None, T0), (4, "nobody", "general labor", None, None, None, None, T0)],
        "request_id bigint, worker_id string, position string, agency string, name string, effective_date date, "
        "base_rate_override decimal(8,2), requested_at timestamp_ntz")
    plan = {r["worker_id"]: r for r in plan_rate_upserts(req, shifts, rates, agencies, marks, D(2025, 1, 1)).collect()}
    assert (plan["p"]["action"], plan["p"]["rate_id"], plan["p"]["base_rate"]) == ("update", 1, Decimal("18.00"))
    assert (plan["q"]["base_rate"], plan["q"]["role"]) == (Decimal("17.50"), "forklift driver")
    assert plan["p"]["markup"] == Decimal("0.2700") and plan["p"]["effective_date"] == D(2024, 1, 5)
    assert plan["new"]["action"] == "error" and "unknown_position" in plan["new"]["reasons"]
    assert plan["nobody"]["action"] == "error" and "no_agency" in plan["nobody"]["reasons"]


def test_period_sync_pairs_periods_with_rates(spark):
    from shiftwise.plans.reconcile import plan_period_sync
    agencies, marks = _dims(spark)
    shifts = spark.createDataFrame([(1, "w", D(2024, 1, 1), 480, 960, 30, "A", None),
                                    (2, "w", D(2024, 2, 1), 480, 960, 30, "B", None),
                                    (3, "w", D(2024, 4, 1), 480, 960, 30, "A", None)], SHIFT_SCHEMA)
    rates = _rates(spark, [(10, "w", Decimal("16.00"), "general labor", "A", Decimal("0.25"), D(2023, 6, 1)),
                           (11, "w", Decimal("16.00"), "general labor", "C", Decimal("0.25"), D(2023, 6, 1))])
    plan = plan_period_sync(shifts, rates, agencies, marks).collect()
    got = sorted((p["action"], p["rate_id"], p["agency"], p["effective_date"], p["markup"]) for p in plan)
    assert got == [("delete", 11, "C", D(2023, 6, 1), Decimal("0.2500")),
                   ("insert", None, "A", D(2024, 4, 1), Decimal("0.2700")),
                   ("insert", None, "B", D(2024, 2, 1), Decimal("0.3000")),
                   ("update", 10, "A", D(2024, 1, 1), Decimal("0.2500"))]
    from shiftwise.plans.apply import write_table
    after = write_table(apply_rate_plan(rates, plan_period_sync(shifts, rates, agencies, marks)),
                        os.path.join(tempfile.mkdtemp(prefix="sync-", dir=_ckpt(spark)), "rates"))
    assert changes_in(plan_period_sync(shifts, after, agencies, marks)).count() == 0


def test_shifts_of_a_shared_badge_are_not_gathered_to_plan_rates(spark):
    """Joins by worker alone would put most rates and shifts of a badge that many people use in one task."""
    from shiftwise.plans.reconcile import plan_repair, rates_with_periods
    shifts = spark.createDataFrame([(1, "w", D(2024, 1, 1), 480, 960, 30, "A", None)], SHIFT_SCHEMA)
    periods = spark.createDataFrame([("w", "A"), ("w", "B"), ("v", "A")], "worker_id string, agency string")
    rates = _rates(spark, [(i, w, None, None, agency, None, None) for i, (w, agency) in enumerate(
        [("w", "A"), ("w", "A"), ("w", "C"), ("w", None), ("x", "A"), ("x", None), ("v", "B")])])
    parts = rates_with_periods(rates, periods)
    assert [sorted(r.rate_id for r in part.collect()) for part in parts] == [[0, 1], [2, 3, 6], [4, 5]]
    agencies = spark.createDataFrame([(1, "A")], "agency_id bigint, name string")
    marks = spark.createDataFrame([(1, 1, Decimal("0.25"), D(2020, 1, 1))],
                                  "markup_id bigint, agency_id bigint, markup decimal(6,4), effective_date date")
    tree = plan_repair(shifts, rates, agencies, marks)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in tree


def test_fates_of_upload_rows_need_no_join(spark):
    """A join would shuffle every upload row again."""
    at = dt.datetime(2024, 1, 10)
    cells = ("2024-01-02", "08:00", "16:00", "", "A", "general labor", None, "f.csv")
    up = _uploads(spark, [("n", *cells, 2, at), ("n", *cells, 3, at), ("s", *cells, 4, at), (None, *cells, 5, at), (None, *cells, 6, at)])
    stored = spark.createDataFrame([(i, "s", D(2024, 1, 2), 480, 960, 30, "A", None) for i in (1, 2)], SHIFT_SCHEMA)
    fates = ingest.ingest_lenient(ingest.typed_uploads(up), stored)
    assert [r.status for r in fates.orderBy("row_no").collect()] == ["inserted", "duplicate", "duplicate", "rejected", "rejected"]
    assert "Join" not in fates._jdf.queryExecution().optimizedPlan().toString()
