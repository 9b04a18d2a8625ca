"""Continuous ingestion of timesheet upload files.

The upload folder is read with ``readStream``; each micro-batch is handled
in ``foreachBatch`` against state kept as Parquet folders, one sub-folder per
batch id and month, so that a batch reads the months that it touches and no
others. A batch replayed after a restart overwrites its own sub-folder,
and the stream's checkpoint records which files were processed, so a stop at
any point neither loses nor duplicates rows.

Rows are expected to arrive in (received_at, source_file, row_no) order,
files whole; within a micro-batch that order is restored explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shiftwise.functions import time as T
from shiftwise.operators.quality import typed_uploads_for_stream
from shiftwise.plans.changes import with_new_ids
from shiftwise.rules import DEFAULT_RULES, Rules
from shiftwise.sources.tables import SCHEMAS

KEY = ["worker_id", "date", "in_minute"]
SHIFT_FIELDS = ["worker_id", "date", "in_minute", "out_minute", "lunch_minutes", "agency", "position"]
ORDER = ["received_at", "source_file", "row_no"]


def upload_schema() -> str:
    return ", ".join(f"{c} {t}" for c, t in SCHEMAS["timesheet_uploads"])


def _read_state(spark: SparkSession, path: str, schema: str, before_batch: int, months: list[str]) -> DataFrame:
    """Rows of these months written by batches before ``before_batch`` (later
    sub-folders, left by a batch that is being replayed, are ignored)."""
    return _written(spark, path, schema).filter((F.col("batch_id") < before_batch) & F.col("month").isin(months))


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written so far, with their batch and month; none if no file has arrived yet."""
    schema += ", batch_id bigint, month string"
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def months_of(rows: DataFrame, whole_weeks: bool = False) -> list[str]:
    """The months that the shifts' dates, or all days of their weeks, fall in."""
    first = T.week_start("date")
    dates = [F.col("date"), first, F.date_add(first, 6)] if whole_weeks else [F.col("date")]
    months = rows.select(F.explode(F.array(*[T.month_label(d) for d in dates])).alias("month"))
    return [r["month"] for r in months.distinct().collect()]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _write_batch(df: DataFrame, path: str, batch_id: int, date: str = "date") -> None:
    """Idempotent: a replayed batch id replaces its own sub-folder only."""
    (df.withColumn("month", T.month_label(date)).hint("rebalance", "month")
       .write.mode("overwrite").partitionBy("month").parquet(f"{path.rstrip('/')}/batch_id={batch_id}"))


ROW_SCHEMA = ("source_file string, row_no bigint, received_at timestamp_ntz, worker_id string, date date, "
              "in_minute int, out_minute int, lunch_minutes int, agency string, position string, paid_minutes int")


def _first_arrivals(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of the batch whose key has not arrived before, earliest first."""
    rest = [c for c in batch.columns if c not in KEY + ORDER]
    first = batch.groupBy(*KEY).agg(F.min(F.struct(*ORDER, *rest)).alias("_row")).select(*KEY, "_row.*")
    return first.join(seen.select(*KEY), KEY, "left_anti")


def _spread(batch: DataFrame) -> DataFrame:
    """The batch's rows dealt over all cores: a few large files make a few tasks, and parsing is slow."""
    return batch.repartition(2 * batch.sparkSession.sparkContext.defaultParallelism)


def _held(rows: DataFrame) -> DataFrame:
    """The rows, worked out once before the jobs that read them side by side."""
    rows = rows.persist()
    rows.count()
    return rows


def run_stream(spark: SparkSession, source_dir: str, state_dir: str, handler, max_files_per_trigger: int = 1,
               source_format: str = "parquet") -> None:
    """Runs the upload stream to the end of the available files."""
    stream = (spark.readStream.format(source_format).schema(upload_schema())
                   .option("maxFilesPerTrigger", max_files_per_trigger).load(source_dir))
    q = (stream.writeStream.foreachBatch(handler)
               .option("checkpointLocation", f"{state_dir.rstrip('/')}/_checkpoint")
               .trigger(availableNow=True).start())
    q.awaitTermination()


STORED_SCHEMA = ("entry_id bigint, source_file string, row_no bigint, worker_id string, date date, in_minute int, "
                 "out_minute int, lunch_minutes int, agency string, position string")


def stored_shifts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The shift table that ``stream_ingest`` appends to."""
    return _written(spark, f"{state_dir.rstrip('/')}/shifts", STORED_SCHEMA).select("entry_id", *SHIFT_FIELDS)


def stream_ingest(spark: SparkSession, source_dir: str, shifts: DataFrame, state_dir: str,
                  rules: Rules = DEFAULT_RULES, **kw) -> DataFrame:
    """Appends the new shifts of arriving files to the stored table.

    A file with any invalid row inserts nothing. A row is new unless its key
    is stored or was inserted earlier. The table lies in ``state_dir/shifts``
    by month; the first start copies ``shifts`` there. A batch reads and
    writes only the months of its own shifts, and numbers them above all
    stored ids. Returns the inserted rows."""
    out, ids = (f"{state_dir.rstrip('/')}/{name}" for name in ("shifts", "last_ids"))

    def write_last_id(rows: DataFrame, batch_id: int) -> None:
        last = rows.agg(F.coalesce(F.max("entry_id"), F.lit(0)).cast("bigint").alias("entry_id"))
        last.write.mode("overwrite").parquet(f"{ids}/batch_id={batch_id}")

    if not _exists(spark, f"{ids}/batch_id=-1/_SUCCESS"):
        columns = [F.lit(None).cast(c.split()[1]).alias(c.split()[0]) if c.startswith(("source_file", "row_no"))
                   else F.col(c.split()[0]) for c in STORED_SCHEMA.split(", ")]
        _write_batch(shifts.select(*columns), out, -1)
        write_last_id(shifts, -1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = _held(typed_uploads_for_stream(_spread(batch), rules))
        bad = t.filter(F.col("rule").isNotNull()).select("source_file").distinct()
        good = t.join(bad, "source_file", "left_anti")
        seen = _read_state(spark, out, STORED_SCHEMA, batch_id, months_of(good))
        last = spark.read.schema("entry_id bigint, batch_id bigint").parquet(ids).filter(F.col("batch_id") < batch_id)
        first = _held(_first_arrivals(good, seen))
        new = with_new_ids(first, last, "entry_id", [F.col(c) for c in ORDER])
        _write_batch(new.select(*[c.split()[0] for c in STORED_SCHEMA.split(", ")]), out, batch_id)
        written = _written(spark, out, STORED_SCHEMA).filter(F.col("batch_id") == batch_id)
        write_last_id(written.select("entry_id").union(last.select("entry_id")), batch_id)
        first.unpersist()
        t.unpersist()

    run_stream(spark, source_dir, state_dir, handle, **kw)
    return _written(spark, out, STORED_SCHEMA).filter(F.col("batch_id") >= 0).select("source_file", "row_no", *SHIFT_FIELDS)


ROW_SCHEMA_COLS = [c.split()[0] for c in ROW_SCHEMA.split(", ")]


def _counted_rows(spark, source_dir, state_dir, rules, on_new=None, **kw) -> str:
    """Keeps every valid row at the first arrival of its key (rows of
    invalid files still count individually) under ``state_dir/counted``."""
    out = f"{state_dir.rstrip('/')}/counted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        t = _held(typed_uploads_for_stream(_spread(batch), rules).filter(F.col("rule").isNull()))
        seen = _read_state(spark, out, ROW_SCHEMA, batch_id, months_of(t, whole_weeks=on_new is not None))
        new = _first_arrivals(t, seen).select(*ROW_SCHEMA_COLS)
        _write_batch(new, out, batch_id)
        if on_new is not None:
            on_new(_written(spark, out, ROW_SCHEMA).filter(F.col("batch_id") == batch_id), seen, batch_id)
        t.unpersist()

    run_stream(spark, source_dir, state_dir, handle, **kw)
    return out


def streaming_weekly_hours(spark: SparkSession, source_dir: str, state_dir: str,
                           rules: Rules = DEFAULT_RULES, **kw) -> DataFrame:
    """Weekly paid hours and shift counts per worker from arriving rows of
    any age; a repeated key counts once, at its first arrival."""
    out = _counted_rows(spark, source_dir, state_dir, rules, **kw)
    rows = _written(spark, out, ROW_SCHEMA)
    return (rows.groupBy("worker_id", T.week_start("date").alias("week_start"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("shifts"),
                     T.hours(F.sum("paid_minutes")).alias("hours")))


ALERT_SCHEMA = "worker_id string, week_start date, alert string, source_file string, row_no bigint, " \
               "received_at timestamp_ntz"


def streaming_overtime_alerts(spark: SparkSession, source_dir: str, state_dir: str,
                              rules: Rules = DEFAULT_RULES, **kw) -> DataFrame:
    """One alert per worker-week and level, raised by the row whose arrival
    takes the week's paid minutes to the warning level or to the cap."""
    alerts = f"{state_dir.rstrip('/')}/alerts"

    def on_new(new: DataFrame, seen: DataFrame, batch_id: int) -> None:
        ws = T.week_start("date")
        before = (seen.groupBy("worker_id", ws.alias("week_start"))
                      .agg(F.sum("paid_minutes").alias("_before")))
        # Running minutes per worker-week in arrival order, computed within
        # each arriving file and carried across files by a small per-file
        # total, so one busy worker-week never needs a single ordered task.
        week = ["worker_id", "week_start"]
        chunk = week + ["received_at", "source_file"]
        rows = new.withColumn("week_start", ws)
        w_in = Window.partitionBy(*chunk).orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
        rows = rows.withColumn("_in", F.sum("paid_minutes").over(w_in))
        totals = rows.groupBy(*chunk).agg(F.sum("paid_minutes").alias("_t"))
        w_ch = (Window.partitionBy(*week).orderBy("received_at", "source_file")
                      .rowsBetween(Window.unboundedPreceding, -1))
        totals = totals.withColumn("_off", F.coalesce(F.sum("_t").over(w_ch), F.lit(0))).drop("_t")
        rows = rows.join(totals, chunk).join(before, week, "left")
        rows = rows.withColumn("_cum", F.coalesce(F.col("_before"), F.lit(0)) + F.col("_off") + F.col("_in"))
        rows = rows.withColumn("_prev", F.col("_cum") - F.col("paid_minutes"))
        out = None
        for level, label in ((rules.warning_minutes, "Approaching overtime"), (rules.weekly_cap_minutes, "Overtime")):
            hit = rows.filter((F.col("_prev") < level) & (F.col("_cum") >= level)).select(
                "worker_id", "week_start", F.lit(label).alias("alert"), "source_file", "row_no", "received_at")
            out = hit if out is None else out.unionByName(hit)
        _write_batch(out, alerts, batch_id, "week_start")

    _counted_rows(spark, source_dir, state_dir, rules, on_new=on_new, **kw)
    return _written(spark, alerts, ALERT_SCHEMA).drop("batch_id", "month")


__all__ = ["stream_ingest", "stored_shifts", "streaming_weekly_hours", "streaming_overtime_alerts", "run_stream"]
