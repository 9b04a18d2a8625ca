"""CSV sources and sinks: uploaded timesheet files, exports and snapshots."""

from __future__ import annotations

import csv
import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

REQUIRED_COLUMNS = ["worker_id", "date", "time_in", "time_out", "agency", "position"]


def _name(path: Column) -> Column:
    """A file's path as given: the reader's file paths are percent-encoded."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def file_headers(spark: SparkSession, root: str, pattern: str) -> dict[str, list[str]]:
    """The files under ``root`` by their first line. Files are listed on the
    driver, as any reader does; their rows are not."""
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(root)
                  .select(_name(F.col("_metadata.file_path")).alias("path"), "value",
                          F.monotonically_increasing_id().alias("id")))
    found: dict[str, list[str]] = {}
    for row in lines.groupBy("path").agg(F.min_by("value", "id").alias("header")).collect():
        found.setdefault(row["header"].lstrip("\ufeff"), []).append(row["path"])
    return found


def read_timesheets(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Reads every UTF-8 CSV file with a header under ``root`` as strings.

    Files may differ in their columns: each is read by its own header, extra
    columns pass through and columns that a file lacks are null, as are empty
    cells. A file without a required column fails the read with the names of
    all that are missing. ``source_file`` is the file's path relative to
    ``root``. Each file is parsed whole by one task (a cell may hold line
    breaks), and ``row_no`` numbers its records, the first data line as 2.
    """
    root = root.rstrip("/")
    files = file_headers(spark, root, pattern)
    headers = {header: next(csv.reader([header])) for header in files}
    missing = [c for c in REQUIRED_COLUMNS if any(c not in columns for columns in headers.values())]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
    out = None
    for header, columns in headers.items():
        schema = StructType([StructField(c, StringType()) for c in columns])
        df = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"')
                   .csv(files[header])
                   .select("*", _name(F.col("_metadata.file_path")).alias("_path"),
                           F.monotonically_increasing_id().alias("_seq")))
        first = df.groupBy("_path").agg(F.min("_seq").alias("_first"))
        df = df.join(first, "_path").select(
            F.regexp_replace("_path", rf"^.*?{re.escape(root.split(':')[-1].lstrip('/'))}/", "").alias("source_file"),
            (F.col("_seq") - F.col("_first") + 2).cast("bigint").alias("row_no"),
            *[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in columns])
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    if out is None:
        raise ValueError(f"No {pattern} file under {root}")
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a new CSV folder with a header that keeps blanks and quotes; nulls are empty cells."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"').option("emptyValue", "")
       .option("nullValue", "").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


EXPORTED = ["worker_id", "date", "time_in", "time_out", "lunch_minutes", "agency"]


def timesheet_export_rows(shifts: DataFrame) -> DataFrame:
    """The cells of each shift's line: dates YYYY-MM-DD, times HH:MM."""
    def hhmm(m):
        return F.format_string("%02d:%02d", F.floor(F.col(m) / 60).cast("int"), (F.col(m) % 60).cast("int"))
    return shifts.select(
        "worker_id", F.date_format("date", "yyyy-MM-dd").alias("date"), hhmm("in_minute").alias("time_in"),
        hhmm("out_minute").alias("time_out"), F.col("lunch_minutes").cast("string").alias("lunch_minutes"), "agency")


def export_timesheets(shifts: DataFrame, path: str) -> DataFrame:
    """Writes every shift, unfiltered, as a CSV folder with a header and no
    id column. Returns the lines read back from it, empty cells as null."""
    write_csv(timesheet_export_rows(shifts), path)
    schema = StructType([StructField(c, StringType()) for c in EXPORTED])
    # cells may hold line breaks, so each file is parsed whole
    lines = (shifts.sparkSession.read.schema(schema).option("header", True).option("multiLine", True)
                   .option("escape", '"').csv(path))
    return lines.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in EXPORTED])


def snapshot_tables(tables: dict[str, DataFrame], path: str, stamp: str) -> DataFrame:
    """Writes one CSV folder per non-empty table, named ``{table}_{stamp}``,
    never over an existing one, and returns the manifest (table_name,
    row_count, stamp). Shifts are written with dates and HH:MM times."""
    spark = next(iter(tables.values())).sparkSession
    written = []
    for name, df in tables.items():
        out = df
        if name == "shifts":
            out = timesheet_export_rows(df)
        n = df.count()
        if n == 0:
            continue
        write_csv(out, f"{path.rstrip('/')}/{name}_{stamp}")
        written.append((name, n, stamp))
    return spark.createDataFrame(written, "table_name string, row_count bigint, stamp string")


__all__ = ["read_timesheets", "export_timesheets", "snapshot_tables", "timesheet_export_rows"]
