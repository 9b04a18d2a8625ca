"""Several stored tables saved as one, large ones by month.

Each save writes its tables to new folders and then adds one small file to the
manifest, which names them all. Readers take the tables of the latest entry, so
a save that stops half-way changes nothing for them.

A table kept by month has a folder for each month of a save. A save writes the
months that it changes; the manifest goes on naming the old folders of others.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from shiftwise.functions import time as T

MANIFEST = "version long, table_name string, month string, path string"
NO_MONTH = "none"


class ByMonth(NamedTuple):
    """Rows of a table kept by month, with their ``month``. They take the place
    of all rows in the ``rewritten`` months and join those of other months."""
    rows: DataFrame
    rewritten: Collection[str] = ()


def with_month(rows: DataFrame, date: str = "date") -> DataFrame:
    """Adds the ``month`` that rows are kept by; those without a date have one of their own."""
    return rows.withColumn("month", F.coalesce(T.month_label(date), F.lit(NO_MONTH)))


def months_in(rows: DataFrame) -> list[str]:
    return [r["month"] for r in rows.select("month").distinct().collect()]


def _latest(spark: SparkSession, folder: str) -> tuple[int, dict[str, dict[str, str | None]]]:
    """The latest version and the month of each path of its tables; 0 and none before the first save."""
    try:
        entries = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
        parts = F.collect_list(F.struct("table_name", "path", "month"))
        row = entries.groupBy("version").agg(parts.alias("parts")).orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    tables: dict[str, dict[str, str | None]] = {}
    for name, path, month in row["parts"] if row else ():
        tables.setdefault(name, {})[path] = month
    return (row["version"] if row else 0), tables


def saved_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables as last saved under ``folder``, by name; none before the first save.

    Those kept by month have a ``month``; a filter on it leaves the files of other months unread."""
    return {name: spark.read.option("basePath", f"{folder}/{name}").parquet(*paths).drop("save")
            if any(paths.values()) else spark.read.parquet(*paths)
            for name, paths in _latest(spark, folder)[1].items()}


def _write_months(table: ByMonth, path: str, stored: dict[str, str | None]) -> dict[str, str | None]:
    """Writes the rows and returns all folders that the table has then."""
    rows = table.rows
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
    written = months_in(rows.sparkSession.read.schema(rows.schema).parquet(path))
    parts = {old: month for old, month in stored.items() if month not in table.rewritten}
    parts |= {f"{path}/month={month}": month for month in written}
    if not parts:  # a table without rows still has columns
        parts = {f"{path}/month={NO_MONTH}": NO_MONTH}
        rows.drop("month").limit(0).write.parquet(*parts)
    return parts


def save_tables(tables: dict[str, DataFrame | ByMonth], folder: str) -> dict[str, DataFrame]:
    """Saves all ``tables`` or, if it fails, none. Other tables saved earlier
    under ``folder`` stay as they are. Returns the tables read back.

    One save at a time: the later of two that overlap hides the other's tables."""
    first = next(iter(tables.values()))
    spark = (first.rows if isinstance(first, ByMonth) else first).sparkSession
    version, stored = _latest(spark, folder)
    version += 1
    for name, table in tables.items():
        save = f"{version}-{uuid.uuid4().hex}"  # a failed save may have used the version
        if isinstance(table, ByMonth):
            stored[name] = _write_months(table, f"{folder}/{name}/save={save}", stored.get(name, {}))
        else:
            stored[name] = {f"{folder}/{name}/{save}": None}
            table.write.parquet(*stored[name])
    entries = spark.createDataFrame([(version, name, month, path) for name, paths in stored.items()
                                     for path, month in paths.items()], MANIFEST)
    entries.coalesce(1).write.mode("append").parquet(f"{folder}/manifest")
    return saved_tables(spark, folder)


def kept_by_month(table: DataFrame, name: str, folder: str) -> DataFrame:
    """The table as saved by month under ``folder``; the first use copies ``table`` there."""
    saved = saved_tables(table.sparkSession, folder)
    return saved[name] if name in saved else save_tables({name: ByMonth(with_month(table))}, folder)[name]


__all__ = ["ByMonth", "kept_by_month", "months_in", "save_tables", "saved_tables", "with_month"]
