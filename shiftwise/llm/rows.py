"""Row numbers that stay the same however often a table is read."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.session import scratch_dir

#: Bits for a row's place in its file; the other bits name the file.
PLACE_BITS = 26


def saved(df: DataFrame, name: str) -> DataFrame:
    """The table written as Parquet under `spark.checkpoint.dir` and read from there; a checkpoint takes several times the space."""
    folder = scratch_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def number_rows(docs: DataFrame, row: str = "row", in_order: bool = False) -> DataFrame:
    """The table with a different number for each row.

    Ids may repeat or be missing, so decisions about rows are joined back by
    this number. A column of its name is replaced.

    A row of a Parquet table is numbered by its file and its place there, so
    nothing is copied. Where that can't tell all rows apart, or there are no
    files, the table is written once under `spark.checkpoint.dir` with its
    numbers and read from there. So it is with `in_order`, where numbers rise
    with the order of the table.
    """
    if not in_order and docs.inputFiles() and "_metadata" not in docs.columns:
        file = F.xxhash64("_metadata.file_path").bitwiseAND((1 << 63 - PLACE_BITS) - 1)
        try:
            numbered = docs.withColumn(row, F.shiftleft(file, PLACE_BITS) + F.col("_metadata.row_index"))
        except AnalysisException:  # rows of several tables, or of another format
            pass
        else:
            if numbered.groupBy(row).agg(F.count("*").alias("n")).where("n > 1").isEmpty():
                return numbered
    return saved(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
