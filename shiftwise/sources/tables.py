"""Stored tables: their declared schemas and a projected, typed loader.

Tables are Parquet folders or files named after the table under one base
path. Loading selects the declared columns by name and casts them, so extra
columns or another column order do not matter; a missing column or a value
that cannot be cast fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

# Declared columns and Spark types of every stored table.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "shifts": [("entry_id", "bigint"), ("worker_id", "string"), ("date", "date"),
               ("in_minute", "int"), ("out_minute", "int"), ("lunch_minutes", "int"),
               ("agency", "string"), ("position", "string")],
    "workers": [("worker_id", "string"), ("name", "string"), ("is_active", "boolean")],
    "wage_rates": [("rate_id", "bigint"), ("worker_id", "string"), ("base_rate", "decimal(8,2)"),
                   ("role", "string"), ("agency", "string"), ("markup", "decimal(6,4)"),
                   ("effective_date", "date")],
    "agencies": [("agency_id", "bigint"), ("name", "string")],
    "agency_markups": [("markup_id", "bigint"), ("agency_id", "bigint"),
                       ("markup", "decimal(6,4)"), ("effective_date", "date")],
    "timesheet_uploads": [("worker_id", "string"), ("date", "string"), ("time_in", "string"),
                          ("time_out", "string"), ("lunch_minutes", "string"), ("agency", "string"),
                          ("position", "string"), ("note", "string"), ("source_file", "string"),
                          ("row_no", "bigint"), ("received_at", "timestamp_ntz")],
    "wage_requests": [("request_id", "bigint"), ("worker_id", "string"), ("position", "string"),
                      ("agency", "string"), ("name", "string"), ("effective_date", "date"),
                      ("base_rate_override", "decimal(8,2)"), ("requested_at", "timestamp_ntz")],
    "entry_corrections": [("correction_id", "bigint"), ("entry_id", "bigint"), ("worker_id", "string"),
                          ("date", "string"), ("time_in", "string"), ("time_out", "string"),
                          ("lunch_minutes", "string"), ("submitted_at", "timestamp_ntz")],
    "rate_changes": [("change_id", "bigint"), ("action", "string"), ("rate_id", "bigint"),
                     ("worker_id", "string"), ("base_rate", "string"), ("role", "string"),
                     ("agency", "string"), ("effective_date", "string"),
                     ("submitted_at", "timestamp_ntz")],
    "markup_changes": [("change_id", "bigint"), ("action", "string"), ("markup_id", "bigint"),
                       ("agency_id", "bigint"), ("markup", "string"), ("effective_date", "string"),
                       ("submitted_at", "timestamp_ntz")],
    "worker_changes": [("change_id", "bigint"), ("worker_id", "string"), ("action", "string"),
                       ("name", "string"), ("submitted_at", "timestamp_ntz")],
}

# The five tables of the stored model, as reported by load_tables.
STORED_TABLES = ["shifts", "workers", "wage_rates", "agencies", "agency_markups"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def project(df: DataFrame, name: str) -> DataFrame:
    """Selects and casts the declared columns of table ``name``.

    A missing column raises; under ANSI mode a value that cannot be cast
    raises when the data is read.
    """
    declared = SCHEMAS[name]
    missing = [c for c, _ in declared if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks declared columns: {', '.join(missing)}")
    types = dict(df.dtypes)
    for c, t in declared:
        # only a column of another type is looked at; a count alone would never cast it
        if types[c] != t and df.filter(
                F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()).head(1):
            raise ValueError(f"table {name}: a value of column {c} cannot be cast to {t}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in declared])


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Full scan of a stored table, projected to its declared schema."""
    return project(spark.read.parquet(table_path(base, name)), name)


def load_tables(spark: SparkSession, base: str, names=None) -> dict[str, DataFrame]:
    return {n: load_table(spark, base, n) for n in (names or STORED_TABLES)}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count (repeats included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def counts_with_total(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the given tables plus a 'total' row with their sum."""
    counts = table_row_counts(tables)
    total = counts.agg(F.sum("row_count").cast("bigint").alias("row_count")) \
                  .select(F.lit("total").alias("table_name"), "row_count")
    return counts.unionByName(total)
