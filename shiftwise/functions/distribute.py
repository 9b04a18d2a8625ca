"""Helpers that keep plans distributed: checked broadcasts, as-of interval
joins and a global rank that never funnels a table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Largest side, in rows, that is ever broadcast on the strength of a count.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Marks ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the join
    stays a shuffle join, where adaptive execution splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def validity_intervals(df: DataFrame, keys: list[str], date_col: str, id_col: str,
                       from_col: str = "valid_from", to_col: str = "valid_to") -> DataFrame:
    """Turns dated rows into [valid_from, valid_to) per key.

    Rows are ordered by (date, id); valid_to is the next row's date, null for
    the last. A row followed by another on the same date gets an empty
    interval, so on a date tie the highest id is the one in force.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date_col), F.col(id_col))
    return (df.withColumn(from_col, F.col(date_col))
              .withColumn(to_col, F.lead(F.col(date_col)).over(w)))


def in_interval(date: Column, valid_from: Column, valid_to: Column) -> Column:
    return (date >= valid_from) & (valid_to.isNull() | (date < valid_to))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Adds a 1-based rank over the whole table in ``order`` (a total order).

    The table is range-partitioned on the order, sorted and numbered within
    each partition, and then checkpointed to the shared checkpoint folder, so
    the row counts per partition and the rows themselves come from one
    materialization (range bounds are sampled, and two evaluations could draw
    different bounds). A running count of the earlier partitions (one row per
    partition) is added. The table is shuffled once, and no step gathers it
    into one task.
    """
    from shiftwise.session import checkpoint_dir

    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Spark's increasing ids have the partition above these bits and the row's place in it below.
    place_bits = 33
    placed = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_place", F.monotonically_increasing_id()).checkpoint(eager=True)
                .withColumn("_part", F.shiftright("_place", place_bits)))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_place").bitwiseAND(F.lit((1 << place_bits) - 1)) + 1
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_offset") + local).cast("long"))
            .drop("_part", "_offset", "_place"))


# Rows per ordering chunk: ids are unique, so a chunk never holds more.
CHUNK_ROWS = 1 << 20


def number_kept_runs(df: DataFrame, key: str, date_col: str, id_col: str, value_col: str,
                     keep, out_col: str = "run_no", chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Numbers the runs of equal ``value_col`` in each key's (date, id) order.

    A run is a maximal sequence of consecutive rows with the same value (null
    equals null). Runs whose value fails ``keep(value)`` get no number but
    still separate their neighbours. Each row of a kept run gets the run's
    1-based number in ``out_col``; other rows get null.

    The order is cut into chunks of (key, date, id bucket), so no task holds
    more than one chunk of a key, however many rows the key has. Each chunk
    is numbered locally; a per-chunk summary (first and last value, local
    count), which is small, carries the running count across chunks.
    """
    chunk = [key, date_col, "_bucket"]
    x = df.withColumn("_bucket", F.floor(F.col(id_col) / F.lit(chunk_rows)))
    w_in = Window.partitionBy(*chunk).orderBy(id_col)
    val = F.struct(F.col(value_col).alias("v"))
    x = x.withColumn("_prev", F.lag(val).over(w_in))
    local_start = (F.col("_prev").isNotNull()
                   & ~F.col(value_col).eqNullSafe(F.col("_prev").getField("v"))
                   & keep(F.col(value_col)))
    x = (x.withColumn("_ks", F.coalesce(local_start, F.lit(False)).cast("long"))
          .withColumn("_cum", F.sum("_ks").over(w_in.rowsBetween(Window.unboundedPreceding, 0))))
    summary = x.groupBy(*chunk).agg(F.min_by(val, F.col(id_col)).alias("_first"),
                                    F.max_by(val, F.col(id_col)).alias("_last"),
                                    F.sum("_ks").alias("_local"))
    w_ch = Window.partitionBy(key).orderBy(date_col, "_bucket")
    prev_last = F.lag("_last").over(w_ch)
    summary = summary.withColumn("_prev_last", prev_last)
    first_v = F.col("_first").getField("v")
    first_start = ((F.col("_prev_last").isNull()
                    | ~first_v.eqNullSafe(F.col("_prev_last").getField("v")))
                   & F.coalesce(keep(first_v), F.lit(False)))
    summary = (summary.withColumn("_fs", first_start.cast("long"))
                      .withColumn("_tot", F.col("_fs") + F.col("_local"))
                      .withColumn("_off", F.coalesce(
                          F.sum("_tot").over(w_ch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                      .select(*chunk, "_fs", "_off"))
    x = x.join(summary, chunk)
    run_no = F.when(F.coalesce(keep(F.col(value_col)), F.lit(False)),
                    F.col("_off") + F.col("_fs") + F.col("_cum"))
    return x.withColumn(out_col, run_no).drop("_bucket", "_prev", "_ks", "_cum", "_fs", "_off")


# Column with the ``month_index`` of a row's date, for rows dealt out by key and month.
MONTH_NO = "_month_no"


def month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def as_of_join(left: DataFrame, intervals: DataFrame, left_key: str, right_key: str, date_col: str,
               from_col: str, to_col: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join of rows to the interval [from, to) of the same key holding
    their date. Intervals of one key must not overlap, so a row finds at
    most one and the row count never changes.

    Small interval tables (checked by row count) are broadcast. Larger ones
    are joined on (key, month): each interval is repeated for every month it
    covers (open intervals up to the last month of the left side), so the
    rows of one very large key are spread over its months instead of landing
    in one task; adaptive execution can split those further. Rows that lie by
    key and ``MONTH_NO`` already stay where they are.
    """
    cond = (F.col(left_key) == F.col(right_key)) & in_interval(F.col(date_col), F.col(from_col), F.col(to_col))
    if intervals.limit(max_rows + 1).count() <= max_rows:
        return left.join(F.broadcast(intervals), cond, "left")
    last = left.agg(F.max(F.col(date_col)).alias("_last_date"))
    iv = intervals.filter(F.col(to_col).isNull() | (F.col(to_col) > F.col(from_col)))
    end = F.coalesce(F.date_sub(F.col(to_col), 1), F.greatest(F.col("_last_date"), F.col(from_col)))
    iv = (iv.crossJoin(F.broadcast(last))
            .withColumn("_bucket", F.explode(F.sequence(month_index(F.col(from_col)), month_index(end))))
            .drop("_last_date"))
    month = F.col(MONTH_NO) if MONTH_NO in left.columns else month_index(F.col(date_col))
    bucketed = left.withColumn("_left_bucket", month)
    return (bucketed.join(iv, cond & (F.col("_left_bucket") == F.col("_bucket")), "left")
                    .drop("_left_bucket", "_bucket"))


def chunked_row_number(df: DataFrame, keys: list[str], date_col: str, tie_col: str,
                       out_col: str = "row_no") -> DataFrame:
    """row_number() over ``keys`` ordered by (date, tie), without putting a
    key's rows in one task: rows are numbered within each (keys, date), and
    a running count over the key's dates (at most one row per calendar day)
    supplies the offset."""
    chunk = keys + [date_col]
    local = df.withColumn("_rn_local", F.row_number().over(Window.partitionBy(*chunk).orderBy(tie_col)))
    per_date = df.groupBy(*chunk).agg(F.count(F.lit(1)).alias("_rn_n"))
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.withColumn("_rn_off", F.coalesce(F.sum("_rn_n").over(w), F.lit(0))).drop("_rn_n")
    return (local.join(offsets, chunk)
                 .withColumn(out_col, (F.col("_rn_off") + F.col("_rn_local")).cast("int"))
                 .drop("_rn_local", "_rn_off"))
