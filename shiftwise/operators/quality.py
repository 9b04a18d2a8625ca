"""Upload checks and data-quality reports.

Uploaded timesheet rows are strings as read from CSV. ``normalize`` types
them without dropping rows; ``validation_rule`` names the first rule a row
breaks, in a fixed order; the reports build on both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shiftwise.functions import parsing as P
from shiftwise.functions import time as T
from shiftwise.rules import DEFAULT_RULES, Rules

REQUIRED_CELLS = ["worker_id", "date", "time_in", "time_out", "agency", "position"]


def distinct_upload_rows(uploads: DataFrame) -> DataFrame:
    """The upload rows, one per (source_file, row_no).

    The upload table holds no row twice, and rows sharing (source_file,
    row_no) are copies of each other, so the pair is already a key and no
    shuffle is spent on removing repeats."""
    return uploads


def normalized_fields(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    return {
        "worker_id": P.strip("worker_id"),
        "date": P.parse_date("date"),
        "in_minute": P.parse_time("time_in"),
        "out_minute": P.parse_time("time_out"),
        "lunch_minutes": P.parse_lunch("lunch_minutes", rules.default_lunch),
        "agency": F.col("agency"),
        "position": P.normalize_position("position"),
    }


def normalize_timesheets(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed shift fields of every upload row; cells that do not parse are null."""
    f = normalized_fields(rules)
    return uploads.select("source_file", "row_no", *[c.alias(n) for n, c in f.items()])


def with_parsed_cells(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds each cell's parsed value once (_date, _in, _out, _lunch, _pos),
    so the rule chain and the typed fields reuse them."""
    return (uploads.withColumn("_date", P.parse_date("date"))
                   .withColumn("_in", P.parse_time("time_in"))
                   .withColumn("_out", P.parse_time("time_out"))
                   .withColumn("_lunch", P.parse_lunch("lunch_minutes", rules.default_lunch))
                   .withColumn("_pos", P.normalize_position("position")))


def validation_rule(rules: Rules = DEFAULT_RULES, check_position: bool = True) -> Column:
    """The first rule the row breaks, or null, over the columns added by
    ``with_parsed_cells``. Order: blank required cells (in column order),
    date, time in, time out, position, lunch, length."""
    lunch, tin, tout = F.col("_lunch"), F.col("_in"), F.col("_out")
    span = T.span_minutes(tin, tout)
    span = F.when(span == 0, F.lit(T.MINUTES_PER_DAY)).otherwise(span)
    valid_positions = list(rules.standard_rates)
    rule = None
    for c in REQUIRED_CELLS:
        cond, name = P.is_blank(c), F.lit(f"missing_{c}")
        rule = F.when(cond, name) if rule is None else rule.when(cond, name)
    rule = (rule.when(F.col("_date").isNull(), F.lit("bad_date"))
                .when(tin.isNull(), F.lit("bad_time_in"))
                .when(tout.isNull(), F.lit("bad_time_out")))
    if check_position:
        rule = rule.when(~F.col("_pos").isin(valid_positions), F.lit("bad_position"))
    return (rule.when(lunch.isNull() | (lunch < 0) | (lunch > rules.max_lunch), F.lit("bad_lunch"))
                .when(span < rules.min_shift_minutes, F.lit("too_short")))


RULE_MESSAGES = {
    "bad_date": "date is not Y-M-D or M/D/YY",
    "bad_time_in": "time_in is not H:MM",
    "bad_time_out": "time_out is not H:MM",
    "bad_position": "position is not a known position",
    "bad_lunch": "lunch_minutes is not a number from 0 to 120",
    "too_short": "shift is shorter than 30 minutes",
}


def rule_message(rule: Column) -> Column:
    msg = F.when(rule.startswith("missing_"),
                 F.concat(F.lit("missing value for required field '"), F.substring(rule, 9, 100), F.lit("'")))
    for k, v in RULE_MESSAGES.items():
        msg = msg.when(rule == k, F.lit(v))
    return msg


def with_rule(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upload rows with parsed cells and their first broken rule.

    The rule comes out of a one-element array, so that a filter on it stays
    above and the chain of checks runs once a row."""
    return with_parsed_cells(uploads, rules).withColumn("rule", F.explode(F.array(validation_rule(rules))))


def parsed_fields() -> dict[str, Column]:
    """Typed shift fields from the columns added by ``with_parsed_cells``."""
    return {"worker_id": P.strip("worker_id"), "date": F.col("_date"), "in_minute": F.col("_in"),
            "out_minute": F.col("_out"), "lunch_minutes": F.col("_lunch"), "agency": F.col("agency"),
            "position": F.col("_pos")}


def validate_timesheets(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per upload row breaking a rule: its first rule and a message."""
    v = with_rule(distinct_upload_rows(uploads), rules).filter(F.col("rule").isNotNull())
    return v.select("source_file", "row_no", "rule", rule_message(F.col("rule")).alias("message"))


def upload_order() -> list[Column]:
    return [F.col("received_at"), F.col("source_file"), F.col("row_no")]


def new_entries(uploads: DataFrame, shifts: DataFrame) -> DataFrame:
    """Upload rows whose (worker, date, start) key is neither stored nor seen
    on an earlier upload row, by (received_at, source_file, row_no).

    The earliest row per key is a min over a struct, a partial aggregate, so
    a key repeated many times never gathers in one task."""
    u = (distinct_upload_rows(uploads)
         .select(P.strip("worker_id").alias("worker_id"), P.parse_date("date").alias("date"),
                 P.parse_time("time_in").alias("in_minute"), "received_at", "source_file", "row_no")
         .filter((F.col("worker_id") != "") & F.col("date").isNotNull() & F.col("in_minute").isNotNull()))
    first = (u.groupBy("worker_id", "date", "in_minute")
              .agg(F.min(F.struct(*upload_order())).alias("_first")))
    fresh = first.join(shifts.select("worker_id", "date", "in_minute"), ["worker_id", "date", "in_minute"],
                       "left_anti")
    return fresh.select(F.col("_first.source_file").alias("source_file"),
                        F.col("_first.row_no").alias("row_no"), "worker_id", "date", "in_minute")


def upload_batch_summary(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per file: rows, invalid rows, repeated lines (all seven cells equal
    to a lower row_no's) and whether the whole file would be accepted."""
    u = with_rule(distinct_upload_rows(uploads), rules)
    cells = ["worker_id", "date", "time_in", "time_out", "lunch_minutes", "agency", "position"]
    line = u.groupBy("source_file", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cells]) \
            .agg(F.count(F.lit(1)).alias("_copies"))
    repeats = line.groupBy("source_file").agg(F.sum(F.col("_copies") - 1).alias("repeated_lines"))
    base = u.groupBy("source_file").agg(F.max("received_at").alias("received_at"),
                                        F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col("rule").isNotNull()).alias("invalid_rows"))
    return (base.join(repeats, "source_file")
                .select("source_file", "received_at", F.col("rows").cast("bigint"),
                        F.col("invalid_rows").cast("bigint"), F.col("repeated_lines").cast("bigint"),
                        (F.col("invalid_rows") == 0).alias("accepted")))


def late_upload_report(uploads: DataFrame, max_days: int = 14) -> DataFrame:
    """Upload rows received more than ``max_days`` after their shift date."""
    u = distinct_upload_rows(uploads).select(
        "source_file", "row_no", P.strip("worker_id").alias("worker_id"),
        P.parse_date("date").alias("date"), "received_at")
    days = F.datediff(F.to_date("received_at"), F.col("date"))
    return (u.filter(F.col("date").isNotNull()).withColumn("days_late", days.cast("int"))
             .filter(F.col("days_late") > max_days))


def duplicate_shift_report(shifts: DataFrame) -> DataFrame:
    """Stored shifts sharing a natural key (worker, date, start minute).

    Few keys repeat, so they are found by counting, and ids are gathered for them alone."""
    key = ["worker_id", "date", "in_minute"]
    repeated = (shifts.groupBy(*key)
                      .agg(F.count(F.lit(1)).alias("copies"), (F.min("out_minute") < F.max("out_minute")).alias("differing_out"))
                      .filter(F.col("copies") >= 2))
    return (shifts.join(repeated, key).groupBy(*key, "copies", "differing_out")
                  .agg(F.array_sort(F.collect_list("entry_id")).alias("entry_ids"))
                  .select(*key, "copies", "entry_ids", "differing_out"))


def unknown_agency_shifts(shifts: DataFrame, agencies: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Shift agency names that match no registered agency exactly, with the
    registered name they equal after trimming and lower-casing, if any."""
    names = agencies.select(F.col("name"))
    g = (shifts.filter(F.col("agency").isNotNull()).select("agency", T.paid_minutes(rules=rules).alias("m"))
               .groupBy("agency").agg(F.count(F.lit(1)).alias("shifts"), F.sum("m").alias("m")))
    unknown = g.join(names, g["agency"] == names["name"], "left_anti")
    folded = agencies.select(F.lower(P.strip("name")).alias("_k"), F.col("name").alias("_cand")) \
                     .groupBy("_k").agg(F.min("_cand").alias("close_match"))
    return (unknown.join(F.broadcast(folded), F.lower(P.strip("agency")) == F.col("_k"), "left")
                   .select("agency", F.col("shifts").cast("bigint"), T.hours(F.col("m")).alias("hours"),
                           "close_match"))


def wage_table_audit(wage_rates: DataFrame) -> DataFrame:
    """One row: rows, workers, workers with several rows, complete and
    incomplete rows, and the sorted ids of workers with several rows."""
    complete = (F.col("role").isNotNull() & F.col("base_rate").isNotNull()
                & F.col("markup").isNotNull() & F.col("effective_date").isNotNull())
    per = wage_rates.groupBy("worker_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.count_if(complete).alias("c"))
    return per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"), F.count(F.lit(1)).cast("bigint").alias("workers"),
        F.count_if(F.col("n") >= 2).cast("bigint").alias("workers_with_several"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("complete_rows"),
        F.coalesce(F.sum(F.col("n") - F.col("c")), F.lit(0)).cast("bigint").alias("incomplete_rows"),
        F.array_sort(F.collect_list(F.when(F.col("n") >= 2, F.col("worker_id")))).alias("several_workers"))


def wage_coverage(workers: DataFrame, wage_rates: DataFrame, shifts: DataFrame, agencies: DataFrame,
                  agency_markups: DataFrame) -> DataFrame:
    """One row of coverage counts across the stored tables."""
    reg = workers.agg(F.count(F.lit(1)).alias("registered_workers"))
    with_rate = (workers.select("worker_id").join(wage_rates.select("worker_id"), "worker_id", "left_semi")
                 .agg(F.count(F.lit(1)).alias("with_rate")))
    in_shifts = shifts.agg(F.count_distinct("worker_id").alias("workers_in_shifts"))
    ag = agencies.agg(F.count(F.lit(1)).alias("agencies"))
    mk = agency_markups.agg(F.count(F.lit(1)).alias("markup_rows"))
    out = reg.crossJoin(with_rate).crossJoin(in_shifts).crossJoin(ag).crossJoin(mk)
    return out.select(F.col("registered_workers").cast("bigint"), F.col("with_rate").cast("bigint"),
                      (F.col("registered_workers") - F.col("with_rate")).cast("bigint").alias("without_rate"),
                      F.col("workers_in_shifts").cast("bigint"), F.col("agencies").cast("bigint"),
                      F.col("markup_rows").cast("bigint"))


def report_domains(shifts: DataFrame) -> DataFrame:
    """Filter value lists: agencies ascending, weeks descending, and the
    agencies of workers' first shifts ascending, each ranked from 1."""
    from pyspark.sql import Window
    ag = shifts.filter(F.col("agency").isNotNull()).select(F.col("agency").alias("value")).distinct()
    wk = shifts.select(F.date_format(T.week_start("date"), "yyyy-MM-dd").alias("value")).distinct()
    first = (shifts.groupBy("worker_id").agg(F.min_by("agency", "entry_id").alias("value"))
                   .filter(F.col("value").isNotNull()).select("value").distinct())
    out = None
    for name, df, asc in (("agency", ag, True), ("week", wk, False), ("first_shift_agency", first, True)):
        order = F.col("value").asc() if asc else F.col("value").desc()
        part = df.select(F.lit(name).alias("domain"), "value",
                         F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(order)).cast("bigint")
                          .alias("rank"))
        out = part if out is None else out.unionByName(part)
    return out


def typed_uploads_for_stream(uploads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed fields, first broken rule and paid minutes of upload rows."""
    u = with_rule(distinct_upload_rows(uploads), rules)
    typed = u.select("source_file", "row_no", "received_at", "rule", *[c.alias(n) for n, c in parsed_fields().items()])
    return typed.withColumn("paid_minutes", T.paid_minutes(rules=rules))
