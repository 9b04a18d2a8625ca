"""Plan helpers: global rank, checked broadcast, and the plans they give."""

from pyspark.sql import functions as F

from shiftwise.functions.distribute import broadcast_if_small, global_rank


def test_global_rank_is_a_permutation_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    ranked = global_rank(df, [F.col("k"), F.col("id").desc()], partitions=7).collect()
    ranks = sorted(r["rank"] for r in ranked)
    assert ranks == list(range(1, 5001))
    by_rank = [(-1, 0)] + [(r["k"], -r["id"]) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert all(by_rank[i] <= by_rank[i + 1] for i in range(1, len(by_rank) - 1))


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    big = spark.range(1000)
    plan_small = spark.range(100).join(broadcast_if_small(small, 50), "id")._jdf.queryExecution().toString()
    plan_big = spark.range(100).join(broadcast_if_small(big, 50), "id")._jdf.queryExecution().toString()
    assert "broadcast" in plan_small.lower()
    assert "ResolvedHint (strategy=broadcast)" not in plan_big


def test_bucketed_as_of_join_equals_broadcast(spark, data_dir):
    import os

    from shiftwise.operators.rates import markup_as_of, wage_as_of
    from shiftwise.sources.tables import load_table
    base = os.path.join(data_dir, "sf0.01")
    s, r, a, m = (load_table(spark, base, t) for t in ["shifts", "wage_rates", "agencies", "agency_markups"])
    s = s.select("entry_id", "worker_id", "agency", "date")
    small = wage_as_of(s, r).select("entry_id", "base_rate", "rate_source")
    big = wage_as_of(s, r, max_broadcast_rows=0).select("entry_id", "base_rate", "rate_source")
    assert big.count() == s.count()
    assert big.exceptAll(small).count() == 0 and small.exceptAll(big).count() == 0
    ms = markup_as_of(s, a, m).select("entry_id", "markup")
    mb = markup_as_of(s, a, m, max_broadcast_rows=0).select("entry_id", "markup")
    assert mb.count() == s.count() and mb.exceptAll(ms).count() == 0
    plan = wage_as_of(s, r, max_broadcast_rows=0)._jdf.queryExecution().executedPlan().toString()
    assert "_left_bucket" in plan


def test_chunked_row_number_equals_row_number(spark):
    from pyspark.sql import Window

    from shiftwise.functions.distribute import chunked_row_number
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("k"), F.date_add(F.lit("2024-01-01").cast("date"),
                                     (F.col("id") % 17).cast("int")).alias("d"), F.col("id").alias("t"))
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("d", "t")).cast("int"))
    chunked = chunked_row_number(df, ["k"], "d", "t", "n")
    assert plain.exceptAll(chunked.select(*plain.columns)).count() == 0
    assert chunked.count() == 3000
