"""The corpus pipeline: from documents to token files, stage by stage.

Each stage takes (spark, docs, base), where `base` is the folder of the other
tables, and returns the documents that go on. `run` writes every stage's
result and reads it back, so a lost executor costs one stage at most.

Null texts count as empty, repeated rows as copies of each other, and an empty
table stays empty. The stages keep all columns of the documents, but for the
last, whose rows tell where the tokens lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import decontamination, jobs, mixing, near_duplicates, quality_model, token_files
from shiftwise.llm.rows import number_rows
from shiftwise.session import scratch_dir


def send_few(spark: SparkSession) -> None:
    """Hand Python workers a thousand rows at a time: ten thousand long texts take hundreds of megabytes on either side."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    send_few(spark)
    scored = quality_model.score_quality(docs, jobs.table(spark, base, "labels"), score="quality_score")
    return scored.where("quality_score >= 0.7").drop("quality_score")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    send_few(spark)
    numbered = number_rows(docs)
    copies = near_duplicates.group_near_duplicates(numbered).where("not kept")
    return numbered.join(copies, "row", "left_anti").drop("row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages that make up a notable part of them."""
    send_few(spark)
    numbered = number_rows(docs)
    found = decontamination.find_benchmark(numbered, jobs.table(spark, base, "benchmark"), doc_id="row")
    hit = found.where("contaminated").select(F.col("doc_id").alias("row"))
    return numbered.join(hit, "row", "left_anti").drop("row")


def mix_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document once, and some again, so that languages near their shares."""
    mixed = mixing.mix(docs, jobs.languages_of_labelled(spark, docs, base), jobs.LANGUAGE_SHARES, least_rate=1.0)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Where each document's token ids lie in the written files."""
    send_few(spark)
    return token_files.read_tokens(token_files.write_tokens(docs, jobs.tokenizer_path()))


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents under `base`; the result of the last."""
    docs, folder = jobs.table(spark, base, "documents"), scratch_dir(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
