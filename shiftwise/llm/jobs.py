"""Corpus jobs: each takes the session and the folder of the tables, applies an
operator to a whole table and returns one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm import (
    decontamination, licences, line_dedup, mixing, near_duplicates, page_text, quality_model, quality_rules,
    source_divergence, token_files, toxicity, vector_search)
from shiftwise.llm.rows import number_rows


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def judge_documents(spark: SparkSession, base: str) -> DataFrame:
    """Counts of words, symbols and repeats per document, and whether the line rules keep it."""
    return quality_rules.clean_lines(table(spark, base, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's token ids lie in the written files, with their checksum."""
    return token_files.read_tokens(token_files.write_tokens(table(spark, base, "documents"), tokenizer_path()))


def find_benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that stand in benchmark items, and a digest of those items."""
    found = decontamination.find_benchmark(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def fold(parts: int) -> Column:
    """A document's fold, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def score_document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of each document, learned from the labels of three folds in four."""
    scored = quality_model.score_quality(
        table(spark, base, "documents"), table(spark, base, "labels").where(fold(4) != 2))
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four folds in five."""
    scored = toxicity.score_toxicity(
        table(spark, base, "documents"), table(spark, base, "labels").where(fold(5) != 0))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def extract_pages(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(table(spark, base, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return licences.find_licences(table(spark, base, "documents"), licences.known_licences(spark))


def group_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates of each document, by the smallest id in it."""
    docs = number_rows(table(spark, base, "documents").select("doc_id", "text"))
    groups = near_duplicates.group_near_duplicates(docs).join(docs.select("row", "doc_id"), "row")
    names = groups.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n_documents"))
    names = names.checkpoint()  # so that the join can split a large group
    return groups.join(names, "group").select("doc_id", "class_id", "n_documents", "n_confirmed", "kept")


def drop_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """The documents without later copies of passages of whole lines."""
    return line_dedup.drop_repeated_runs(table(spark, base, "documents").select("doc_id", "text"))


#: Shares of all tokens that each language should have.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def languages_of_labelled(spark: SparkSession, docs: DataFrame, base: str, most: int = 5000) -> DataFrame:
    """Texts of labelled documents with their language, `most` ids at most."""
    ids = table(spark, base, "labels").select("doc_id").dropna().distinct().orderBy(F.xxhash64("doc_id")).limit(most)
    return docs.join(F.broadcast(ids), "doc_id").select("text", F.col("lang").alias("domain"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How often to use each document so that languages get their shares."""
    docs = table(spark, base, "documents")
    mixed = mixing.mix(docs, languages_of_labelled(spark, docs, base), LANGUAGE_SHARES)
    return mixed.select("doc_id", "source", "n_tokens", "posteriors", "rate", "copies")


def compare_document_sources(spark: SparkSession, base: str) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words."""
    return source_divergence.compare_sources(table(spark, base, "documents"))


def find_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return vector_search.find_nearest(vectors, vectors.where("id % 100 = 0"), k=10)
