"""How much the sources of a language differ in their words, and by which words.

Every source of a language is compared with every other over the language's
common terms. The work is cut along three axes: a task owns the cell of two
blocks of sources and one block of terms, to which the counts of both blocks
are copied. It sums the divergence of each of its pairs over its terms; the
sums of all blocks of terms are then added up. So no task holds all terms of a
source or all sources of a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.llm.text_arrays import LOWER, Texts, find_words, slices, span_hasher, texts_of
from shiftwise.session import scratch_dir

#: A share of 1 in whole numbers, so that sums don't depend on their order.
SCALE = 1_000_000_000

#: ASCII letters, and every byte of a non-ASCII character.
LETTERS = np.zeros(256, bool)
for _low, _high in ((0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    LETTERS[_low:_high] = True


def count_slice(part: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each term in each (lang, source) of a few texts."""
    texts = texts_of(part["text"])
    texts = Texts(LOWER[texts.data], texts.bounds)
    words = find_words(texts, LETTERS)
    codes = [part[name].dictionary_encode() for name in ("lang", "source")]
    group = codes[0].indices.to_numpy().astype(np.int64) * len(codes[1].dictionary) + codes[1].indices.to_numpy()
    _, place, term = np.unique(span_hasher(texts.data)(words.starts, words.ends), return_index=True, return_inverse=True)
    n = max(1, len(place))
    keys, counts = np.unique(group[words.text] * n + term, return_counts=True)
    in_document = np.unique(words.text * n + term)
    documents = np.bincount(np.searchsorted(keys, group[in_document // n] * n + in_document % n), minlength=len(keys))
    raw = texts.data.tobytes()
    spelled = pa.array([raw[i:j] for i, j in zip(words.starts[place], words.ends[place])], pa.binary()).cast(pa.string())
    lang, source = np.divmod(keys // n, max(1, len(codes[1].dictionary)))
    return pa.RecordBatch.from_arrays(
        [codes[0].dictionary.take(pa.array(lang)), codes[1].dictionary.take(pa.array(source)),
         spelled.take(pa.array(keys % n)), pa.array(counts, pa.int64()), pa.array(documents, pa.int64())],
        ["lang", "source", "term", "n", "documents"])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            yield count_slice(part)


def shares(n: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """The smoothed share of each count, in whole steps of 1 / SCALE and at least 1.

    Divides digit by digit (three at a time), so that no product overflows.
    """
    rest, size, out = n + 2, total + 2 * terms, np.zeros(np.broadcast(n, total).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        out = out * 1000 + digits
    return out + 1


def share(n: str, total: str, terms: str) -> Column:
    """The same as a column."""
    return F.expr(f"1 + (cast({n} + 2 as decimal(20)) * {SCALE}) div cast({total} + 2 * {terms} as decimal(20))")


def compare_cell(cell: pa.Table) -> pa.Table:
    """Divergence of each pair of sources of a cell over its terms, smaller source first."""
    lang, width, terms = (cell[name][0].as_py() if len(cell) else 0 for name in ("lang", "width", "n_terms"))
    sources, blocks = cell["source"].to_pylist(), cell["source_block"].to_numpy()
    counts = np.zeros((len(cell), width), np.int64)
    slots = cell["counts"].combine_chunks()
    row = np.repeat(np.arange(len(cell)), np.diff(slots.offsets.to_numpy()))
    found = slots.flatten()
    counts[row, found.field("position").to_numpy()] = found.field("n").to_numpy()
    p = shares(counts, cell["total"].to_numpy()[:, None], terms) if width else counts
    first, second, value = [], [], []
    for i in np.flatnonzero(blocks == blocks.min()):
        # Within one block every pair is met twice; between two blocks once.
        others = np.flatnonzero(blocks > blocks[i]) if blocks.max() > blocks[i] else np.arange(i + 1, len(cell))
        gap = p[others] - p[i]
        sums = (gap * gap // np.maximum(p[others] + p[i], 1)).sum(1)
        for j, total in zip(others, sums.tolist()):
            a, b = sorted((sources[i], sources[j]))  # rows come in any order, and the cells of all terms are added up
            first.append(a), second.append(b), value.append(total)
    return pa.table({"lang": pa.array([lang] * len(value), pa.string()), "source": pa.array(first, pa.string()),
                     "item": pa.array(second, pa.string()), "value": pa.array(value, pa.int64())})


def compare_sources(docs: DataFrame, least_documents: int = 10, top: int = 10, term_block: int = 4096,
                    source_block: int = 64) -> DataFrame:
    """What sets the sources of each language apart, from `lang`, `source` and `text` of documents.

    Terms are runs of letters (any non-ASCII character counts as one), with
    A-Z lower-cased. A language keeps the terms of at least `least_documents`
    of its documents. A source's share p of a term is its smoothed part of all
    kept terms there; the divergence of two shares is (p-q)^2 / (p+q), rounded
    down, in billionths.

    Returns `lang`, `source`, `part`, `item`, `value` and `rank` (from 1 for
    each source and part, largest value first, then by item). Part `pair` has
    the divergence from each other source of the language. Part `term` has the
    `top` terms that the source uses more than its language does.

    A null `lang`, `source` or `text` counts as ''. A source without kept terms
    has the same share for each, and 0 throughout if its language keeps none.
    Repeated rows count each time. No documents give no rows. Other columns
    are ignored. Counts are exact for texts of any length.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "divergence")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = saved(docs.mapInArrow(count_terms, "lang string, source string, term string, n long, documents long")
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")),
                   "counts")
    common = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("documents").alias("documents"))
              .where(F.col("documents") >= least_documents).drop("documents"))
    common = saved(common, "common")
    blocks = max(1, -(-common.count() // term_block))
    place = Window.partitionBy("lang", "block").orderBy("term")
    terms = saved(common.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
                  .withColumn("position", F.row_number().over(place) - 1), "terms")
    kept = saved(counts.drop("documents").join(terms, ["lang", "term"]), "kept")

    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("total_lang"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = saved(
        docs.select("lang", "source").distinct()
        .join(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0, ["total", "n_terms", "total_lang"])
        .withColumn("source_block", F.floor(number / source_block).cast("int"))
        .withColumn("last_block", F.max("source_block").over(Window.partitionBy("lang"))), "sources")

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    own, whole = share("n", "total", "n_terms"), share("n_lang", "total_lang", "n_terms")
    telling = (kept.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), own.alias("p"),
                                                             whole.alias("q")).where("p > q")
               .withColumn("value", F.expr("(p - q) * (p - q) div (p + q)"))
               .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    widths = terms.groupBy("lang", "block").agg(F.count("*").cast("int").alias("width"))
    slots = kept.groupBy("lang", "source", "block").agg(F.collect_list(F.struct("position", "n")).alias("counts"))
    cells = (sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .join(widths, ["lang", "block"], "left").fillna(0, ["width"])
             .join(slots, ["lang", "source", "block"], "left")
             .withColumn("counts", F.coalesce("counts", F.expr("cast(array() as array<struct<position: int, n: long>>)")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), "last_block")))
             .select("lang", "source", "source_block", "total", "n_terms", "width", "counts", "block",
                     F.least("source_block", "other").alias("low"), F.greatest("source_block", "other").alias("high")))
    pairs = (cells.groupBy("lang", "low", "high", "block")
             .applyInArrow(compare_cell, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", "value", both.alias("x")).select("lang", "x.source", "x.item", "value")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))
    return telling.withColumn("part", F.lit("term")).drop("p", "q").unionByName(
        pairs.withColumn("part", F.lit("pair"))).select("lang", "source", "part", "item", "value", "rank")
