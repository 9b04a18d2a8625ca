"""Find benchmark passages in documents by winnowed fingerprints.

Of each window of `window` words, the `gram`-word sequence with the smallest
hash is chosen, so neighbouring windows mostly share one fingerprint. A passage
of that many words that stands in a document and in a benchmark item has the
same sequence chosen in both: joining the fingerprints misses none. A hit is
then extended word by word to both sides, and counts if it fills a window.

A fingerprint is joined on half of the other words that its window needs, those
before or those after it, as well as on its own. Every shared window has one of
these halves in common, and phrases that many texts use meet less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.text_arrays import LOWER, WORD_BYTES, Texts, find_words, ngram_hashes, slices, span_hasher, texts_of
from shiftwise.session import checkpoint_dir

FINGERPRINT = "struct<key:long, start:int, length:int, before:array<long>, after:array<long>>"
#: The filter of benchmark fingerprints has this many bits, whatever the benchmark's size.
FILTER_BITS = 1 << 23


def choose(grams: np.ndarray, inside: np.ndarray, reach: int) -> np.ndarray:
    """Places of the smallest hash among each `reach` + 1 in a row, the last of equal ones; windows not `inside` a text have none."""
    least, ahead = grams[: len(inside)].copy(), np.zeros(len(inside), np.int64)
    for i in range(1, reach + 1):
        later = grams[i : i + len(inside)]
        ahead[later <= least] = i
        np.minimum(least, later, out=least)
    return np.unique((np.arange(len(inside)) + ahead)[inside])


def lists_of(hashes: np.ndarray, places: np.ndarray, inside: np.ndarray) -> pa.ListArray:
    """For each row of `places`, the hashes at those that are `inside` the text."""
    bounds = np.concatenate([[0], np.cumsum(inside.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[places[inside]].view(np.int64)))


def fingerprints(batch: pa.RecordBatch, lengths: list[int], gram: int, wanted: np.ndarray | None) -> tuple:
    """Of each text: its number of words, and its fingerprints for windows of these lengths, with the words around them.

    Only fingerprints whose key is in the `wanted` bit filter are kept.
    """
    texts = texts_of(batch["text"])
    texts = Texts(LOWER[texts.data], texts.bounds)
    words = find_words(texts, WORD_BYTES)
    hashes, text = span_hasher(texts.data)(words.starts, words.ends), words.text
    owners, found = [], []
    for length in lengths:
        size = min(gram, length)
        reach = length - size
        half = (reach + 1) // 2
        chosen = choose(ngram_hashes(hashes, size), text[: max(0, len(text) - length + 1)] == text[length - 1 :], reach)
        keys = ngram_hashes(hashes, size + half)
        for shift in {0, half}:
            first, end = words.first[text[chosen]], words.first[text[chosen] + 1]
            at = chosen[(chosen - shift >= first) & (chosen - shift + size + half <= end)]
            key = keys[at - shift] ^ np.uint64(shift)
            if wanted is not None:
                bit = key % np.uint64(FILTER_BITS)
                kept = (wanted[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)) > 0
                at, key = at[kept], key[kept]
            owner = text[at]
            before, after = at[:, None] - 1 - np.arange(reach), at[:, None] + size + np.arange(reach)
            owners.append(owner)
            found.append(pa.StructArray.from_arrays(
                [pa.array(key.view(np.int64)), pa.array((at - words.first[owner]).astype(np.int32)),
                 pa.array(np.full(len(at), length, np.int32)),
                 lists_of(hashes, before, before >= words.first[owner][:, None]),
                 lists_of(hashes, after, after < words.first[owner + 1][:, None])],
                ["key", "start", "length", "before", "after"]))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(len(batch) + 1)).astype(np.int32)
    return (pa.array(np.diff(words.first), pa.int64()),
            pa.ListArray.from_arrays(pa.array(bounds), pa.concat_arrays(found).take(pa.array(order))))


def fingerprints_of(rows: DataFrame, lengths: list[int], gram: int, wanted=None) -> DataFrame:
    """`id`, `n_words` and `found` fingerprints of each row of `id` and `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else wanted.value
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *fingerprints(part, lengths, gram, bits)], ["id", "n_words", "found"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_words long, found array<{FINGERPRINT}>")


def filter_of(items: DataFrame) -> np.ndarray:
    """A bit filter of fixed size that holds every fingerprint of the items."""
    words = (items.select(F.expr(f"key & {FILTER_BITS - 1}").alias("bit"))
             .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words["word"]] = words["bits"]
    return out.view(np.uint64)


def equal_words(a: str, b: str) -> Column:
    """How many words two lists have in common from their start."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x == y), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(a), F.size(b))).cast("int")


def union_length(spans: Column) -> Column:
    """How many places are covered by spans of (start, length) in ascending order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def step(done: Column, span: Column) -> Column:
        end = F.greatest(done.end, span.start + span.length)
        return F.struct(end.alias("end"), (done.total + end - F.greatest(
            F.least(done.end, end), F.least(span.start, end))).alias("total"))

    return F.aggregate(spans, start, step, lambda done: done.total)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, gram: int = 5,
                   one_in: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z
    count as lower case. An item of fewer than `window` words counts where all
    of it occurs. Returns for every row of `docs`: `doc_id`, `n_words`,
    `n_hit` (words inside a shared window), `n_items`, `items` (their ids as
    strings, in order) and `contaminated`: some word is hit, and at least
    one in `one_in`.

    Null and empty texts have no words. Repeated rows and ids are judged row
    by row. An item without id hits words but isn't listed; items that share an
    id count once. With an empty benchmark nothing is hit. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
    counts = fingerprints_of(items, [window], gram).select("n_words").where(f"n_words between 1 and {window - 1}")
    short = sorted(row.n_words for row in counts.distinct().collect())  # below `window`, so a handful
    known = (fingerprints_of(items, [*short, window], gram)
             .select(F.col("id").cast("string").alias("item"), "n_words", F.explode("found").alias("f"))
             .where(F.col("f.length") == F.least("n_words", F.lit(window)))
             .select("item", "f.key", "f.length", F.col("f.before").alias("item_before"), F.col("f.after").alias("item_after"))
             .distinct().checkpoint())
    wanted = spark.sparkContext.broadcast(filter_of(known))

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = (fingerprints_of(rows, [*short, window], gram, wanted)
             .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    extended = (found.select("row", F.explode("found").alias("f")).select("row", "f.*").join(known, ["key", "length"])
                .withColumn("earlier", equal_words("before", "item_before"))
                .withColumn("all", F.col("earlier") + F.least("length", F.lit(gram)) + equal_words("after", "item_after"))
                .where("all >= length"))
    span = F.struct((F.col("start") - F.col("earlier")).alias("start"), F.col("all").alias("length"))
    hits = (extended.groupBy("row").agg(F.collect_set(span).alias("spans"), F.collect_set("item").alias("items"))
            .select("row", union_length(F.sort_array("spans")).alias("n_hit"), F.sort_array("items").alias("items")))
    out = found.select("row", F.col("id").alias("doc_id"), "n_words").join(hits, "row", "left").drop("row")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return out.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"))
