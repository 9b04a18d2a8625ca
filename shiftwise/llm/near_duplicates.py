"""Groups of near-duplicate texts: ProbMinHash signatures, banding, verification.

Texts are sets of five-word shingles, weighted by how often they occur. Each
signature component holds the shingle that arrives first in a Poisson process
whose rates are the weights, so two texts agree on a component with their
probability Jaccard similarity. Texts that agree on a whole band meet in a
bucket. There each is first compared with the most central text, which joins
most of each group. Buckets whose texts are still in different groups are then
parted by longer runs of components, and compared there again. Every comparison
is of all shingles. Groups are the connected texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.text_arrays import (
    LOWER, WORD_BYTES, Texts, find_words, mixed, ngram_hashes, slices, span_hasher, texts_of)
from shiftwise.llm.rows import saved
from shiftwise.session import checkpoint_dir

#: Signatures have so many bands of four components.
BANDS, ROWS = 20, 4
SHINGLE = 5
#: Runs of up to so many times four components tell which texts of a bucket to compare next.
LONGEST = 4


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of each text with their counts, as (text, hash, count).

    A text of fewer words than a shingle has one of all its words.
    """
    texts = texts_of(column)
    texts = Texts(LOWER[texts.data], texts.bounds)
    words = find_words(texts, WORD_BYTES)
    hashes, text = span_hasher(texts.data), words.text
    word = hashes(words.starts, words.ends)
    grams = ngram_hashes(word, SHINGLE)
    inside = text[: len(grams)] == text[SHINGLE - 1 :][: len(grams)]
    n_words = np.diff(words.first)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    whole = np.array([mixed(np.bitwise_xor.reduce(mixed(word[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True))[0]
                      for a, b in zip(words.first[short], words.first[short + 1])], np.uint64)
    owner = np.concatenate([text[: len(grams)][inside], short])
    found = np.concatenate([grams[inside], whole])
    _, first, count = np.unique(found + mixed(owner.astype(np.uint64)), return_index=True, return_counts=True)
    return owner[first], found[first], count


def signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, size: int) -> np.ndarray:
    """The ProbMinHash signature of each of `n` weighted sets, `size` elements each.

    Round by round, every element draws its next arrival and the component it
    falls on; an element whose next arrival is later than all that its set
    still holds is done.
    """
    arrival = np.full(n * size, np.inf)
    holder = np.zeros(n * size, np.uint64)
    latest = np.full(n, np.inf)
    time = np.zeros(len(element))
    turn = 0
    while len(element):
        turn += 1
        draw = mixed(element + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / weight
        place = owner * size + (mixed(draw) % np.uint64(size)).astype(np.int64)
        early = np.flatnonzero(time < arrival[place])
        np.minimum.at(arrival, place[early], time[early])
        won = early[time[early] == arrival[place[early]]]
        holder[place[won]] = element[won]
        if turn % 2 == 0 or turn < 4:
            latest = arrival.reshape(n, size).max(1)
        left = time < latest[owner]
        owner, element, weight, time = owner[left], element[left], weight[left], time[left]
    return holder.reshape(n, size)


def bands_of(column: pa.Array) -> pa.Array:
    """The bands of each text's signature, 16 bits a component; none for a text without words."""
    owner, element, count = shingles(column)
    signature = signatures(owner, element, 1 + np.log(count), len(column), BANDS * ROWS)
    total = np.ascontiguousarray(mixed(signature).astype(np.uint16)).view(np.int64)
    full = np.zeros(len(column), bool)
    full[owner] = True
    bounds = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(total[full].ravel()))


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """The share of different shingles that two texts have in common, pair by pair."""
    a, x, _ = shingles(left)
    b, y, _ = shingles(right)
    n = len(left)
    pair = np.concatenate([x + mixed(a.astype(np.uint64)), y + mixed(b.astype(np.uint64))])
    _, first, count = np.unique(pair, return_index=True, return_counts=True)
    owner = np.concatenate([a, b])[first]
    return np.bincount(owner, count - 1, n) / np.maximum(np.bincount(owner, minlength=n), 1)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for `links` of `a` and `b`.

    Each round links every node to the smallest it knows, first from the
    larger neighbours and then from the smaller, so chains halve; it ends when
    nothing changes. A node with many links is met by sums, never gathered.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        links = (small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least.select("a", F.col("root").alias("b"))).where("a > b").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def runs_of_four() -> Column:
    """Every four neighbouring components of a signature, by the place of the first; the last are followed by the first."""
    parts = []
    for i in range(BANDS):
        band, after = F.col("bands")[i], F.col("bands")[(i + 1) % BANDS]
        parts += [F.shiftrightunsigned(band, shift).bitwiseOR(F.shiftleft(after, 64 - shift)) if shift else band
                  for shift in range(0, 64, 16)]
    return F.array(parts)


def bucketed(members: DataFrame) -> DataFrame:
    """The buckets of texts that share a band with another: one for every four neighbouring components.

    From rows of `node` and `bands`; returns `node`, `at`, `bucket` and how many texts are in it (`n`, at least 2).
    """
    bands = members.select("node", F.posexplode("bands").alias("at", "band"))
    shared = bands.groupBy("at", "band").agg(F.count("*").alias("n")).where("n > 1")
    near = bands.join(shared, ["at", "band"]).select("node").distinct()
    rows = saved(members.join(near, "node"), "near").select("node", F.posexplode(runs_of_four()).alias("at", "run"))
    rows = rows.select("node", "at", F.xxhash64("at", "run").alias("bucket"))
    # a written side leaves the other free to be split where a bucket is large
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    return saved(rows.join(shared, "bucket"), "buckets")


def pair_with_central(rows: DataFrame) -> DataFrame:
    """Pair each text with the most central one of each of its buckets.

    A text's centrality is the number of texts it meets. So the original of many edited copies is taken where all
    agree, and a copy with the same edits where only some do.
    """
    central = rows.groupBy("node").agg(F.sum("n").alias("met"))
    leaders = (rows.join(central, "node").groupBy("bucket").agg(F.max(F.struct("met", "node"))["node"].alias("leader"))
               .checkpoint())
    return (rows.join(leaders, "bucket").where("node != leader")
            .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct())


def mixed_buckets(rows: DataFrame) -> DataFrame:
    """The rows of buckets whose texts have different roots."""
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rows.join(mixed.select("bucket").checkpoint(), "bucket")


def pair_those_apart(rows: DataFrame, members: DataFrame, roots: DataFrame) -> DataFrame:
    """More pairs from buckets whose texts are still in different groups, as `a`, `b` and their roots.

    Such a bucket is parted by longer runs of components, up to `LONGEST` times four. The fewer texts agree on a run,
    the more alike they are; in each part, two texts are compared with all those that are not in their group.
    `roots` gives the `root` of each `node` that has another.
    """
    rows = rows.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "at", "bucket")
    apart = mixed_buckets(rows).groupBy("node", "root").agg(F.collect_list("at").alias("places"))
    place = F.col("at")
    longer = [F.xxhash64(place, *(F.col("runs")[(place + 4 * i) % (BANDS * ROWS)] for i in range(n)))
              for n in range(2, LONGEST + 1)]
    rows = (saved(apart.join(members, "node"), "apart")
            .select("node", "root", runs_of_four().alias("runs"), F.explode("places").alias("at"))
            .select("node", "root", F.explode(F.array(longer)).alias("bucket")))
    rows = saved(mixed_buckets(rows), "parted")
    one, other = F.struct("node", "root"), F.col("chosen")
    by_chance = F.xxhash64("bucket", "node")
    chosen = rows.groupBy("bucket").agg(F.array(F.min_by(one, by_chance), F.max_by(one, by_chance)).alias("chosen")).checkpoint()
    pairs = (rows.join(chosen, "bucket").withColumn("chosen", F.explode("chosen")).where(F.col("root") != F.col("chosen.root"))
             .select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b")).distinct())
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"), F.col("a.root").alias("a_root"),
                        F.col("b.root").alias("b_root"))


def promising(pairs: DataFrame, members: DataFrame, least_share: float) -> DataFrame:
    """The pairs whose signatures agree on at least `least_share` of their components."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch[c].flatten().to_numpy().view(np.int16).reshape(len(batch), -1) for c in ("left", "right"))
            yield batch.drop_columns(["left", "right"]).filter(pa.array((left == right).mean(1) >= least_share))

    sides = [members.select(F.col("node").alias(end), F.col("bands").alias(name)) for end, name in (("a", "left"), ("b", "right"))]
    return pairs.join(sides[0], "a").join(sides[1], "b").select(*pairs.columns, "left", "right").mapInArrow(compare, pairs.schema)


def group_near_duplicates(docs: DataFrame, row: str = "row", text: str = "text",
                          least_similarity: float = 0.8) -> DataFrame:
    """Give every row of `docs` the group of its text.

    `row` is a column of numbers that differ between rows and are the same in
    every scan, as `number_rows` adds. Returns it with `group` (the smallest
    row whose text is linked to this one's, directly or through others),
    `n_confirmed` (how many comparisons found its text similar to another; texts
    known to be in one group are not all compared) and `kept`, true for one row
    of each group. Texts are linked if they share at least
    `least_similarity` of their different five-word shingles; case and
    punctuation don't count.

    Equal texts are one group, whatever their ids. Null texts are a group, and
    texts without words are groups of their equals. An empty table gives no
    rows. Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["node"], part["copy"], bands_of(part["text"])],
                                                 ["node", "copy", "bands"])

    rows = docs.select(F.col(row).alias("node"), F.col(text).alias("text"))
    signed = (rows.withColumn("copy", F.coalesce(F.unhex(F.md5("text")), F.lit(b"")))
              .mapInArrow(sign, "node long, copy binary, bands array<long>"))
    signed = saved(signed, "signed")
    copies = saved(signed.groupBy("copy").agg(F.min(F.struct("node", "bands")).alias("first")).select("copy", "first.*"), "copies")
    members = copies.select("node", "bands")
    buckets = bucketed(members)
    # signatures of texts that are alike enough agree on far more components than this
    least_share = max(0.0, least_similarity - 0.3)
    pairs = promising(pair_with_central(buckets), members, least_share).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left"):
                alike = similarity(part["left"], part["right"]) >= least_similarity
                yield part.select(["a", "b"]).filter(pa.array(alike))

    def similar(pairs: DataFrame) -> DataFrame:
        texts = rows.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
        return (pairs.select("a", "b").join(texts.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
                .join(texts.select(F.col("node").alias("b"), F.col("text").alias("right")), "b")
                .select("a", "b", "left", "right").mapInArrow(compare, "a long, b long").checkpoint())

    links = similar(pairs)
    roots = connected(links)
    apart = promising(pair_those_apart(buckets, members, roots), members, least_share).checkpoint()
    late = similar(apart)
    joined = connected(apart.join(late, ["a", "b"]).select(F.col("a_root").alias("a"), F.col("b_root").alias("b")))
    counts = (links.union(late).select(F.explode(F.array("a", "b")).alias("node"))
              .groupBy("node").agg(F.count("*").alias("n_confirmed")))
    groups = (copies.select("copy", "node").join(roots, "node", "left").join(counts, "node", "left")
              .select("copy", F.coalesce("root", "node").alias("node"),
                      F.coalesce("n_confirmed", F.lit(0).cast("long")).alias("n_confirmed"))
              .join(joined, "node", "left")
              .select("copy", F.coalesce("root", "node").alias("group"), "n_confirmed").checkpoint())
    return signed.select(F.col("node").alias(row), "copy").join(groups, "copy").select(
        row, "group", "n_confirmed", (F.col(row) == F.col("group")).alias("kept"))
