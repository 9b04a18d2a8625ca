"""Delete later copies of runs of lines that repeat across or within texts.

The corpus is a sequence of line ids. Prefix doubling sorts its suffixes: ranks
by the first line give ranks by the first two, then four, and so on. Suffixes
that share their first lines are neighbours in that order, an interval with a
common prefix, and two ranks that overlap tell whether runs of any length are
equal. A run that begins an interval's earliest suffix stays; the others are
copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.distribute import global_rank
from shiftwise.llm.rows import number_rows
from shiftwise.llm.text_arrays import WHITE_SPACE, Texts, find_words, mixed, slices, span_hasher, texts_of
from shiftwise.session import checkpoint_dir

RUN = "row long, line int, id long, ahead int, back int"


def lines_of(batch: pa.RecordBatch, least_words: int) -> pa.RecordBatch:
    """Each line's id, and the shortest runs with `least_words` that begin and end with it.

    `ahead` and `back` are these runs' lengths in lines, 0 if the text has none.
    """
    texts = texts_of(batch["text"])
    breaks = np.flatnonzero(texts.data == 0x0A)
    owner = np.searchsorted(texts.bounds, breaks, "right") - 1
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    lines = np.bincount(owner, minlength=len(batch)) + 1  # a text has one line more than breaks
    first = np.concatenate([[0], np.cumsum(lines)])
    text = np.repeat(np.arange(len(batch)), lines)
    ends = np.append(starts[1:] - 1, len(texts.data))
    ends[first[1:] - 1] = texts.bounds[1:]
    words = find_words(Texts(texts.data, texts.bounds), ~WHITE_SPACE).starts
    sums = np.searchsorted(words, np.append(starts, len(texts.data)))  # words before each line
    sums[-1] = len(words)
    at = np.arange(len(starts))
    ahead = np.searchsorted(sums, sums[:-1] + least_words) - at
    back = at + 2 - np.searchsorted(sums, sums[1:] - least_words, "right")
    ahead[at + ahead > first[text + 1]] = 0
    back[(sums[1:] < least_words) | (at + 1 - back < first[text])] = 0
    hashes = mixed(span_hasher(texts.data)(starts, np.maximum(starts, ends)))
    return pa.RecordBatch.from_arrays(
        [batch["row"].take(pa.array(text)), pa.array((at - first[text]).astype(np.int32)), pa.array(hashes.view(np.int64)),
         pa.array(ahead.astype(np.int32)), pa.array(back.astype(np.int32))], ["row", "line", "id", "ahead", "back"])


def doubled(ranks: DataFrame, step: int) -> DataFrame:
    """Ranks by the first `2 * step` lines, from those by the first `step`; unique runs have none."""
    after = ranks.select("row", (F.col("line") - step).alias("line"), F.col("rank").alias("next"))
    pairs = ranks.join(after, ["row", "line"])
    shared = pairs.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    order = global_rank(shared, [F.col("rank"), F.col("next")], "order")
    return pairs.join(order, ["rank", "next"]).select("row", "line", F.col("order").alias("rank")).checkpoint()


def drop_repeated_runs(docs: DataFrame, text: str = "text", least_words: int = 50) -> DataFrame:
    """Delete every later copy of a run of whole lines with `least_words` words or more.

    Texts count in the order of the table. `text` keeps the other lines;
    `n_lines` and `n_removed` are added. A run that repeats within a text
    counts too. Shorter runs stay, as do null texts, which have no lines; a
    text that consists of copies becomes empty. No row is dropped, repeated
    rows included. Columns of `docs` with the names of added ones are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    numbered = number_rows(docs, "__row", in_order=True)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield lines_of(part, least_words)

    lines = numbered.select(F.col("__row").alias("row"), F.col(text).alias("text")).dropna().mapInArrow(split, RUN)
    lines = lines.checkpoint()
    # written first, so that the join can split the rows of a very common line
    shared = lines.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    shared = lines.join(shared, "id").checkpoint()
    ranks = shared.select("row", "line", F.col("id").alias("rank"))

    # the shortest runs with enough words cover all longer ones; both ends of each are looked up in the ranks
    runs = (shared.where("ahead > 0").select("row", "line", F.col("ahead").alias("length"))
            .union(shared.where("back > 0").select("row", F.expr("line - back + 1").alias("line"), "back")).distinct()
            .checkpoint())
    longest = runs.agg(F.max("length")).first()[0] or 0
    step, named = 1, []
    while step <= longest:
        own = runs.where(F.col("length").between(step, 2 * step - 1))
        tail = ranks.select("row", F.col("line").alias("last"), F.col("rank").alias("end"))
        named.append(own.join(ranks, ["row", "line"]).withColumn("last", F.col("line") + F.col("length") - step)
                     .join(tail, ["row", "last"]).select("row", "line", "length", "rank", "end"))
        step *= 2
        if step <= longest:
            ranks = doubled(ranks, step // 2)
    if not named:
        return numbered.drop("__row").withColumns({
            "n_lines": F.size(F.split(text, "\n")), "n_removed": F.lit(0)})
    found = named[0]
    for more in named[1:]:
        found = found.union(more)
    found = found.checkpoint()
    interval = ["length", "rank", "end"]
    earliest = found.groupBy(*interval).agg(F.min(F.struct("row", "line")).alias("first"), F.count("*").alias("n"))
    copies = found.join(earliest.where("n > 1").checkpoint(), interval).where(F.struct("row", "line") > F.col("first"))
    removed = (copies.select("row", F.explode(F.expr("sequence(line, line + length - 1)")).alias("line")).distinct()
               .groupBy(F.col("row").alias("__row")).agg(F.collect_list("line").alias("__removed")))
    parts = F.split(text, "\n")
    gone = F.coalesce("__removed", F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "__removed")
    # split once, so that the work grows with the lines of a text and not with their square
    kept = F.transform(F.array(parts), lambda lines: F.array_join(F.transform(left, lambda i: lines[i]), "\n"))[0]
    return (numbered.join(removed, "__row", "left")
            .withColumns({"n_lines": F.coalesce(F.size(parts), F.lit(0)), "n_removed": F.size(gone),
                          text: F.when(F.size(gone) > 0, kept).otherwise(F.col(text))})
            .drop("__row", "__removed"))
