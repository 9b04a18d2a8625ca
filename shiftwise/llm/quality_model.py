"""A quality classifier whose every effect can be read from a table.

The model is a generalised additive one: each feature, and each of a few pairs
of features, has a lookup table over bins, and a text's score is the sum of
its entries. Shallow trees on one feature at a time, in turn, build the
tables; pairs are chosen by what they explain of the rest.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.text_arrays import (
    LOWER, WHITE_SPACE, column_slices, find_words, mixed, ngram_hashes, span_hasher, texts_of)

FEATURES = ("log_words", "word_length", "distinct_words", "distinct_triples", "letters", "capitals", "digits",
            "symbols", "stops", "loud_marks", "line_words", "distinct_lines")


def bytes_in(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


CAPITALS, DIGITS = bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), bytes_in("0123456789")
LETTERS = CAPITALS | bytes_in("abcdefghijklmnopqrstuvwxyz")
LETTERS[0x80:] = True
SYMBOLS, STOPS, LOUD = bytes_in("#*$%&|<>{}[]_=~^@\\/"), bytes_in(".,;:"), bytes_in("!?")
NOT_NEW_LINE = ~bytes_in("\n")


def distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each of the `n` owners has."""
    _, first = np.unique(hashes + mixed(owner.astype(np.uint64)), return_index=True)
    return np.bincount(owner[first], minlength=n)


def features(column: pa.Array) -> np.ndarray:
    """The `FEATURES` of each text, a row each; a text without words has zeros."""
    texts = texts_of(column)
    n, words, lines = len(column), find_words(texts, ~WHITE_SPACE), find_words(texts, NOT_NEW_LINE)
    hashes = span_hasher(LOWER[texts.data])
    word, text = hashes(words.starts, words.ends), words.text
    triples = ngram_hashes(word, 3)
    inside = text[: len(triples)] == text[2:][: len(triples)]
    n_words, n_lines = np.diff(words.first), np.diff(lines.first)
    n_triples = np.bincount(text[: len(triples)][inside], minlength=n)
    size = np.bincount(text, words.ends - words.starts, n)

    def share(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[texts.data], dtype=np.int64)])
        return np.diff(sums[texts.bounds]) / np.maximum(size, 1)

    return np.stack([
        np.log1p(n_words), size / np.maximum(n_words, 1), distinct(text, word, n) / np.maximum(n_words, 1),
        distinct(text[: len(triples)][inside], triples[inside], n) / np.maximum(n_triples, 1),
        *map(share, (LETTERS, CAPITALS, DIGITS, SYMBOLS, STOPS, LOUD)), np.log1p(n_words / np.maximum(n_lines, 1)),
        distinct(lines.text, hashes(lines.starts, lines.ends), n) / np.maximum(n_lines, 1),
    ], axis=1).astype(np.float32)


class AdditiveModel(NamedTuple):
    base: float
    cuts: list[np.ndarray]  # of each feature, between its bins
    tables: np.ndarray  # feature x bin
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # pair x bin x bin

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cut, x[:, j], "right") for j, cut in enumerate(self.cuts)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        bins = self.bins(x)
        total = self.base + self.tables[np.arange(len(bins))[:, None], bins].sum(0)
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total = total + table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def best_cut(gradient: np.ndarray, weight: np.ndarray, least: float = 1.0) -> tuple[float, int]:
    """The gain and place of the best cut of a row of bins in two."""
    g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    rest_g, rest_w = gradient.sum() - g, weight.sum() - w
    gain = np.where((w > 0) & (rest_w > 0), g * g / (w + least) + rest_g * rest_g / (rest_w + least), -1)
    at = int(gain.argmax()) if len(gain) else 0
    return (float(gain[at]) if len(gain) else -1.0), at + 1


def leaf(gradient: np.ndarray, weight: np.ndarray, least: float = 1.0) -> float:
    return float(gradient.sum() / (weight.sum() + least))


def grow(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over one feature's bins, as a value for each bin."""
    gain, at = best_cut(gradient, weight)
    if depth == 0 or gain <= 0:
        return np.full(len(gradient), leaf(gradient, weight))
    return np.concatenate([grow(gradient[:at], weight[:at], depth - 1), grow(gradient[at:], weight[at:], depth - 1)])


def grow_pair(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree that cuts two features once each, as a value for each pair of bins."""
    _, a = best_cut(gradient.sum(1), weight.sum(1))
    _, b = best_cut(gradient.sum(0), weight.sum(0))
    out = np.zeros_like(gradient)
    for rows in (slice(None, a), slice(a, None)):
        for columns in (slice(None, b), slice(b, None)):
            out[rows, columns] = leaf(gradient[rows, columns], weight[rows, columns])
    return out


def fit(x: np.ndarray, y: np.ndarray, n_bins: int = 32, rounds: int = 150, n_pairs: int = 4,
        rate: float = 0.15) -> AdditiveModel:
    """Boost the tables on labelled rows; without rows of both labels every score is their share."""
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    cuts = [np.unique(np.quantile(column, np.arange(1, n_bins) / n_bins)) if len(y) else np.zeros(0)
            for column in x.T]
    model = AdditiveModel(base, cuts, np.zeros((x.shape[1], n_bins)), [], np.zeros((0, n_bins, n_bins)))
    if len(np.unique(y)) < 2:
        return model
    bins, total = model.bins(x), np.full(len(y), base)

    def slopes(cell: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        size = int(np.prod(shape))
        return np.bincount(cell, y - p, size).reshape(shape), np.bincount(cell, p * (1 - p), size).reshape(shape)

    for _ in range(rounds):
        for j, own in enumerate(bins):
            step = rate * grow(*slopes(own, (n_bins,)))
            model.tables[j] += step
            total += step[own]

    def explained(pair: tuple[int, int]) -> float:
        g, w = slopes(bins[pair[0]] * n_bins + bins[pair[1]], (n_bins, n_bins))
        return float((g * grow_pair(g, w)).sum())

    pairs = sorted(combinations(range(len(bins)), 2), key=explained, reverse=True)[:n_pairs]
    tables = np.zeros((len(pairs), n_bins, n_bins))
    for _ in range(rounds // 3):
        for k, (a, b) in enumerate(pairs):
            cell = bins[a] * n_bins + bins[b]
            step = rate * grow_pair(*slopes(cell, (n_bins, n_bins)))
            tables[k] += step
            total += step.ravel()[cell]
    return model._replace(pairs=pairs, pair_tables=tables)


def score_quality(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", most_labelled: int = 20_000, score: str = "score") -> DataFrame:
    """Learn quality from labelled ids and add to every row of `docs` its `score`.

    `labelled` holds ids and labels (0 or 1); at most `most_labelled` of them,
    chosen by a hash of the id, fit the model. The score is the probability of
    label 1.

    Null and empty texts get the score of a text without words. Repeated rows
    and ids are scored row by row. Rows without id or label teach nothing; if
    one label is missing, all rows get the share of label 1. A column of `docs`
    named like `score` is replaced.
    """
    sample = (labelled.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("double").alias("label"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))

    @F.arrow_udf("array<float>")
    def measure(column: pa.Array) -> pa.Array:
        values = np.concatenate([features(part) for part in column_slices(column)] or [np.zeros((0, len(FEATURES)))])
        return pa.array(list(values), pa.list_(pa.float32()))

    known = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")
             .select(measure("text").alias("features"), "label").limit(2 * most_labelled).toArrow())
    x = known["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    model = docs.sparkSession.sparkContext.broadcast(fit(x, known["label"].to_numpy()))

    @F.arrow_udf("double")
    def rate(column: pa.Array) -> pa.Array:
        scores = [model.value.score(features(part)) for part in column_slices(column)]
        return pa.array(np.concatenate(scores or [np.zeros(0)]))

    return docs.withColumn(score, rate(F.col(text)))
