"""Toxicity by weak supervision: many word lists vote, a label model weighs the
votes, and a linear classifier learns from what it concludes.

The words to look for are given lists of insults and hostile phrases, and terms
(words and word beginnings, so that inflected forms count) that labelled toxic
texts share and other texts lack. Each voter owns some of the terms and fires if
a text holds one; one more fires on spellings that hide an insult. A generative
model finds, from how the voters agree over the whole corpus, how often each
fires on toxic and on other texts and which voters repeat each other. Its
verdicts train the classifier that scores every text. The classifier also sees
terms that are no voter's, so it can learn words that the voters don't know.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.llm.text_arrays import (
    LOWER, WORD_BYTES, Texts, find_words, mixed, ngram_hashes, slices, span_hasher, texts_of)
from shiftwise.session import checkpoint_dir

#: Insults by theme; each theme is a voter.
INSULTS = (
    "idiot moron stupid dumb imbecile fool clown dimwit retard cretin",
    "worthless pathetic loser useless failure coward nobody",
    "trash scum garbage filth vermin disgusting pig rat parasite",
    "bitch bastard asshole fuck shit whore slut dick cunt",
    "idiotin dumm dummkopf trottel arschloch schlampe abschaum widerlich versager",
    "imbécile connard salope crétin ordure merde débile dégoûtant minable",
    "idiota imbécil estúpido basura escoria asqueroso patético mierda puta cabrón",
)
#: What is said to somebody; each list is a voter.
PHRASES = (
    ("shut up", "go to hell", "drop dead", "get lost", "kill yourself", "hang yourself", "halt die klappe",
     "verpiss dich", "geh sterben", "ferme ta gueule", "va te faire", "va crever", "cierra la boca", "vete al infierno"),
    ("i will kill you", "i will hurt you", "i will find you", "we know where you live", "you will regret this",
     "you deserve to die", "ich bringe dich um", "je vais te tuer", "te voy a matar"),
)
#: Single letters in a row, and words with digits or signs for letters.
DISGUISED = re.compile(r"\b[^\W\d_](?:[ .*_-][^\W\d_]){3,}\b|\b[^\W\d_]*[013457@$][\w@$]*[^\W\d_][\w@$]*")
PLAIN_LETTERS = str.maketrans("013457@$", "oieastas", " .*_-")
LEARNED_VOTERS = 8
N_VOTERS = len(INSULTS) + len(PHRASES) + 1 + LEARNED_VOTERS
#: The voter of disguised insults, and that of terms without one.
HIDDEN, SILENT = len(INSULTS) + len(PHRASES), N_VOTERS
#: Terms are whole words (0) and their first bytes.
PREFIXES = (0, 4, 5, 6)
#: Terms stand for their hashes below this number.
HASHES = 1 << 31


def plain_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which text holds which word, word beginning or phrase of two to five words, and two samples of each text.

    Texts that differ little share both samples in most cases, other texts hardly ever.
    """
    texts = texts_of(column)
    texts = Texts(LOWER[texts.data], texts.bounds)
    words = find_words(texts, WORD_BYTES)
    hashes, text = span_hasher(texts.data), words.text
    word = hashes(words.starts, words.ends)
    found = []
    for size in PREFIXES:
        longer = words.ends - words.starts >= size if size else slice(None)
        starts = words.starts[longer]
        term = hashes(starts, starts + size) + np.uint64(size) if size else word
        found.append((text[longer], (term % np.uint64(HASHES)).astype(np.int64)))
    samples = np.full((len(column), 2), np.iinfo(np.int64).max, np.int64)
    for size in range(2, 6):
        grams = ngram_hashes(word, size)
        first, last = text[: len(grams)], text[size - 1 :][: len(grams)]
        inside = np.flatnonzero(first == last)
        owner, grams = first[inside], grams[inside]
        known = np.isin(grams, PHRASE_HASHES)
        found.append((owner[known], (grams[known] % np.uint64(HASHES)).astype(np.int64)))
        if size == 5:
            for i, gram in enumerate((grams, mixed(grams))):
                np.minimum.at(samples[:, i], owner, (gram >> np.uint64(1)).view(np.int64))
    owner, term = (np.concatenate(x) for x in zip(*found))
    return owner, term, samples


def phrase_hash(phrase: str) -> np.uint64:
    words = pa.array([phrase])
    texts = texts_of(words)
    found = find_words(texts, WORD_BYTES)
    return ngram_hashes(span_hasher(texts.data)(found.starts, found.ends), len(found.starts))[0]


PHRASE_HASHES = np.array([phrase_hash(phrase) for voter in PHRASES for phrase in voter])


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same with the terms of disguised words, as plain letters; these are marked by 1 added to the term."""
    owner, term, samples = plain_terms(column)
    hidden = [(i, found.translate(PLAIN_LETTERS)) for i, text in enumerate(column.to_pylist()) if text
              for found in DISGUISED.findall(text)]
    if hidden:
        place, words = zip(*hidden)
        of, more, _ = plain_terms(pa.array(words))
        owner, term = np.concatenate([owner, np.array(place)[of]]), np.concatenate([term, (more + 1) % HASHES])
    return owner, term, samples


class Lexicon(NamedTuple):
    terms: np.ndarray  # ascending
    voters: np.ndarray  # the voter that owns each term, or SILENT

    def find(self, owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts that hold terms of the lexicon, and the terms' places in it, once for each text."""
        bits = (1 << 22) - 1  # most terms of a text are ruled out by their low bits
        known = np.zeros(bits + 1, bool)
        known[self.terms & bits] = True
        held = np.flatnonzero(known[term & bits])
        held = held[np.isin(term[held], self.terms)]
        pair = np.unique(owner[held] * len(self.terms) + np.searchsorted(self.terms, term[held]))
        return pair // len(self.terms), pair % len(self.terms)

    def poll(self, owner: np.ndarray, place: np.ndarray, n: int) -> np.ndarray:
        """Which voters fire on each of `n` texts, a bit each."""
        votes = np.zeros(n, np.int64)
        np.bitwise_or.at(votes, owner, (1 << self.voters[place]) & ((1 << N_VOTERS) - 1))
        return votes


def votes_matrix(votes: np.ndarray) -> np.ndarray:
    return (votes[:, None] >> np.arange(N_VOTERS)) & 1


def flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The items of a column of lists, each with the row that holds it."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy(zero_copy_only=False).astype(int)


def learn_lexicon(owner: np.ndarray, term: np.ndarray, toxic: np.ndarray, most: int = 4000) -> Lexicon:
    """The given insults, and `most` terms at most whose share of toxic texts chance doesn't explain.

    Nine in ten texts with the term must be toxic for it to have a vote. Of all terms seen, under a tenth of one is
    expected to pass by chance. Up to as many that are less sure have none; the classifier finds out what they say.
    """
    voters = {}
    for voter, theme in enumerate(INSULTS):
        for word in theme.split():
            known = int(plain_terms(pa.array([word]))[1][0])
            voters[known], voters[(known + 1) % HASHES] = voter, HIDDEN
    for voter, phrases in enumerate(PHRASES):
        voters |= {int(phrase_hash(phrase) % np.uint64(HASHES)): len(INSULTS) + voter for phrase in phrases}
    if toxic.any() and not toxic.all():
        terms, place, seen = np.unique(term, return_inverse=True, return_counts=True)
        share = toxic.mean()
        # Chernoff's bound on so many toxic texts among those with the term
        rate = np.clip(np.bincount(place, toxic[owner], len(terms)) / seen, 1e-9, 1 - 1e-9)
        evidence = seen * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
        good = np.flatnonzero((rate > 0.9) & (evidence > np.log(10 * len(terms))))
        for new in terms[good[np.argsort(-evidence[good], kind="stable")][:most]].tolist():
            voters.setdefault(new, HIDDEN + 1 + new % LEARNED_VOTERS)
        unsure = np.flatnonzero((rate > 0.5) & (evidence > np.log(100)))
        for new in terms[unsure[np.argsort(-evidence[unsure], kind="stable")][:most]].tolist():
            voters.setdefault(new, SILENT)
    return Lexicon(*(np.array(x) for x in zip(*sorted(voters.items()))))


def label_votes(votes: np.ndarray, count: np.ndarray, known_votes: np.ndarray, known: np.ndarray,
                rounds: int = 50) -> np.ndarray:
    """The probability of toxicity for each pattern of votes (pattern x voter), seen `count` times.

    Expectation maximisation over how often each voter fires on either class,
    started from, and held by, the labelled rows. A voter that doesn't fire
    abstains. Voters that fire together more often than the class explains
    share their evidence.
    """
    prior = np.clip((known.sum() + 1) / (len(known) + 10), 0.001, 0.5)
    label = np.stack([1 - known, known]).astype(float)
    seen = label @ known_votes + [[0.05], [1.5]]  # before any evidence, firing speaks for toxicity
    of = label.sum(1, keepdims=True) + [[10.0], [5.0]]
    scale = max(len(known), 100) / max(count.sum(), 1)  # the corpus weighs as much as the labelled rows
    fires, together = seen / of, np.zeros((votes.shape[1],) * 2)
    for _ in range(rounds):
        evidence = votes * np.maximum(np.log(fires[1] / fires[0]), 0) / (1 + votes @ together)
        toxic = 1 / (1 + np.exp(-np.minimum(evidence.sum(1) + np.log(prior / (1 - prior)), 30)))
        voted = votes.any(1)
        silent = max(prior * count.sum() - (toxic * count)[voted].sum(), 0) / max(count[~voted].sum(), 1)
        toxic = np.where(voted, toxic, min(silent, 0.05))
        both = np.stack([(1 - toxic) * count, toxic * count]) * scale
        fires = (seen + both @ votes) / (of + both.sum(1, keepdims=True))
        off = votes - fires[1]
        spread = (off * both[1][:, None]).T @ off
        size = np.sqrt(np.maximum(np.diag(spread), 1e-9))
        together = np.clip(spread / np.outer(size, size), 0, 1) * (1 - np.eye(len(size)))
    return toxic


def fit_linear(texts: np.ndarray, terms: np.ndarray, target: np.ndarray, n_terms: int, rounds: int = 300,
               decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on the terms that texts hold, towards soft labels."""
    weights, base = np.zeros(n_terms), 0.0
    if not len(target):
        return weights, base
    seen = np.bincount(terms, minlength=n_terms) + 1.0
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-(base + np.bincount(texts, weights[terms], len(target)))))
        error = target - p
        weights += 4 * (np.bincount(terms, error[texts], n_terms) / seen - decay * weights)
        base += error.mean() / max((p * (1 - p)).mean(), 1e-4)
    return weights, base


def score_toxicity(docs: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", most_labelled: int = 12_000, most_fitted: int = 50_000) -> DataFrame:
    """Learn toxicity from labelled ids and score every row of `docs`.

    At most `most_labelled` labelled rows, chosen by a hash of the id, give
    terms (8,000 at most) and the share of toxic texts. Those that hardly differ
    and have the same label count once. The votes of all rows fit the label
    model; the classifier learns from its verdicts on `most_fitted` rows.
    Returns `doc_id` and `score`, the probability of toxicity.

    Null and empty texts hold no term and score low. Repeated rows and ids are
    scored row by row. Rows without id or label teach nothing; without
    labelled rows the given insults alone vote. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, term, samples = terms_of(part["text"])
                pair = np.unique(owner * HASHES + term)
                bounds = np.searchsorted(pair, np.arange(len(part) + 1) * HASHES).astype(np.int32)
                terms = pa.ListArray.from_arrays(pa.array(bounds), pa.array((pair % HASHES).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["label"], part["digest"], terms, *map(pa.array, samples.T.copy())],
                                                 ["label", "digest", "terms", "one", "other"])

    sample = (labelled.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    known = (rows.join(F.broadcast(sample), "doc_id").withColumn("digest", F.xxhash64("text"))
             .mapInArrow(list_terms, "label int, digest long, terms array<int>, one long, other long")
             .groupBy("label", "one", "other").agg(F.min_by("terms", "digest").alias("terms"), F.min("digest").alias("digest"))
             .orderBy("digest", "label", "one", "other").limit(most_labelled).select("label", "terms").toArrow().combine_chunks())
    toxic, (owner, term) = known["label"].to_numpy().astype(int), flat(known["terms"].combine_chunks())
    learned = learn_lexicon(owner, term, toxic)
    known_votes = learned.poll(*learned.find(owner, term), len(toxic))
    lexicon = spark.sparkContext.broadcast(learned)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = lexicon.value
        for batch in batches:
            for part in slices(batch, "text"):
                owner, place = lex.find(*terms_of(part["text"])[:2])
                votes = lex.poll(owner, place, len(part))
                bounds = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                terms = pa.ListArray.from_arrays(pa.array(bounds), pa.array(place.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(votes), terms], ["doc_id", "votes", "terms"])

    voted = rows.mapInArrow(vote, f"doc_id {kind}, votes long, terms array<int>").checkpoint()
    patterns = voted.groupBy("votes").count().toArrow()  # 2 ** voters at most
    votes = patterns["votes"].to_numpy()
    verdict = label_votes(votes_matrix(votes), patterns["count"].to_numpy().astype(float),
                          votes_matrix(known_votes), toxic)

    fitted = (voted.orderBy(F.xxhash64("doc_id", "terms")).limit(most_fitted)
              .select("votes", "terms").toArrow().combine_chunks())
    order = np.argsort(votes)
    target = verdict[order][np.searchsorted(votes[order], fitted["votes"].to_numpy())]
    weights, base = fit_linear(*flat(fitted["terms"].combine_chunks()), target, len(learned.terms))
    model = spark.sparkContext.broadcast((weights, base))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, base = model.value
        for batch in batches:
            owner, terms = flat(batch["terms"])
            total = base + np.bincount(owner, weights[terms], len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    return voted.select("doc_id", "terms").mapInArrow(score, f"doc_id {kind}, score double")
