"""Operators that compare texts or sum over them, against brute force and round trips."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftwise.llm import decontamination, line_dedup, mixing, near_duplicates, token_files
from shiftwise.llm.rows import number_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def table(spark, texts, **extra):
    names = "".join(f", {name} string" for name in extra)
    return spark.createDataFrame([(i, t, *extra.values()) for i, t in enumerate(texts)], f"doc_id long, text string{names}")


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = ["".join(rng.choice("abcdef") for _ in range(4)) for _ in range(120)]
        for edits in (0, 0, 1, 1, 2, 4, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += [None, None, "", "two words", "Two, words!", "?!", texts[0].upper()]
    docs = number_rows(table(spark, texts, group="x"))
    found = near_duplicates.group_near_duplicates(docs).join(docs.select("row", "doc_id"), "row")
    got = {r.doc_id: r for r in found.collect()}

    root = list(range(len(texts)))
    sets = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if (texts[i] == texts[j]) or (a and len(a & b) >= 0.8 * len(a | b)):
                old, new = root[i], root[j]
                root = [new if x == old else x for x in root]
    groups = lambda names: sorted(sorted(i for i in range(len(texts)) if names[i] == x) for x in set(names))
    assert groups(root) == groups([got[i].group for i in range(len(texts))])
    assert sum(r.kept for r in got.values()) == len(set(root))
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_similar_texts_meet_without_a_central_one(spark, monkeypatch):
    base = [f"word{i}" for i in range(200)]
    centre, left = " ".join(base), " ".join(base[:150] + [f"other{i}" for i in range(50)])
    docs = number_rows(table(spark, [centre, left, left + " end", "something else"]))
    ids = {r.doc_id: r.row for r in docs.collect()}
    pairs = spark.createDataFrame([sorted((ids[0], ids[i]), reverse=True) for i in (1, 2)], "a long, b long")
    monkeypatch.setattr(near_duplicates, "pair_with_central", lambda buckets: pairs)  # both meet the central text only
    got = {r.row: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert got[ids[1]].group == got[ids[2]].group != got[ids[0]].group
    assert [got[ids[i]].n_confirmed for i in range(4)] == [0, 1, 1, 0]


def test_benchmark_windows_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["Boat", "sea", "é", "7", "harbour", "x"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [say(30), say(13), say(5), say(1) + "-unique", None, "", "?!"]
    texts = [say(rng.randint(0, 60)) for _ in range(40)]
    texts += [None, "", items[0].upper(), "so " + items[0] + " it ends", items[0]]
    for _ in range(60):  # parts of an item just long enough or too short to count, between other words
        start, n = rng.randint(0, 18), rng.randint(11, 16)
        texts.append(" ".join([say(rng.randint(0, 5)), *words(items[0])[start : start + n], say(rng.randint(0, 5))]))
    benchmark = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(items)], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_benchmark(table(spark, texts, n_words="x"), benchmark).collect()}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, passage in enumerate(items):
            w = words(passage)
            size = min(13, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if w else set()
            places = [k for k in range(len(own) - size + 1) if tuple(own[k : k + size]) in windows]
            hit.update(k + j for k in places for j in range(size))
            if places and item:  # the first item has no id
                found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(own), len(hit), sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    none = decontamination.find_benchmark(table(spark, texts), benchmark.limit(0))
    assert none.agg(F.sum("n_hit")).first()[0] == 0
    assert decontamination.find_benchmark(table(spark, []), benchmark).count() == 0


def test_neighbouring_windows_share_fingerprints():
    text = " ".join(f"word{i}" for i in range(5000))
    batch = pa.RecordBatch.from_arrays([pa.array([text, None, "word1 word2", text[:100]])], ["text"])
    n_words, found = decontamination.fingerprints(batch, [13], 5, None)
    assert n_words.to_pylist()[:3] == [5000, 0, 2] and [len(x) for x in found][1:3] == [0, 0]
    places = sorted({f["start"] for f in found[0].as_py()})
    assert len(places) < 5000 / 4
    assert max(b - a for a, b in zip(places, places[1:])) <= 9  # each window of nine sequences has one


def test_later_copies_of_line_runs_go(spark):
    rng = random.Random(3)
    lines = ["a b c", "d e", "f g h i", "", "k", "l m n o p q r"]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 9))) for _ in range(14)] + [None, "", "\n", "a b c"]
    split = [t.split("\n") if t is not None else [] for t in texts]
    places = {}
    for i, own in enumerate(split):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[a:b]) >= 6:
                    places.setdefault(tuple(own[a:b]), []).append((i, a))
    gone = {(i, a + k) for run, found in places.items() for i, a in sorted(found)[1:] for k in range(len(run))}
    expected = ["\n".join(x for k, x in enumerate(own) if (i, k) not in gone) if t is not None else None
                for i, (t, own) in enumerate(zip(texts, split))]
    docs = table(spark, texts, n_lines="x").coalesce(1)
    got = line_dedup.drop_repeated_runs(docs, least_words=6).orderBy("doc_id").collect()
    assert [r.text for r in got] == expected
    assert [r.n_removed for r in got] == [sum(i == j for j, _ in gone) for i in range(len(texts))]
    assert line_dedup.drop_repeated_runs(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_pieces_are_cut_as_the_tokenizer_does(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_files.Encoder(file.read())
    rng = random.Random(1)
    parts = [*"ab Zé½²Ⅷ٣9_'st-!\n\t\r\x0b\x1c\x85\xa0　​中한́🙂ªǅ", "'re", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    whole = encoder.encode_whole(texts)
    assert all(np.array_equal(a, b) for a, b in zip(encoder.encode(texts), whole))


def test_token_files_round_trip(spark, tokenizer_file):
    texts = ["One text.", None, "", "Ein längerer Text — mit 12 Wörtern!" * 50, "One text."]
    ids = [5, 3, None, -1, 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, start string")
    shards = token_files.write_tokens(docs, tokenizer_file)
    got = token_files.read_tokens(shards).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    expected = sorted(zip(ids, texts), key=lambda x: (x[0] is not None, x[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in expected]
    for row, (_, text) in zip(got, expected):
        tokens = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(tokens), zlib.crc32(tokens.tobytes()))
        start += len(tokens)
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), tokenizer_file)).count() == 0


def test_rates_bring_domains_to_their_shares(spark):
    rng = random.Random(6)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(3)) for _ in range(rng.randint(20, 80)))
    rows = [(i, say("abcd") if i % 4 else say("wxyz"), "left" if i % 4 else "right") for i in range(400)]
    rows += [(400, None, None), (401, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    labelled = docs.where("doc_id < 200").select("text", F.col("rate").alias("domain"))
    got = mixing.mix(docs, labelled, {"left": 0.5, "right": 0.5})
    reached = [F.sum(F.col("rate") * F.col("n_tokens") * F.col("posteriors")[i]) for i in (0, 1)]
    sums = got.agg(*reached, F.sum("n_tokens")).first()
    assert abs(sums[0] / sums[2] - 0.5) < 0.01 and abs(sums[1] / sums[2] - 0.5) < 0.01
    assert got.count() == 402 and got.where("copies < floor(rate) or copies > ceil(rate)").count() == 0
    assert mixing.mix(docs, labelled, {"left": 0.9, "right": 0.1}, least_rate=1.0).where("copies < 1").count() == 0
    sums = mixing.mix(docs, labelled, {"left": 0.2, "right": 0.8}, least_rate=1.0).agg(*reached).first()
    assert abs(sums[0] / sum(sums) - 0.2) < 0.01
    assert mixing.mix(docs.limit(0), labelled, {"left": 1.0}).count() == 0
    assert mixing.mix(docs, labelled.limit(0), {"left": 0.5, "right": 0.5}).count() == 402
