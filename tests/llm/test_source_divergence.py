"""Divergence of sources against whole-number arithmetic on plain dictionaries."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa

from shiftwise.llm.source_divergence import compare_cell, compare_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "lang string, source string, text string, value string"


def plain(rows, least, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in {k for k, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(found):
            total = sum(found[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 2) // total for t in kept}

        own = {source: shares(found) for (k, source), found in list(counts.items()) if k == lang}
        whole = shares(sum((counts[lang, source] for source in own), Counter()))
        for source, p in own.items():
            pairs = {s: sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept) for s, q in own.items() if s != source}
            telling = {t: (p[t] - whole[t]) ** 2 // (p[t] + whole[t])
                       for t in kept if counts[lang, source][t] and p[t] > whole[t]}
            for part, values, most in (("pair", pairs, None), ("term", telling, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return out


def test_equals_plain_arithmetic_for_any_blocks(spark):
    rng = random.Random(3)
    terms = ["Été", "the", "The", "ab1cd", "ß", "word", "日本", "x-y", "zebra"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "d", "", None]),
             " ".join(rng.choices(terms, [rng.random() for _ in terms], k=rng.randrange(30)))) for _ in range(150)]
    rows += [("en", "empty", None), ("en", "numbers", "1 2 3"), ("xx", "alone", "few words"), ("xx", "other", "more")] + rows[:5]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    expected = plain(rows, 4, 3)
    for term_block, source_block in ((4096, 64), (3, 2)):
        got = compare_sources(docs, 4, 3, term_block, source_block).collect()
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_no_documents(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_very_long_text(spark):
    text = "lorem Ipsum " * 300_000
    got = compare_sources(spark.createDataFrame([("la", "a", text, ""), ("la", "b", "ipsum", "")], SCHEMA), 1).collect()
    assert {tuple(r) for r in got} == plain([("la", "a", text), ("la", "b", "ipsum")], 1, 10)


def test_a_pair_has_one_name_whatever_the_order_of_its_sources():
    def cell(*sources):
        return pa.table({
            "lang": ["en"] * 2, "source": list(sources), "source_block": [0, 0], "total": [4, 4], "n_terms": [1, 1], "width": [1, 1],
            "counts": pa.array([[{"position": 0, "n": 4 if source == "a" else 1}] for source in sources],
                               pa.list_(pa.struct([("position", pa.int32()), ("n", pa.int64())])))})

    one, other = compare_cell(cell("a", "b")).to_pylist(), compare_cell(cell("b", "a")).to_pylist()
    assert one == other and [(r["source"], r["item"]) for r in one] == [("a", "b")]
