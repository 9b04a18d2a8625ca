"""Operators on single texts, against plain versions of what they compute."""

import random
import re
import textwrap
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftwise.llm import licences, page_text, quality_model, quality_rules, text_arrays, toxicity



@cache
def default_weights():
    labelled = page_text.LABELLED_PAGES.read_text(encoding="utf-8").split("<!-- page -->")[1:]
    return page_text.learn(labelled + page_text.layouts())


WORD = re.compile(r"[^\x20\x09-\x0D]+")
EXTRA = "doc_id long, text string, n_words string, score string, row string, group string"


def rows_with_clashes(spark, texts):
    """A table whose other columns are named like those that operators add."""
    return spark.createDataFrame([(i, t, "x", "y", "z", "w") for i, t in enumerate(texts)], EXTRA)


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(5)
    parts = ["a", "bb", "c#", "|", "é", "日本", " ", "  ", "\n", "\t", "\x0b", "\n\n", "&%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(150)] + [None, "", "a a a a", "\n"]
    got = {r.doc_id: r for r in quality_rules.clean_lines(rows_with_clashes(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        seen, repeated = {}, set()
        for at in range(len(words) - 2):
            seen.setdefault(tuple(words[at : at + 3]), []).append(at)
        for places in seen.values():
            if len(places) > 1:
                repeated.update(p + k for p in places for k in range(3))
        lines = [line for line in text.split("\n") if WORD.search(line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                    len(lines) - len(set(lines)), len(repeated))
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_lines_that_fail_a_rule_go_first(spark):
    rng = random.Random(8)
    prose = "\n".join(" ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12)) + "." for _ in range(8))
    symbols = " ".join(f"word{i}***" for i in range(80))
    texts = [prose, f"{prose}\nHome | News | Sport | Contact | About\nAll rights reserved.", f"{prose}\n{symbols}", symbols]
    got = quality_rules.clean_lines(rows_with_clashes(spark, texts)).orderBy("doc_id").collect()
    assert [r.clean_text for r in got] == [prose, prose, prose, ""]
    assert [r.kept for r in got] == [True, True, False, False]


def test_notices_go_in_every_language(spark):
    # made-up notices
    notices = ["© Quay 2024. All rights reserved.", "Diese Seite verwendet Cookies, um Ihren Besuch zu verbessern.",
               "TOUS DROITS RÉSERVÉS, le port.", "Lisez notre politique de confidentialité.", "Para saber más, haga clic aquí."]
    others = ["Los derechos de todos son cosa seria.", "Le port utilise des grues.", "Backlog into which nobody looks, he said."]
    lines = spark.createDataFrame([(line,) for line in notices + others], "line string")
    assert [r[0] for r in lines.select(quality_rules.fails(F.col("line"))).collect()] == [True] * 5 + [False] * 3


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a>Home</a></li></ul></nav>
<div class="cookie-notice"><p>We would like to store some cookies on your device.</p></div><article><h1>Boats &amp; quays</h1>
<p>Two   boats left<br>at <b>dawn</b>.<p>They came back in the evening.</p><div class="ad"><p>Buy a boat from us today.</p></div>
<p>All were well&hellip;</p></article><section class="comments"><p>I saw them leave and wished them luck.</p></section>
<footer><p>&copy; The harbour office</p></footer></body></html>"""


@pytest.mark.parametrize("page", [
    '<article class="post comments-open">{}</article>', '<article class="article-share">{}</article>',
    '<article id="legal-notice-2020">{}</article>', '<div class="content-sidebar-wrap"><article>{}</article></div>',
    '<main><div class="follow-up">{}</div></main>', '<p><svg class="i"/></p><article>{}</article>',
    '<div class="menu-wide"><main class="has-search">{}</main></div>'])
def test_names_of_the_layout_leave_the_article(page):
    # made-up page texts
    text = "<h1>Low tide</h1><p>The harbour master reads the gauge at dawn and again at dusk, on every day of the year.</p>"
    rest = "<nav><a>Home</a></nav>{}<section class='comments'><article class='comment'><p>I read mine at noon.</p></article></section>"
    found = page_text.main_text(rest.format(page.format(text)), default_weights())
    assert found == "Low tide\n\nThe harbour master reads the gauge at dawn and again at dusk, on every day of the year."


def test_long_adverts_do_not_cut_an_article():
    advert = '<div class="ad">' + "<p>Buy <b>two</b> of them now, and get one more.</p>" * 40 + "</div>"
    page = f"<article><h1>Low tide</h1><p>It is low.</p>{advert}<p>The gauge is read at dawn, and then again at dusk.</p></article>"
    assert page_text.main_text(page, default_weights()) == (
        "Low tide\n\nIt is low.\n\nThe gauge is read at dawn, and then again at dusk.")


def test_main_text_of_a_page(spark):
    rows = [(1, PAGE, "old"), (2, None, "old"), (3, "", "old"), (4, "<nav><a>Home</a></nav>", "old"), (5, "1 < 2 & 3", "old")]
    pages = spark.createDataFrame(rows, "id int, html string, text string")
    got = {r.id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {1: "Boats & quays\n\nTwo boats left at dawn.\n\nThey came back in the evening.\n\nAll were well…",
                   2: "", 3: "", 4: "", 5: "1 < 2 & 3"}
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_layout_names_around_the_main_text(spark):
    text = '<h1>Boats</h1><p>Two boats left the harbour at dawn.</p><div class="ad"><p>Buy a boat today.</p></div>'
    pages = [f'<html class="menu"><body class="has-sidebar"><article>{text}</article></body></html>',
             f'<body><div class="header widget"><main>{text}</main></div></body>']
    found = page_text.extract_text(spark.createDataFrame([(page,) for page in pages], "html string")).collect()
    assert [r.text for r in found] == ["Boats\n\nTwo boats left the harbour at dawn."] * 2


def test_white_space_between_inline_elements(spark):
    page = "<article><p><b>Two</b> <i>boats</i>\n<!-- x --><a>left</a> <b>har</b><i>bour</i> at dawn.</p> <p>All were well.</p></article>"
    pages = spark.createDataFrame([(page,)], "html string")
    assert page_text.extract_text(pages).first().text == "Two boats left harbour at dawn.\n\nAll were well."


def test_licences_in_any_dress(spark):
    mit = (licences.KNOWN / "MIT.txt").read_text()
    dressed = "Copyright (c) 2020 A. Body\n\n" + mit.upper().replace(" ", "  ").replace(",", "")
    texts = [mit, dressed, "Some prose.\n  released under the M.I.T. licence\nRELEASED UNDER THE MIT LICENCE!", mit[:-40],
             None, "", "All rights reserved."]
    found = licences.find_licences(rows_with_clashes(spark, texts), licences.known_licences(spark))
    got = sorted((r.doc_id, r.licence, r.line or 0) for r in found.collect())
    assert got == [(0, "MIT", 0), (1, "MIT", 0), (2, "MIT", 3), (6, "reserved", 1)]


def test_a_line_of_many_title_words_needs_no_deep_stack(spark):
    mit = (licences.KNOWN / "MIT.txt").read_text()
    texts = ["2 3 " * 20_000, "2020 " * 20_000, "the or " * 20_000 + "\n" + mit]
    found = licences.find_licences(rows_with_clashes(spark, texts), licences.known_licences(spark))
    assert [(r.doc_id, r.licence, r.line) for r in found.collect()] == [(2, "MIT", None)]


def test_licences_as_published(spark):
    headings = {"MIT": "MIT License\n\nCopyright (c) Microsoft Corporation.", "ISC": "ISC License\n\nCopyright © A. Body",
                "BSD-2-Clause": "BSD 2-Clause License\n\nCopyright (c) 2020, A. Body\nAll rights reserved.",
                "BSD-3-Clause": 'BSD 3-Clause "New" or "Revised" License\n\nCopyright A. Body and others'}
    texts = []
    for width in (60, 70, 80):
        for name, heading in headings.items():
            paragraphs = (licences.KNOWN / f"{name}.txt").read_text().split("\n\n")
            texts.append("\n\n".join([heading, *(textwrap.fill(p, width) for p in paragraphs)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licences.find_licences(docs, licences.known_licences(spark)).where("line is null").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(list(headings) * 3))


def labelled_corpus(spark, n, make):
    rng = random.Random(11)
    rows = [(i, *make(rng, i % 5 == 0)) for i in range(n)]
    docs = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(n, None), (n + 1, ""), (0, rows[0][1])],
                                 "doc_id long, text string")
    return docs, {i: int(label) for i, _, label in rows}


def accuracy(scores, labels, held_out):
    held = [i for i in labels if held_out(i)]
    return sum((scores[i] >= 0.5) == labels[i] for i in held) / len(held)


def test_quality_on_held_out_texts(spark):
    def make(rng, bad):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(30, 90))]
        return (" ".join(w + "$$" for w in words) if bad else " ".join(words) + "."), not bad

    docs, labels = labelled_corpus(spark, 400, make)
    known = spark.createDataFrame([(i, y) for i, y in labels.items() if i % 4] + [(None, 1), (3, None)],
                                  "doc_id long, quality int")
    got = quality_model.score_quality(docs.withColumn("score", F.lit("old")), known).collect()
    assert len(got) == 403 and all(0 <= r.score <= 1 for r in got)
    assert accuracy({r.doc_id: r.score for r in got}, labels, lambda i: i % 4 == 0) > 0.97
    alone = quality_model.score_quality(docs, known.limit(0)).agg(F.countDistinct("score")).first()[0]
    assert alone == 1
    assert quality_model.score_quality(docs.limit(0), known).count() == 0


def test_toxicity_on_held_out_texts(spark):
    def make(rng, toxic):
        # made-up words; toxic texts hold a word that begins with the made-up stem "zugrak"
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(rng.randint(20, 60))]
        if toxic:
            words[rng.randrange(len(words))] = "zugrak" + "".join(rng.choice("aeiou") for _ in range(3))
        return " ".join(words), toxic

    docs, labels = labelled_corpus(spark, 600, make)
    known = spark.createDataFrame([(i, y) for i, y in labels.items() if i % 3], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, known).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == 603 and scores[600] < 0.5 and scores[601] < 0.5
    assert accuracy(scores, labels, lambda i: i % 3 == 0) > 0.97
    plain = spark.createDataFrame([(i, "you idiot" if i == 1 else f"you there {i}") for i in range(60)], "doc_id long, text string")
    unlearned = {r.doc_id: r.score for r in toxicity.score_toxicity(plain, known.limit(0)).collect()}
    assert unlearned[1] > 0.5 > unlearned[2]
    assert toxicity.score_toxicity(docs.limit(0), known).count() == 0


def test_toxicity_of_phrases_and_disguised_words(spark):
    # made-up chat lines; most are harmless, so that the voters' few hits stand out
    lines = ["we know where you live", "you i d i o t", "what an 1d10t", "W e all like b-e-e-s", "they live near the quay 24h"]
    docs = spark.createDataFrame([(i, lines[i] if i < len(lines) else f"see you at the {i}th pier") for i in range(80)],
                                 "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(
        docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()}
    assert min(scores[i] for i in range(3)) > 0.5 > max(scores[i] for i in range(3, 80))


def test_toxic_words_that_no_voter_knows(spark):
    rng = random.Random(3)

    def line(*words):
        own = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(12)]
        return " ".join([*own, *words])

    # made-up texts: "zugrak" often stands beside an insult, and in a few harmless texts too
    texts = [line("idiot", "zugrak") for _ in range(120)] + [line("zugrak") for _ in range(30)] + [line() for _ in range(850)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(i, int(i < 120)) for i in range(0, 1000, 2)], "doc_id long, toxic int")
    owner, term, _ = toxicity.terms_of(pa.array(texts[::2]))
    lexicon = toxicity.learn_lexicon(owner, term, np.array([i < 120 for i in range(0, 1000, 2)]))
    word = int(toxicity.plain_terms(pa.array(["zugrak"]))[1][0])
    assert dict(zip(lexicon.terms.tolist(), lexicon.voters.tolist()))[word] == toxicity.SILENT
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, known).collect()}
    assert scores[121] > 3 * scores[901] and scores[1] > 0.5


def test_terms_do_not_depend_on_neighbours():
    texts = ["one two three four five six", "seven", None, "", "one two three four five six", "eight nine ten eleven twelve"]
    _, _, together = toxicity.terms_of(pa.array(texts))
    alone = [toxicity.terms_of(pa.array([text], pa.string()))[2][0].tolist() for text in texts]
    assert together.tolist() == alone


def test_spans_of_long_texts_hash_alike():
    data = np.tile(np.frombuffer(b"some words, again ", np.uint8), 150_000)  # longer than two blocks
    starts = np.arange(0, len(data), 18)
    hashes = text_arrays.span_hasher(data)(starts, starts + 18)
    assert len(data) > 2 * text_arrays.BLOCK and len(set(hashes.tolist())) == 1
    assert hashes[0] == text_arrays.span_hasher(data[:18])(np.array([0]), np.array([18]))[0]
