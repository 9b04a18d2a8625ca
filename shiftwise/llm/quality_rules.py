"""Line-first cleaning: drop lines that fail a rule, then texts that lost too much.

Everything is a column expression, so a text never leaves the JVM and no row
is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = "#*$%&|<>"
SEPARATORS = "|»·"
#: What no punctuation or navigation rule counts; capitals and marks remain.
PLAIN = r"[^#*$%&|<>»·!?\p{Lu}]+"
#: Phrases of notices that sites repeat on every page, by language.
NOTICES = {
    "en": r"all rights reserved|terms of (use|service)|privacy policy|cookie policy|(uses|accept( all)?) cookies"
          r"|enable javascript|subscribe to our|sign up for|log ?in to|click here|lorem ipsum|powered by|share (this|on)",
    "de": r"alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|verwendet cookies|cookies akzeptieren"
          r"|javascript aktivieren|newsletter abonnieren|hier klicken|klicken sie hier|jetzt registrieren",
    "fr": r"tous droits réservés|conditions d['’]utilisation|mentions légales|politique de confidentialité"
          r"|utilise des cookies|accepter (tous )?les cookies|activer javascript|abonnez-vous à|cliquez ici",
    "es": r"todos los derechos reservados|(términos|condiciones) de uso|aviso legal|política de (privacidad|cookies)"
          r"|(usa|utiliza|aceptar( todas)?( las)?) cookies|activar javascript|suscríbete a|haga clic aquí",
}
BOILERPLATE = rf"(?iu)(?<!\p{{L}})({'|'.join(NOTICES.values())})(?!\p{{L}})"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, characters: str) -> Column:
    """How many of the given characters a text holds."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def repeated_words(words: Column, n: int = 3) -> Column:
    """Words that lie in an `n`-word window found twice or more in the text.

    The windows' hashes are sorted together with their positions; equal
    neighbours are repeats, and their positions, in order again, are summed as
    a union of spans. Texts without a repeated window skip the sort.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, n))),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(placed, lambda found: let(F.sort_array(F.transform(
            F.filter(found, lambda x, i: (x.h == F.get(found, i - 1).h) | (x.h == F.get(found, i + 1).h)
                     | F.lit(False)),
            lambda x: x.i)), union_length))

    def union_length(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(n), F.coalesce(F.get(at, i + 1) - p, F.lit(n)))),
            F.lit(0), lambda total, length: total + length)

    return let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes))
               .otherwise(0))


def fails(line: Column) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule; blank lines pass."""
    length = F.length(line)
    label = (length < 30) & (F.size(F.split(F.trim(line), " ")) < 3) & ~line.rlike(r"[.!?:;,\"'”»…)。！？]\s*$")
    notice = (length < 200) & line.rlike(BOILERPLATE)

    def marked(marks: Column) -> Column:
        shouted = F.length(F.regexp_replace(marks, r"\P{Lu}+", ""))
        return (
            (count_of(marks, SYMBOLS) * 20 > length)
            | ((count_of(marks, "!?") > 3) & (count_of(marks, "!?") * 20 > length))
            | ((length > 20) & (shouted * 2 > length))
            | ((count_of(marks, SEPARATORS) >= 3) & (count_of(marks, SEPARATORS) * 40 > length)))

    return (F.trim(line) != "") & (label | notice | let(F.regexp_replace(line, PLAIN, ""), marked))


def clean_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5, min_words: int = 50,
                max_repeated: float = 0.5) -> DataFrame:
    """Judge each text and clean it line by line.

    Adds `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`
    (see `repeated_words`), `base_failed` (under `min_words` words, or over
    `max_repeated` of them repeated), `clean_text` (the lines that pass every
    rule) and `kept`: false if the base rules fail or if the removed lines held
    over `max_loss` of the text's characters.

    A null text counts as empty and is not kept. Repeated rows and repeated ids
    are judged row by row. Columns of the input with the names of added ones
    are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    added = let(whole, lambda t: let(words_of(t), lambda words: let(F.split(t, "\n"), lambda lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count_of(t, SYMBOLS).cast("long").alias("n_symbols"),
        let(F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]")),
            lambda full: F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter(lines, lambda line: ~fails(line)), "\n").alias("clean_text"),
    ))))
    out = docs.withColumn("__judged", added)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text"]
    out = out.withColumns({name: F.col("__judged")[name] for name in names}).drop("__judged")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.length("clean_text") >= (1 - max_loss) * F.length(whole)
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & left)
