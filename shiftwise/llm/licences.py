"""Find known licences by the digest of their canonical text.

Texts that differ in case, punctuation, line breaks, titles, copyright lines or
spelling have one canonical form, and one digest. Whole documents are looked
up among licence texts, and single lines among the usual notices.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.llm.quality_rules import let

KNOWN = Path(__file__).with_name("licences")
#: Spellings that mean the same, as they read without punctuation.
SPELLINGS = {
    "licenc": "licens", "sub licens": "sublicens", "organis": "organiz", "recognis": "recogniz", "favour": "favor",
    "behaviour": "behavior", "non infring": "noninfring", "per cent": "percent", "merchantib": "merchantab",
    "copyright owner": "copyright holder", "and or": "or", "https": "http",
}
COPYRIGHT_LINE = r"^(copyright|c) (c )?(\d|by |the |yyyy|year)|^all rights reserved$|^\d{4}( \d{4})* "

#: Titles of licences whose text is often given without one, and copyright lines of any form. They count as such only
#: above the text, since a wrapped line within it may begin with "copyright" too. The words are matched without going
#: back (`++`): Java needs stack space for each word that it may go back to, and a line can have many thousands.
HEADING = (r"^((the|mit|x11|expat|bsd|isc|freebsd|new|revised|modified|simplified|or|[23]|two|three|clause|license)( |$))++$"
           r"|^(portions )?(copyright|c)( |$)")


def canonical_lines(text: Column) -> Column:
    """The lines of a text without case, punctuation and variant spellings; blank ones are empty."""
    plain = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit(" c ")), r"[^\p{L}\p{N}\n]+", " ")
    for variant, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def document_digest(lines: Column) -> Column:
    kept = F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))
    body = let(kept, lambda k: F.slice(
        k, F.greatest(F.array_position(F.transform(k, lambda line: ~line.rlike(HEADING)), True), F.lit(1)), F.size(k)))
    return F.sha2(F.array_join(body, " "), 256)


def known_licences(spark: SparkSession, folder: Path = KNOWN) -> DataFrame:
    """`licence`, `whole` (a full text, not a notice) and `text`, from a folder of
    `<licence>.txt` files and a table of notices."""
    texts = [(file.stem, True, file.read_text(encoding="utf-8")) for file in sorted(folder.glob("*.txt"))]
    notices = (folder / "notices.tsv").read_text(encoding="utf-8").splitlines()
    rows = texts + [(licence, False, notice) for licence, notice in (line.split("\t") for line in notices)]
    return spark.createDataFrame(rows, "licence string, whole boolean, text string")


def find_licences(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence text or notice found in `docs`.

    Returns `doc_id`, `licence` and `line`: null if the document as a whole is
    the licence, else the number of the notice's line, from 1. Documents
    without either have no row. Null and empty texts match nothing. Repeated
    rows and ids each report their own matches. Other columns are ignored.
    `known` is broadcast: it should be a list of some thousand texts at most.
    """

    def digests(lines: Column) -> Column:
        whole = F.struct(F.lit(None).cast("int").alias("line"), document_digest(lines).alias("digest"))
        single = F.transform(lines, lambda line, i: F.struct((i + 1).alias("line"), F.sha2(line, 256).alias("digest")))
        return F.concat(F.array(whole), single)

    lines = canonical_lines(F.col("text"))
    digest = F.when(F.col("whole"), document_digest(lines)).otherwise(F.sha2(F.array_join(lines, " "), 256))
    known = known.where(F.col("text").rlike(r"[\p{L}\p{N}]")).select("licence", "whole", digest.alias("digest")).distinct()
    found = (docs.select(F.col(doc_id).alias("doc_id"), F.explode(let(canonical_lines(F.col(text)), digests)).alias("x"))
             .select("doc_id", "x.*").withColumn("whole", F.col("line").isNull()))
    # the known texts are a fixed list, so the digests of all lines stay where they are
    return found.join(F.broadcast(known), ["digest", "whole"]).select("doc_id", "licence", "line")
