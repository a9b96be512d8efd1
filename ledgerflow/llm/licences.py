"""Licence texts recognised by canonical digest.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright line.  With these made equal or removed, the whole text has one
digest, and a hash join with the digests of known texts names the licence.  A
document is looked up as a whole, and each of its lines as a text of its own,
which finds notices such as "Released under the MIT License." within other
text.  All work is done by SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.licence_texts import FULL_TEXT_DIGESTS, FULL_TEXTS, NAMES, NOTICES

# Spellings that licences use interchangeably, after lower-casing: the first form becomes the second.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
             "authorised": "authorized", "recognised": "recognized", "favour": "favor", "copyright holder": "copyright owner",
             "copyright holders": "copyright owners", "acknowledgement": "acknowledgment", "non commercial": "noncommercial",
             "http": "https", "v2": "version 2", "v3": "version 3"}
COPYRIGHT_LINE = r"^\W*(copyright\b.*(\d{4}|\(c\)|©)|\(c\)|©|all rights reserved\W*$).*"


def canonical(line: Column) -> Column:
    """A line without case, punctuation and spelling variants; a copyright line becomes empty."""
    lower = F.lower(line)
    words = F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))
    changed = words
    for old, new in SPELLINGS.items():
        changed = F.regexp_replace(changed, rf"\b{old}\b", new)
    # Few lines hold such a spelling or the word copyright; one search each spares the others the replacements.
    words = F.when(words.rlike(rf"\b({'|'.join(SPELLINGS)})\b"), changed).otherwise(words)
    return F.when(lower.rlike(COPYRIGHT_LINE), "").otherwise(words)


def _lines(text: Column) -> Column:
    """The text's canonical lines, empty ones left out."""
    return F.array_remove(F.transform(F.split(F.coalesce(text, F.lit("")), r"\R"), canonical), "")


def _digest(canonical_text: Column) -> Column:
    return F.sha2(canonical_text.cast("binary"), 256)


def known_licences(spark: SparkSession, more: list[tuple[str, str]] = ()) -> DataFrame:
    """``digest, licence, full_text`` of the known texts and notices; ``more`` adds ``(licence, text)`` pairs."""
    notices = [(licence, notice.format(name)) for licence, name in NAMES for notice in NOTICES]
    texts = [(*pair, True) for pair in (*FULL_TEXTS, *more)] + [(*pair, False) for pair in notices]
    long_texts = spark.createDataFrame(FULL_TEXT_DIGESTS, "licence string, digest string")
    return (spark.createDataFrame(texts, "licence string, text string, full_text boolean")
            .select(_digest(F.array_join(_lines(F.col("text")), " ")).alias("digest"), "licence", "full_text")
            .union(long_texts.select("digest", "licence", F.lit(True)))
            .groupBy("digest").agg(F.min("licence").alias("licence"), F.max("full_text").alias("full_text")))


def find_licences(docs: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, licence, notices`` for every document that is or holds a known licence text.

    ``licence`` names the licence that the whole document is, else null;
    ``notices`` lists the licences named by single lines.  Documents without id
    are one group; null and empty texts match nothing.
    """
    rows = docs.select(F.col(doc_id).alias("id"), _lines(F.col(text)).alias("lines")).where(F.size("lines") > 0)
    units = rows.select("id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _digest(F.array_join("lines", " ")).alias("digest"))),
        F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), _digest(line).alias("digest"))))).alias("unit"))
    return (units.select("id", "unit.*").join(F.broadcast(known), "digest")  # a few hundred digests
            .groupBy(F.col("id").alias(doc_id))
            .agg(F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
                 F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")))
