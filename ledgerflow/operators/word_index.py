"""A stored index of all words with their places, and phrases looked up in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.lake import Lake

INDEX = "word_index"
WORDS = r"[\p{L}\p{M}\p{Nd}]+"


def words_of(text: Column) -> Column:
    """The words of a text in lower case: runs of letters, combining marks and decimal digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)), F.lower)


def store_index(lake: Lake, lines: DataFrame, line_id: str = "line_id", text: str = "value") -> None:
    """Write ``word, line_id, pos`` of every word of the lines, replacing the index.

    Rows are sorted by word, so a search reads only the parts of the files that hold its words.
    """
    places = lines.select(F.col(line_id).alias("line_id"), F.posexplode(words_of(F.col(text))).alias("pos", "word"))
    ordered = places.select("word", "line_id", (F.col("pos") + 1).alias("pos")).repartitionByRange("word", "line_id")
    lake.replace(ordered.sortWithinPartitions("word", "line_id"), INDEX)


def find_phrases(lake: Lake, phrases: list[str]) -> DataFrame:
    """``phrase, line_id, pos`` of every place where a phrase's words follow each other in a line.

    Every word found points to the place where its phrase would begin; the phrase
    stands where all its words point.
    """
    wanted = (lake.spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
              .select("phrase", words_of(F.col("phrase")).alias("words")))
    parts = wanted.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("nth", "word"))
    spelt = [row.word for row in parts.select("word").distinct().collect()]
    return (lake.read(INDEX).where(F.col("word").isin(spelt)).join(F.broadcast(parts), "word")
            .groupBy("phrase", "size", "line_id", (F.col("pos") - F.col("nth")).alias("pos"))
            .agg(F.count(F.lit(1)).alias("found")).where("found = size").select("phrase", "line_id", "pos"))
