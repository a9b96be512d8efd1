"""From raw documents to token ids: the corpus operators as one pipeline.

Every stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps,
with the columns of the ``documents`` table; the last one returns token ids.
``run`` writes each stage's result to the shared folder and reads it again, so a
failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontaminate import contaminated
from ledgerflow.llm.jobs import token_digests, vocabulary
from ledgerflow.llm.language import UNKNOWN, identify_language, train_language_model
from ledgerflow.llm.minhash import near_duplicates
from ledgerflow.llm.secrets import find_secrets, labelled_strings, masked, train_ratios
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents written in some language; ``lang`` becomes the one found, also where it was unknown.

    If no document says its language, all with letters stay as they are.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    found = identify_language(docs, model)
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def identified(docs: DataFrame) -> DataFrame:
    """The documents, each once and with an id of its own.

    Rows that repeat both id and text are dropped.  Texts without id or with that of
    another text get an id made of both, above all ordinary ones.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs
    own = docs.dropDuplicates(["doc_id", "text"])
    shared = own.groupBy("doc_id").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("doc_id", F.lit(True).alias("_shared"))
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    return (own.join(shared, "doc_id", "left")
            .withColumn("doc_id", F.when(F.col("_shared") | F.col("doc_id").isNull(), made).otherwise(F.col("doc_id"))).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: five-word shingles, similarity 0.8."""
    lake = Lake.for_session(spark)
    clear = identified(docs)
    if clear is not docs:
        clear = lake.replace(clear, "identified")
    kept = near_duplicates(clear, lake).where("kept").select("doc_id")
    return clear.join(kept, "doc_id", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    held = contaminated(docs, read_table(spark, base_dir, "benchmark"), Lake.for_session(spark)).select("doc_id")
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep all documents, their secrets replaced by a mark."""
    found = find_secrets(docs, train_ratios(labelled_strings(docs)))
    return (found.withColumn("text", masked(F.col("text"), F.col("secrets")))
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(docs, vocabulary(spark))


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    lake, docs = Lake.for_session(spark), read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = lake.replace(stage(spark, docs, base_dir), f"stage_{number}")
    return docs
