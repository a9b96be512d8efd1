"""Corpus jobs: each applies one operator to a whole table and reports its result per row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import decode, read_ranks, tokenized
from ledgerflow.llm.decontaminate import contaminated
from ledgerflow.llm.language import identify_language, train_language_model
from ledgerflow.llm.licences import find_licences, known_licences
from ledgerflow.llm.minhash import near_duplicates
from ledgerflow.llm.passages import repeated_passages
from ledgerflow.llm.phrases import collocations
from ledgerflow.llm.pii import PATTERNS, find_personal_data, train_tagger
from ledgerflow.llm.search import ranked_documents
from ledgerflow.llm.secrets import KINDS, RANDOM, find_secrets, labelled_strings, span_list, train_ratios
from ledgerflow.llm.sharding import shuffled_shards, text_bytes
from ledgerflow.llm.vectors import near_vectors
from ledgerflow.llm.warc import read_archives, write_archives
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table

SHARDS = 24


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether the document is in the fifth kept from training, told by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language and score of every document, and whether it was held out from training."""
    docs = read_table(spark, base_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return (identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document in shuffled shards of equal row counts, with its size and checksum."""
    placed = shuffled_shards(read_table(spark, base_dir, "documents"), Lake.for_session(spark), SHARDS)
    return placed.select("doc_id", (text_bytes() + 8).alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: at least 85 % of three-word shingles in common."""
    return near_duplicates(read_table(spark, base_dir, "documents"), Lake.for_session(spark), size=3, percent=85)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives, read them back and report each record."""
    archives = write_archives(read_table(spark, base_dir, "pages"), Lake.for_session(spark))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _span_columns(found: DataFrame, column: str, kinds: list[str]) -> DataFrame:
    """Per document how many spans of each pattern there are, a digest of these, and all spans as text."""
    base = F.filter(column, lambda s: s["kind"].isin(kinds))
    names = F.transform(column, lambda s: s["kind"])
    counts = [(F.size(names) - F.size(F.array_remove(names, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
                        span_list(F.col(column)).alias("spans"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of secrets in every document: counts and digest of the patterns' own, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_ratios(labelled_strings(docs)))
    return _span_columns(found, "secrets", [kind for kind in KINDS if kind != RANDOM])


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spans of personal data in every document: counts and digest of the patterns' own, and all spans."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return _span_columns(find_personal_data(docs, train_tagger(docs)), "pii", list(PATTERNS))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items' ids and the largest part held."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"),
                        Lake.for_session(spark))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that are a known licence text or hold a licence notice, with the licences found."""
    return find_licences(read_table(spark, base_dir, "documents"), known_licences(spark))


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return read_ranks(spark, f"file://{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes they decode to."""
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokenized(docs.select("doc_id", "text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte-level BPE encoding of every document, decoded again."""
    return token_digests(read_table(spark, base_dir, "documents"), vocabulary(spark))


def shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents have in common with an earlier one."""
    return repeated_passages(read_table(spark, base_dir, "documents"), Lake.for_session(spark))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and group of every embedding: vectors with a cosine of at least 0.9 are linked."""
    return near_vectors(read_table(spark, base_dir, "embeddings"), Lake.for_session(spark))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, by ranked lexical search."""
    return ranked_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"),
                            Lake.for_session(spark))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, base_dir, "documents"), Lake.for_session(spark))
