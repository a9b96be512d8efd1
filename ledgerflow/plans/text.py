"""Text jobs over ``prose_lines``: tokenizers, token filters, counts and a text round trip.

Raw tokens are whitespace-separated runs kept exactly as written; dot-split
tokens come from the line with every full stop turned into a space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import contains_any, contains_none
from ledgerflow.operators.tokens import token_counts, token_rows
from ledgerflow.operators.word_index import find_phrases, store_index
from ledgerflow.sources.files import text_scan, text_sink
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table

# Token filters and their parameters:
LONG_TOKEN = 10                 # keep tokens longer than this many characters
DIGITS = ["0", "1", "2"]        # keep tokens holding one of these ASCII digits
SYLLABLE_KA = "ка"              # drop tokens holding this Cyrillic syllable
PREFIX_A = "а"                  # keep tokens starting with lower-case Cyrillic a (U+0430)
SIGNS = ["ъ", "ь"]              # drop tokens holding the hard or the soft sign
# Phrases looked up by default.
DEFAULT_PHRASES = ["река", "на берег", "в город", "e-mail"]

LakeLike = Lake | str | None


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prose_lines").select("line_id", "value")


def raw_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whitespace-separated token of every line, with its 1-based position."""
    return token_rows(_lines(spark, base_dir), "line_id", "value")


def dot_split_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line after turning each full stop into a space."""
    return token_rows(_lines(spark, base_dir), "line_id", "value", split_dots=True)


def long_tokens(spark: SparkSession, base_dir: str, n: int = LONG_TOKEN) -> DataFrame:
    """Dot-split tokens longer than ``n`` characters (code points)."""
    return dot_split_tokens(spark, base_dir).where(F.char_length("token") > n)


def digit_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dot-split tokens holding the ASCII digit 0, 1 or 2."""
    return dot_split_tokens(spark, base_dir).where(contains_any("token", DIGITS))


def tokens_without_ka(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dot-split tokens without the Cyrillic syllable ka (case-sensitive)."""
    return dot_split_tokens(spark, base_dir).where(~F.col("token").contains(SYLLABLE_KA))


def tokens_starting_a(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tokens starting with lower-case Cyrillic a."""
    return raw_tokens(spark, base_dir).where(F.col("token").startswith(PREFIX_A))


def tokens_without_signs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tokens holding neither the hard sign nor the soft sign."""
    return raw_tokens(spark, base_dir).where(contains_none("token", SIGNS))


def token_filter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens each tokenizer and filter yields over all lines, in one pass."""
    counters = {
        "raw_tokens": (False, None),
        "dot_split_tokens": (True, None),
        "long_tokens": (True, lambda t: F.char_length(t) > LONG_TOKEN),
        "digit_tokens": (True, lambda t: contains_any(t, DIGITS)),
        "tokens_without_ka": (True, lambda t: ~t.contains(SYLLABLE_KA)),
        "tokens_starting_a": (False, lambda t: t.startswith(PREFIX_A)),
        "tokens_without_signs": (False, lambda t: contains_none(t, SIGNS)),
    }
    return token_counts(_lines(spark, base_dir), "value", counters)


def text_round_trip(spark: SparkSession, base_dir: str, lake: LakeLike = None) -> DataFrame:
    """Write every line as plain UTF-8 text (NULL as an empty line) and read the folder back."""
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    path = lk.path("prose_text")
    text_sink(_lines(spark, base_dir), path, "value")
    return text_scan(spark, path)


def phrase_search(spark: SparkSession, base_dir: str, phrases: list[str] | None = None, lake: Lake | str | None = None) -> DataFrame:
    """Every place in the text lines where one of the phrases occurs, looked up in a stored index of all words."""
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    store_index(lk, read_table(spark, base_dir, "prose_lines"))
    return find_phrases(lk, DEFAULT_PHRASES if phrases is None else phrases)
