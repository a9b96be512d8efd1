"""People jobs over the landed ``people`` lines: typed load, checks, filters and city reports.

The lines are all text.  Ages are read as integers only when the text is
ASCII digits; phones, names and cities stay text exactly as landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.functions.people import age_text_is_bad, phone_is_valid, repaired_phone
from ledgerflow.functions.text import word_at
from ledgerflow.operators.people import PEOPLE_COLUMNS, declared_text, typed_people
from ledgerflow.operators.quality import format_check
from ledgerflow.sources.files import all_text_schema, csv_scan_typed, csv_sink
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table

# The given name searched for, followed by one space, so "Петров" does not match.
NAME_FRAGMENT = "Петр "
AGE_LO, AGE_HI = 20, 30
# Cities asked about by default; text must match exactly, "г. " prefix included.
DEFAULT_CITIES = ["Новоозёрск", "Красноярск", "Белоречье", "г. Новоозёрск"]
CITY_MIN_PEOPLE = 3
TOP_CITIES = 5
# The two landed people files, stacked by the union report.
PEOPLE_FILES = ["people_a.csv", "people_b.csv"]
# Lists up to this length are an IN predicate at the scan; longer ones are joined.
INLINE_LIST_LIMIT = 1000
# Lists longer than this are joined by shuffle rather than broadcast.
BROADCAST_LIST_LIMIT = 100_000

LakeLike = Lake | str | None


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_people(read_table(spark, base_dir, "people"))


def people_typed_load(spark: SparkSession, base_dir: str, lake: LakeLike = None) -> DataFrame:
    """People rows under the declared schema, age as an integer.

    Rows whose non-NULL age text is not a whole number are also written to
    the ``people_quarantine`` table, replacing it.
    """
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    raw = declared_text(read_table(spark, base_dir, "people"))
    lk.replace(raw.where(age_text_is_bad("age")), "people_quarantine")
    return typed_people(raw)


def phone_format_check(spark: SparkSession, base_dir: str, lake: LakeLike = None) -> DataFrame:
    """Total rows, rows with an invalid phone, and whether all are valid.

    Rows with an invalid phone are written to ``phone_quarantine``, replacing it.
    """
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    raw = declared_text(read_table(spark, base_dir, "people"))
    lk.replace(raw.where(~phone_is_valid("phone")), "phone_quarantine")
    return format_check(raw, phone_is_valid("phone"))


def name_contains_filter(spark: SparkSession, base_dir: str, text: str = NAME_FRAGMENT) -> DataFrame:
    """People whose full name contains the text literally (case-sensitive, untrimmed)."""
    return _people(spark, base_dir).where(F.col("full_name").contains(text))


def age_range_filter(spark: SparkSession, base_dir: str, lo: int = AGE_LO,
                     hi: int = AGE_HI) -> DataFrame:
    """People aged ``lo`` to ``hi``, both included."""
    return _people(spark, base_dir).where(F.col("age").between(lo, hi))


def city_members_filter(spark: SparkSession, base_dir: str,
                        cities: list[str | None] | None = None) -> DataFrame:
    """People living in one of the listed cities (exact text; NULL never matches).

    A short list becomes an ``IN`` predicate that reaches the Parquet scan; a
    long one becomes a one-column table joined as a left semi join, broadcast
    when its length, known up front, is within the limit.
    """
    wanted = sorted({c for c in (cities if cities is not None else DEFAULT_CITIES) if c is not None})
    people = _people(spark, base_dir)
    if len(wanted) <= INLINE_LIST_LIMIT:
        return people.where(F.col("city").isin(wanted))
    schema = StructType([StructField("city", StringType(), False)])
    table = spark.createDataFrame([(c,) for c in wanted], schema)
    if len(wanted) <= BROADCAST_LIST_LIMIT:
        table = F.broadcast(table)
    return people.join(table, "city", "left_semi").select(*PEOPLE_COLUMNS)


def city_counts_having(spark: SparkSession, base_dir: str, n: int = CITY_MIN_PEOPLE) -> DataFrame:
    """Cities (NULL as one group) with more than ``n`` people rows, with the counts."""
    people = read_table(spark, base_dir, "people").select("city")
    return (people.groupBy("city").agg(F.count(F.lit(1)).alias("people"))
            .where(F.col("people") > n))


def city_avg_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean age per city, unrounded; NULL when no age of the city is known."""
    return _people(spark, base_dir).groupBy("city").agg(F.avg("age").alias("avg_age"))


def surname_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person with ``surname``, the first word of the full name as written."""
    people = _people(spark, base_dir)
    return people.select("*", word_at("full_name", 0).alias("surname"))


def union_city_stats(spark: SparkSession, base_dir: str, k: int = TOP_CITIES) -> DataFrame:
    """Stack the two people files; the ``k`` cities with most known first names, with mean age."""
    people = _people(spark, base_dir)
    first, second = (people.where(F.col("file_name") == f) for f in PEOPLE_FILES)
    stacked = first.unionByName(second)
    per_city = (stacked.select("city", "age", word_at("full_name", 1).alias("first_name"))
                .groupBy("city")
                .agg(F.count("first_name").alias("first_names"), F.avg("age").alias("avg_age")))
    order = [F.col("first_names").desc(), F.col("city").asc_nulls_first()]
    top = per_city.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "city", "avg_age",
                      "first_names")


def people_csv_export(spark: SparkSession, base_dir: str, lake: LakeLike = None) -> DataFrame:
    """Write all people rows to a headed CSV folder, then read it back as declared text."""
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    path = lk.path("people_csv")
    csv_sink(declared_text(read_table(spark, base_dir, "people")), path)
    return csv_scan_typed(spark, path, all_text_schema(PEOPLE_COLUMNS))


def people_phone_repair(spark: SparkSession, base_dir: str, lake: LakeLike = None) -> DataFrame:
    """Everyone's phone as landed and as ``+7`` and ten digits.

    Rows whose phone cannot be repaired are written to ``phone_repair_quarantine``, replacing it.
    """
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    raw = declared_text(read_table(spark, base_dir, "people"))
    lk.replace(raw.where(F.col("phone").isNotNull() & repaired_phone("phone").isNull()), "phone_repair_quarantine")
    return raw.select("full_name", "phone", repaired_phone("phone").alias("clean_phone"), "file_name")
