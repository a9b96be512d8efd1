"""Typed people rows from landed all-text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.functions.people import age_from_text
from ledgerflow.sources.tables import require_columns

PEOPLE_COLUMNS = ["full_name", "age", "city", "hobby", "phone", "file_name"]
PEOPLE_TEXT_SCHEMA = StructType([StructField(c, StringType(), True) for c in PEOPLE_COLUMNS])


def declared_text(raw: DataFrame) -> DataFrame:
    """The landed lines reconciled to the declared all-text schema, in declared column order.

    Missing columns are an error rather than silently NULL; nothing is inferred.
    """
    require_columns(raw, PEOPLE_COLUMNS, "people")
    return raw.to(PEOPLE_TEXT_SCHEMA)


def typed_people(raw: DataFrame) -> DataFrame:
    """People rows with age as an integer (NULL unless the text is ASCII digits), text kept as is."""
    text = declared_text(raw)
    return text.select("full_name", age_from_text("age").alias("age"), "city", "hobby", "phone",
                       "file_name")
