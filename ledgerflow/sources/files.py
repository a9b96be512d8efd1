"""CSV and plain-text sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV options that keep every value exactly: no trimming on write, quoted empty
# strings distinct from unquoted NULLs, and values with line breaks readable.
EXACT_CSV_WRITE = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "encoding": "UTF-8",
    # Multi-line values make CSV files unsplittable on read, so files stay bounded.
    "maxRecordsPerFile": "1000000",
}
EXACT_CSV_READ = {
    "header": "true",
    # Only an unquoted empty field is NULL; a quoted "" stays an empty string.
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def all_text_schema(columns: list[str]) -> StructType:
    """A schema declaring every column as nullable text."""
    return StructType([StructField(c, StringType(), True) for c in columns])


def csv_scan_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema; nothing is inferred."""
    return spark.read.options(**EXACT_CSV_READ).schema(schema).csv(path)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV inferring types (costs an extra scan; phones and zips lose zeros)."""
    return spark.read.options(header="true", inferSchema="true").csv(path)


def csv_scan_raw(spark: SparkSession, directory: str, columns: list[str],
                 glob: str = "*.csv", file_name_column: str | None = "file_name") -> DataFrame:
    """Read a landing directory of headed CSVs as all-text rows.

    Only files matching ``glob`` are read, so stale ``.csv.bak`` copies and
    other files in the directory are ignored.  The source file name is kept.
    """
    df = (spark.read.options(**EXACT_CSV_READ).option("pathGlobFilter", glob)
          .schema(all_text_schema(columns)).csv(directory))
    if file_name_column:
        df = df.withColumn(file_name_column, F.col("_metadata.file_name"))
    return df


def csv_sink(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing earlier output, keeping values exact."""
    df.write.mode("overwrite").options(**EXACT_CSV_WRITE).csv(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column; only a line feed ends a line."""
    return spark.read.option("lineSep", "\n").text(path)


def text_sink(df: DataFrame, path: str, column: str = "value", mode: str = "overwrite") -> None:
    """Write one string column as plain UTF-8 lines; NULL is written as an empty line."""
    (df.select(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("value"))
       .write.mode(mode).text(path))
