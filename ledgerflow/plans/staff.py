"""Staff jobs: salaries per department, and HR data loaded from CSV without a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.types import fitting_types, known_text
from ledgerflow.sources.files import EXACT_CSV_READ, csv_sink
from ledgerflow.sources.lake import Lake
from ledgerflow.sources.tables import read_table


def department_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and top salary per department; people without a department are the NULL group.

    Salaries meet departments by exact name, every row of one with every row of the
    other.  Both sides are first aggregated per name and the repeats multiplied, so
    namesakes never make the joined rows many.
    """
    salaries = read_table(spark, base_dir, "people_salary").groupBy("name").agg(
        F.count("salary").alias("known"), F.sum("salary").alias("total"), F.max("salary").alias("top"))
    places = read_table(spark, base_dir, "people_department").groupBy("name", "department").agg(
        F.count(F.lit(1)).alias("listed"))
    times = F.coalesce("listed", F.lit(1))
    grouped = salaries.join(places, "name", "left").groupBy("department").agg(
        F.sum(F.col("known") * times).alias("known"), F.sum(F.col("total") * times).alias("total"), F.max("top").alias("max_salary"))
    return grouped.select("department", F.when(F.col("known") > 0, F.col("total").cast("double") / F.col("known")).alias("avg_salary"),
                          "max_salary")


def hr_csv_inferred_types(spark: SparkSession, base_dir: str, lake: Lake | str | None = None) -> DataFrame:
    """Export the HR data as headed CSV, find each column's type from all its values, and load it.

    The loaded rows are written to the table ``hr_typed``; returned is one row per
    column: ``position, column_name, type, value_count``.
    """
    lk = lake if isinstance(lake, Lake) else Lake.for_session(spark, lake)
    csv_sink(read_table(spark, base_dir, "hr_data"), lk.path("hr_csv"))
    texts = spark.read.options(**EXACT_CSV_READ).csv(lk.path("hr_csv"))
    found = fitting_types(texts)
    typed = [F.col(f"`{name}`") if kind == "string" else known_text(F.col(f"`{name}`")).cast(kind).alias(name)
             for name, kind, _ in found]
    lk.replace(texts.select(*typed), "hr_typed")
    return spark.createDataFrame([(place, *column) for place, column in enumerate(found, 1)],
                                 "position int, column_name string, type string, value_count bigint")
