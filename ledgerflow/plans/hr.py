"""HR reports over ``hr_data``: training-score ranks and age statistics.

Education is unknown for some employees; their ranks and statistics are
reported as ``No info`` rather than computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.ranking import masked_dense_rank, masked_group_stats, struct_key_group_stats
from ledgerflow.sources.tables import read_table

STAT_KEYS = ["department", "education", "gender"]


def training_score_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of training score, highest first, within education and gender, as text."""
    hr = read_table(spark, base_dir, "hr_data").select(
        "employee_id", "education", "gender", "avg_training_score")
    return masked_dense_rank(hr, ["education", "gender"], "avg_training_score", "education")


def employee_age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Youngest, oldest and mean age per department, education and gender, as text, sorted."""
    hr = read_table(spark, base_dir, "hr_data").select(*STAT_KEYS, "age")
    stats = masked_group_stats(hr, STAT_KEYS, "age", "education")
    return stats.orderBy(*[F.col(k).asc_nulls_first() for k in STAT_KEYS])


def struct_key_age_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The age statistics grouped by one struct key with an any-NULL education flag, sorted.

    The same rows as :func:`employee_age_stats`, computed the other way.
    """
    hr = read_table(spark, base_dir, "hr_data").select(*STAT_KEYS, "age")
    stats = struct_key_group_stats(hr, STAT_KEYS, "age", "education")
    return stats.orderBy(*[F.col(k).asc_nulls_first() for k in STAT_KEYS])
