"""Reading the source tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of a source table: one Parquet dataset per table, ``<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a source table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, required: list[str], what: str) -> DataFrame:
    """Fail early, naming the table, when a required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; it has {df.columns}")
    return df


def register_source_tables(spark: SparkSession, base_dir: str, names: list[str],
                           database: str) -> None:
    """Expose source tables in the catalog as external tables over their files.

    Nothing is copied; each catalog entry points at ``<name>.parquet``.  An entry of
    that name for another folder's table is replaced; its files stay.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=table_path(base_dir, name),
                                  source="parquet")
