"""The lake: the folder of tables a job writes (staging, history, marts, published).

Every table is a Parquet dataset under one root.  On a cluster the root must
be shared storage; by default it is a fresh folder under the session's
``spark.checkpoint.dir``, so each job run that names no lake writes apart from
every other.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@functools.cache
def _local_folder() -> str:
    """One scratch folder per process, for sessions whose tasks run inside that process."""
    return tempfile.mkdtemp(prefix="ledgerflow-")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors see: ``spark.checkpoint.dir``.

    Only a local session, whose tasks share the driver's disk, may do without
    the setting and gets a new temporary folder.  On a cluster its absence is an error.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        return _local_folder()
    raise ValueError("no shared folder: set spark.checkpoint.dir to storage that the driver and "
                     "all executors reach, or name the lake's root")


class Lake:
    """A root folder of Parquet tables and the catalog database that names them."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Each root has its own catalog database, so lakes never repoint each other's tables.
        self.database = database or f"ledgerflow_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """The given root, or a new run folder under the session's shared folder."""
        if root is not None:
            return cls(spark, root)
        return cls(spark, f"{shared_folder(spark)}/ledgerflow/{uuid.uuid4().hex[:16]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (a reader with a schema checks the path only)."""
        try:
            self.spark.read.schema("_probe int").parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise
        return True

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table of the lake; partition filters on it prune folders."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def replace(self, df: DataFrame, name: str, by: list[str] | None = None) -> DataFrame:
        """Write the table, replacing its previous contents, and return it read back; partitioned when ``by`` is given."""
        writer = df.write.mode("overwrite")
        if by:
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*by)
        writer.parquet(self.path(name))
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str, by: list[str]) -> None:
        """Replace only the partitions present in ``df``; all others stay as they are.

        With adaptive execution on, the ``rebalance`` hint clusters rows by the
        partition columns, so each output partition gets few files, while a
        large partition is split over several writers instead of sending a
        whole run through one task.  Without it, rows are written where they
        are, so no single task ever holds a whole partition.
        """
        adaptive = self.spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        out = df.hint("rebalance", *by) if adaptive else df
        (out.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*by).parquet(self.path(name)))

    def partition_path(self, name: str, values: dict[str, int]) -> str:
        """Folder of one partition, in the ``column=value`` layout partition discovery reads."""
        return self.path(name) + "".join(f"/{k}={v}" for k, v in values.items())

    def replace_partition(self, df: DataFrame, name: str, values: dict[str, int]) -> None:
        """Replace exactly one partition, also when ``df`` is empty.

        The rows, without their partition columns, overwrite that partition's
        folder; every other partition is untouched.  With adaptive execution
        the rows are rebalanced into files of the advisory size.
        """
        adaptive = self.spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        out = df.drop(*values)
        if adaptive:
            out = out.hint("rebalance")
        out.write.mode("overwrite").parquet(self.partition_path(name, values))

    def append(self, df: DataFrame, name: str, by: list[str] | None = None) -> None:
        """Add rows to the table, partitioned when ``by`` is given."""
        writer = df.write.mode("append")
        if by:
            writer = writer.partitionBy(*by)
        writer.parquet(self.path(name))

    def catalog_database(self) -> str:
        """The catalog database of this lake, created on first use."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                       f"LOCATION '{self.path('_catalog')}'")
        return self.database

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Create or replace an external catalog table over files in the lake.

        Other tables of the database are left untouched.  Returns the table
        read back through the catalog.
        """
        db = self.catalog_database()
        (df.write.mode("overwrite").format("parquet")
           .option("path", self.path(f"published/{table}"))
           .saveAsTable(f"`{db}`.`{table}`"))
        return self.spark.table(f"`{db}`.`{table}`")
