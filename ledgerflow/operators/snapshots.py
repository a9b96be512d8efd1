"""Source extracts of the bank snapshots and their run stamps.

Four extracts are taken at every run: ``person``, ``card``, ``person_adress``
and the landed ``account`` CSV lines.  Each row carries the run stamp
``ts_created`` as ISO-8601 text.  Staging keeps a run's rows with the stamp
replaced by the run instant as a timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.instants import instant_literal, parse_instant, stamped_at
from ledgerflow.sources.tables import require_columns

# Columns each extract contributes, besides the stamp.
PERSON_COLUMNS = ["guid", "gender", "age"]
CARD_COLUMNS = ["guid", "card_id", "amount"]
ADDRESS_COLUMNS = ["guid", "province", "zip"]
ACCOUNT_COLUMNS = ["guid", "account"]

# Extract name -> (source table, columns kept, columns that must exist).
EXTRACTS = {
    "person": ("person", PERSON_COLUMNS, ["guid", "ts_created"]),
    "card": ("card", CARD_COLUMNS, ["guid", "amount", "ts_created"]),
    "address": ("person_adress", ADDRESS_COLUMNS, ["guid", "ts_created"]),
    "account": ("account", ACCOUNT_COLUMNS, ["guid", "account", "file_name", "ts_created"]),
}

# Landed account files: only this suffix counts (case-sensitive), and a line
# equal to the CSV header is an echo of it, not a customer.
ACCOUNT_FILE_SUFFIX = ".csv"
ACCOUNT_HEADER = {"guid": "guid", "account": "account"}


def landed_account_lines(account: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Account lines from ``*.csv`` files, without echoed header lines; repeats kept."""
    is_header = F.lit(True)
    for column, text in ACCOUNT_HEADER.items():
        is_header = is_header & F.col(column).eqNullSafe(text)
    return account.where(F.col(file_column).endswith(ACCOUNT_FILE_SUFFIX) & ~is_header)


def run_rows(extract: DataFrame, run: str | datetime, columns: list[str],
             stamp: str = "ts_created") -> DataFrame:
    """One run's rows, with ``ts_created`` the run instant as a timestamp; repeats kept."""
    return (extract.where(stamped_at(stamp, run))
            .select(*columns, instant_literal(run).alias("ts_created")))


def all_run_rows(extract: DataFrame, columns: list[str], stamp: str = "ts_created") -> DataFrame:
    """Rows of every run, with ``ts_created`` parsed to its instant; unparsable stamps dropped."""
    parsed = extract.select(*columns, parse_instant(stamp).alias("ts_created"))
    return parsed.where(F.col("ts_created").isNotNull())


def prepare_extract(name: str, source: DataFrame) -> DataFrame:
    """Check an extract's required columns and, for accounts, keep only landed CSV lines."""
    table, _, required = EXTRACTS[name]
    require_columns(source, required, table)
    if name == "account":
        return landed_account_lines(source)
    return source
