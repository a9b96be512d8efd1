"""Applying a user's own Python function to a column.

Built-in expressions run inside the JVM and should be preferred; when a
function has no built-in form, it runs as an Arrow-batched Python UDF so
rows cross to Python in columnar batches rather than one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_python(fn: Callable, return_type: DataType | str, *columns: str | Column) -> Column:
    """``fn`` applied to the columns' values, evaluated in Arrow batches."""
    return F.udf(fn, return_type, useArrow=True)(*columns)
