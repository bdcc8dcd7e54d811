"""Predicates that support Parquet filter pushdown, and a conditional sum."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when


def all_not_null(*columns: str) -> Column:
    """Return whether all ``columns`` are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in columns), lit(True))


def is_non_empty(column: str) -> Column:
    """Return whether a string column is neither null nor empty."""
    return col(column).isNotNull() & (col(column) != "")


def sum_where(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))
