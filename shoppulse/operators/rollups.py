"""Subtotals with named grains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when


def expand_grouping_sets(
    df: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per ``grain``, setting dimensions outside that grain to null.

    Grouping the result is equivalent to using grouping sets, but the expanded rows can pass through
    several aggregations, and the grain name distinguishes a subtotal from a null value.
    """
    dimensions = {dimension for cols in grains.values() for dimension in cols}
    expanded = df.withColumn("grain", explode(lit(list(grains))))
    return expanded.withColumns(
        {
            dimension: when(
                col("grain").isin(
                    [name for name, cols in grains.items() if dimension in cols]
                ),
                col(dimension),
            )
            for dimension in sorted(dimensions)
        }
    )
