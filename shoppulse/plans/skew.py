"""Mitigate data skew by detecting hot keys and distributing their rows across shuffle partitions.

Adaptive query execution cannot split a skewed window, or a join against a side that was just
aggregated on the join key. These helpers cover both cases. They use a sample whose size depends on
the number of shuffle partitions, not on the data. The sample affects only partitioning, never the
results, and the plan is left unchanged if there are no hot keys.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    explode,
    floor,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    rand,
    sequence,
    when,
    xxhash64,
)

_SAMPLE_FRACTION = 1 / 32
_SAMPLES_PER_BUCKET = 8
# Buckets are much smaller than a partition because several may hash to the same partition.
_SAMPLES_PER_PARTITION = 16 * _SAMPLES_PER_BUCKET
# A key is hot if it would fill half a partition by itself.
_HOT_KEY_SAMPLE_THRESHOLD = _SAMPLES_PER_PARTITION // 2
_MIN_PARTITIONS = 8
_MAX_PARTITIONS = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_bucket_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> Column | None:
    """Build an expression that splits each hot key into range buckets of similar size.

    Bucket ids start at 0 and increase with ``order_by``, whose columns must be integers. Rows of
    all other keys get -1. There are at most 16 buckets per shuffle partition. Returns ``None`` if
    there are no hot keys.
    """
    splits_by_key = _sample_split_points(df, keys, order_by)
    if not splits_by_key:
        return None
    split_points = sorted(
        point for key_splits in splits_by_key.values() for point in key_splits
    )
    bucket_id = _bisect_right(split_points, _sort_key(keys, order_by))
    return when(_key_hash(keys).isin(list(splits_by_key)), bucket_id).otherwise(-1)


@dataclass(frozen=True)
class Salting:
    """Salting strategy for joining a skewed DataFrame on ``keys`` to one with few rows per key.

    Rows of a hot key are salted with a hash of all their columns, and only that key's rows on the
    other side are replicated. The salt is deterministic, so task retries send each row to the same
    partition. Exact duplicates therefore share a salt, so the caller must merge them or keep a
    row id.
    """

    keys: Sequence[str]
    salts: Column | None
    column: str

    @classmethod
    def of(
        cls, skewed_df: DataFrame, keys: Sequence[str], salt_col: str = "_salt"
    ) -> "Salting":
        """Build a salting strategy by sampling ``skewed_df`` for hot keys."""
        splits_by_key = _sample_split_points(skewed_df, keys, [])
        if not splits_by_key:
            return cls(keys, None, salt_col)
        num_salts = max(len(key_splits) for key_splits in splits_by_key.values()) + 1
        return cls(
            keys,
            when(_key_hash(keys).isin(list(splits_by_key)), num_salts).otherwise(1),
            salt_col,
        )

    @property
    def on(self) -> list[str]:
        """The join keys, including the salt column if there are hot keys."""
        return [*self.keys] if self.salts is None else [*self.keys, self.column]

    def spread(self, skewed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row a salt by hashing the ``by`` columns, or all columns by default."""
        if self.salts is None:
            return skewed_df
        return skewed_df.withColumn(
            self.column, pmod(F.hash(*(by or skewed_df.columns)), self.salts)
        )

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self.salts is None:
            return lookup_df
        return lookup_df.withColumn(
            self.column, explode(sequence(lit(0), self.salts - 1))
        )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left", "left_semi"] = "inner",
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, salting any hot keys. See :class:`Salting`."""
    salting = Salting.of(skewed_df, keys)
    return (
        salting.spread(skewed_df)
        .join(salting.copy(lookup_df), salting.on, how)
        .drop(salting.column)
    )


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting each side for its own hot keys."""
    left_salting = Salting.of(left, keys, "_row")
    right_salting = Salting.of(right, keys, "_column")
    join_keys = list(dict.fromkeys(left_salting.on + right_salting.on))
    joined = right_salting.copy(left_salting.spread(left)).join(
        left_salting.copy(right_salting.spread(right)), join_keys
    )
    return joined.drop(left_salting.column, right_salting.column)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def _sort_key(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    return array(_key_hash(keys), *(column.cast("bigint") for column in order_by))


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> dict[int, list[list[int]]]:
    """Estimate quantile split points for each hot key, indexed by key hash."""
    num_partitions = min(
        max(get_shuffle_partitions(df), _MIN_PARTITIONS), _MAX_PARTITIONS
    )
    sample_size = num_partitions * _SAMPLES_PER_PARTITION
    sample = (
        df.sample(_SAMPLE_FRACTION, seed=1)
        .select(
            _sort_key(keys, order_by).alias("position"),
            floor(rand(2) * sample_size).alias("lot"),
            rand(3).alias("draw"),
        )
        .groupBy("lot")
        .agg(min_by("position", "draw").alias("position"))
        .collect()
    )
    samples_by_key = defaultdict(list)
    for row in sample:
        samples_by_key[row.position[0]].append(row.position)
    return {
        key_hash: sorted(key_samples)[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        for key_hash, key_samples in samples_by_key.items()
        if len(key_samples) >= _HOT_KEY_SAMPLE_THRESHOLD
    }


def _bisect_right(split_points: list[list[int]], sort_key: Column) -> Column:
    """Count the sorted ``split_points`` that do not exceed ``sort_key``, using binary search."""
    split_array = from_json(lit(json.dumps(split_points)), "array<array<bigint>>")
    strides = [2**bit for bit in reversed(range(len(split_points).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(split_array, index + stride - 1) <= sort_key
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)
