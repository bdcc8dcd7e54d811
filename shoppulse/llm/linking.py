"""Compute connected components from candidate buckets without enumerating pairs within a component.

A bucket of near-duplicates has a quadratic number of edges, but a linear number is enough to
connect it. Members are therefore first compared only with their bucket's leader. After that, only
pairs that are still in different groups can change the result, so only those are checked. The
resulting groups are identical to those from an all-pairs comparison within every bucket.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from shoppulse.llm.documents import hint_shuffle_hash_join
from shoppulse.plans.lineage import materialize
from shoppulse.plans.skew import grid_join


@dataclass(frozen=True)
class PairPrefilter:
    """Compact ``values`` for a subset of ids, and a pairwise ``test`` that all true edges pass."""

    values: DataFrame
    test: Callable[[Column, Column], Column]


def drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep the ``entries`` whose ``bucket`` has multiple rows, and add the bucket ``size``."""
    sizes = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return materialize(
        entries.join(hint_shuffle_hash_join(materialize(sizes)), "bucket")
    )


def linked_groups(
    members: DataFrame,
    sketches_match: Callable[[Column, Column], Column],
    verify_pairs: Callable[[DataFrame], DataFrame],
    lead_by: str = "id",
    screen: PairPrefilter | None = None,
    is_promising: Column | None = None,
) -> DataFrame:
    """Return each ``id`` connected to a smaller one, with its component's minimum id as ``group``.

    ``members`` has one row per ``bucket`` and ``id``, with a small ``sketch``. Two ids share an
    edge if ``sketches_match`` holds in some bucket and they pass ``verify_pairs``, which filters a
    DataFrame of pairs ``a`` and ``b``. The member with the lowest ``lead_by`` value is the bucket's
    leader; the more members it matches, the fewer pairs remain for the second pass. In that pass,
    pairs that fail the ``screen`` prefilter are dropped as they are generated, before any shuffle.

    ``is_promising`` is an aggregate over a member's rows that have the same leader. If it is false,
    the pair is deferred to the second pass, so that the prefilter also applies to it.
    """
    is_candidate = sketches_match(col("sketch"), col("other_sketch"))
    leader_pairs = _pair_with_bucket_leaders(members, lead_by).filter(is_candidate)
    if is_promising is not None:
        leader_pairs = (
            leader_pairs.groupBy("id", "other")
            .agg(is_promising.alias("promising"))
            .filter("promising")
        )
    checked_pairs = materialize(_deduplicate_pairs(leader_pairs))
    groups = _merged(
        checked_pairs.limit(0).toDF("id", "group"),
        materialize(verify_pairs(checked_pairs)),
    )

    cross_group_pairs = _deduplicate_pairs(
        _pair_across_groups(members, groups, is_candidate, screen)
    )
    unchecked_pairs = materialize(
        cross_group_pairs.join(
            hint_shuffle_hash_join(checked_pairs), ["a", "b"], "left_anti"
        )
    )
    if unchecked_pairs.isEmpty():
        return groups
    return _merged(
        groups, materialize(_contract_edges(verify_pairs(unchecked_pairs), groups))
    )


def with_both(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join an (id, value) DataFrame to both sides of each pair, adding ``of_a`` and ``of_b``."""
    return pairs.join(values.toDF("a", "of_a"), "a").join(values.toDF("b", "of_b"), "b")


def _pair_with_bucket_leaders(members: DataFrame, lead_by: str) -> DataFrame:
    other = struct(col("id").alias("other"), col("sketch").alias("other_sketch"))
    leader = min_by(other, struct(col(lead_by).alias("lead"), "id"))
    leaders = (
        members.groupBy("bucket")
        .agg(leader.alias("leader"))
        .select("bucket", "leader.*")
    )
    leader_pairs = members.join(hint_shuffle_hash_join(materialize(leaders)), "bucket")
    return leader_pairs.filter(col("id") != col("other"))


def _pair_across_groups(
    members: DataFrame,
    groups: DataFrame,
    is_candidate: Column,
    screen: PairPrefilter | None,
) -> DataFrame:
    """Pair members outside a bucket's largest group with those in it or with a higher group id."""
    labeled = members.join(hint_shuffle_hash_join(groups), "id", "left")
    labeled = labeled.withColumn("group", coalesce("group", "id"))
    largest_group = max_by("group", "count").alias("largest")
    group_sizes = labeled.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        count("*").alias("parts"), largest_group
    )
    multi_group_buckets = materialize(
        bucket_stats.filter(col("parts") > 1).drop("parts")
    )
    is_minor = col("group") != col("largest")
    rank_cols = {
        "minor": is_minor,
        "standing": struct((~is_minor).alias("major"), "group"),
    }
    unresolved = labeled.join(
        hint_shuffle_hash_join(multi_group_buckets), "bucket"
    ).withColumns(rank_cols)
    unresolved, compare_cols = unresolved.drop("group", "largest"), [
        "sketch",
        "standing",
    ]
    pair_filter = (col("standing") < col("other_standing")) & is_candidate
    if screen is not None:
        values = hint_shuffle_hash_join(screen.values.toDF("id", "value"))
        unresolved, compare_cols = unresolved.join(values, "id", "left"), [
            *compare_cols,
            "value",
        ]
        pair_filter &= coalesce(
            screen.test(col("value"), col("other_value")), lit(True)
        )
    unresolved = materialize(unresolved)
    other_cols = (col(name).alias(f"other_{name}") for name in compare_cols)
    others = unresolved.select("bucket", col("id").alias("other"), *other_cols)
    return grid_join(unresolved.filter("minor"), others, ["bucket"]).filter(pair_filter)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = least("id", "other").alias("a"), greatest("id", "other").alias("b")
    return pairs.select(*endpoints).distinct()


def _merged(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge ``groups`` along ``edges`` between group ids ``a`` and ``b``, where ``a < b``.

    Each group merges into its lowest-id neighbour. A group left out of every merge in one iteration
    merges in the next, so the number of groups with edges halves at least every two iterations.
    """
    while not edges.isEmpty():
        roots = _resolve_roots(edges.groupBy("b").agg(F.min("a")).toDF("id", "group"))
        groups = materialize(
            _replace_ids_with_groups(groups, "group", roots).unionByName(roots)
        )
        edges = materialize(_contract_edges(edges, roots))
    return groups


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node of a forest to its root by pointer jumping, tripling the hops per pass."""
    parents = materialize(parents)
    while not parents.join(
        parents.select(col("id").alias("group")), "group", "semi"
    ).isEmpty():
        parents = materialize(
            _replace_ids_with_groups(
                _replace_ids_with_groups(parents, "group", parents), "group", parents
            )
        )
    return parents


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    group_edges = _replace_ids_with_groups(
        _replace_ids_with_groups(edges, "a", groups), "b", groups
    ).toDF("id", "other")
    return _deduplicate_pairs(group_edges.filter(col("id") != col("other")))


def _replace_ids_with_groups(
    df: DataFrame, column: str, groups: DataFrame
) -> DataFrame:
    """Replace each id in ``column`` with its group id, leaving unmatched ids unchanged."""
    joined = df.join(groups.select("id", "group").toDF(column, "new"), column, "left")
    return joined.withColumn(column, coalesce("new", column)).select(df.columns)
