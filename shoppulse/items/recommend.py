"""Personalized recommendations based on each user's category affinity.

This is a mixture model: a user picks a category by affinity, then an item by its popularity within
that category. Affinity is estimated from the user's item interactions and smoothed towards the
global distribution, so a user with little history gets the most popular items.

Item order within a category is the same for all users. A user's best unseen items are therefore
near the top of either the overall ranking or that of a category they have interacted with. Scoring
only those ranks gives the exact top N without a cross join of users and items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from shoppulse.operators.ordered import with_row_number
from shoppulse.operators.ranking import top_n
from shoppulse.plans.lineage import materialize
from shoppulse.plans.skew import Salting, salted_join, get_shuffle_partitions

# Sentinel id for the overall ranking. It cannot collide with category ids, which are 32-bit.
_OVERALL_LIST_ID = 2**32
# A crawler has seen most of every ranking, so candidate ranks are exploded in chunks of this size.
_RANKS_PER_ROW = 1000
# Candidates compress so well that tasks sized by shuffle bytes would hold millions of rows.
_ROWS_PER_TASK = 400_000


def recommend(events: DataFrame, top: int = 10, smoothing: float = 10.0) -> DataFrame:
    """Return each user's ``top`` highest-scoring items that they have not interacted with.

    ``score`` is the modelled probability that the item is the user's next one. ``smoothing`` is the
    weight of the global prior, expressed as a pseudo-count of the user's own items.
    """
    seen = materialize(events.select("user_id", "item_id").distinct())
    seen_count = seen.count()
    rankings = materialize(_rank_items_by_popularity(events))
    interaction_counts = materialize(
        salted_join(seen, rankings.select("item_id", "list"), ["item_id"])
        .groupBy("user_id", "list")
        .agg(count("*").alias("touched"))
    )

    popularity_totals = rankings.groupBy("list").agg(F.sum("fans").alias("list_fans"))
    user_affinity = when(
        col("list") != _OVERALL_LIST_ID, col("touched") / col("list_fans")
    ).otherwise(0)
    affinities = salted_join(
        interaction_counts, popularity_totals, ["list"]
    ).withColumn("pull", user_affinity + smoothing / max(seen_count, 1))
    max_rank = col("touched") + top
    rank_cutoffs = interaction_counts.groupBy("list").agg(
        F.max(max_rank).alias("reach")
    )
    top_items = materialize(
        rankings.join(materialize(rank_cutoffs), "list").filter("place <= reach")
    )
    candidates = salted_join(
        _generate_candidate_ranks(affinities, top), top_items, ["list", "place"]
    ).select("user_id", "item_id", (col("pull") * col("fans")).alias("weight"))
    estimated_rows = seen_count + (
        interaction_counts.agg(F.sum(max_rank)).first()[0] or 0
    )
    num_partitions = max(
        estimated_rows // _ROWS_PER_TASK + 1,
        events.sparkSession.sparkContext.defaultParallelism,
    )
    user_totals = interaction_counts.filter(col("list") == _OVERALL_LIST_ID).select(
        "user_id", "touched"
    )
    score = col("weight") / (col("touched") + smoothing)
    return (
        _rank_unseen_candidates(candidates, seen, top, num_partitions)
        .join(user_totals, "user_id")
        .select("user_id", "rank", "item_id", score.alias("score"))
    )


def _rank_unseen_candidates(
    candidates: DataFrame, seen: DataFrame, top: int, num_partitions: int
) -> DataFrame:
    """Return each user's ``top`` candidates by ``weight`` with their ``rank``, excluding ``seen``."""
    salting = Salting.of(seen, ["user_id"])
    order_by = [desc("weight"), "item_id"]
    combined = candidates.unionByName(
        seen.withColumn("seen", lit(True)), allowMissingColumns=True
    )
    # An item that ranks high overall also ranks high in its category. If the user has interacted
    # with that category the item appears twice, and the larger category weight is the correct one.
    unseen = (
        salting.spread(combined, by=["item_id"])
        .repartition(num_partitions, *salting.on)
        .groupBy(*salting.on, "item_id")
        .agg(F.max("weight").alias("weight"), count("seen").alias("seen"))
        .filter(col("seen") == 0)
    )
    if salting.salts is not None:
        unseen = top_n(unseen, salting.on, order_by, top).repartition(
            num_partitions, "user_id"
        )
    return top_n(unseen, ["user_id"], order_by, top)


def _rank_items_by_popularity(events: DataFrame) -> DataFrame:
    """Rank items by distinct users as ``place``, both overall and within their latest category."""
    seq_if_categorized = when(col("category_id").isNotNull(), col("seq"))
    latest_category = max_by("category_id", seq_if_categorized).alias("category")
    categories = events.groupBy("item_id").agg(latest_category)
    popularity = (
        events.groupBy("item_id")
        .agg(count_distinct("user_id").alias("fans"))
        .join(categories, "item_id")
        .select(
            "item_id",
            "fans",
            explode(array("category", lit(_OVERALL_LIST_ID))).alias("list"),
        )
        .dropna()
    )
    return with_row_number(
        materialize(popularity), ["list"], [-col("fans"), col("item_id")], "place"
    )


def _generate_candidate_ranks(affinities: DataFrame, top: int) -> DataFrame:
    """Generate enough leading ranks per user and ranking to cover ``top`` unseen items."""
    max_rank = col("touched") + top
    start = col("start")
    rank_chunk = sequence(start, least(start + _RANKS_PER_ROW - 1, max_rank))
    return (
        affinities.withColumn(
            "start", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW)))
        )
        .repartition(get_shuffle_partitions(affinities), "user_id", "list", "start")
        .select("user_id", "list", "pull", explode(rank_chunk).alias("place"))
    )
