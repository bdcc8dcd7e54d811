"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is materialized to shared storage. This truncates lineage, lets a job survive
executor loss, and gives each join two freshly shuffled sides, which adaptive query execution needs
to split the skewed partition of a high-degree node.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from shoppulse.operators.ranking import top_n
from shoppulse.plans.lineage import cached, materialize
from shoppulse.plans.skew import Salting, salted_join, get_shuffle_partitions
from shoppulse.sources.tables import empty_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``a``-``b`` with a representative ``component`` node.

    Uses randomised contraction (Bögeholz et al., "In-database connected component analysis", 2020):
    each node follows the minimum-hash neighbour for two hops and merges with the node it reaches.
    Each iteration shrinks the graph by a constant factor, so even a long chain converges quickly.
    """
    parent_maps: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"))
    while not parent_maps or not edges.isEmpty():
        parents = materialize(_choose_parents(edges, seed=len(parent_maps)))
        parent_maps.append(_compose_parents(parents, parents))
        edges = materialize(_contract_edges(edges, parent_maps[-1]))

    labels = parent_maps.pop()
    for parent_map in reversed(parent_maps):
        labels = _compose_parents(parent_map, labels)
    return labels.withColumnRenamed("parent", "component")


def _compose_parents(first: DataFrame, second: DataFrame) -> DataFrame:
    """Replace each parent in ``first`` with its own parent in ``second``, if it has one."""
    return first.join(second.toDF("parent", "next"), "parent", "left").select(
        "node", coalesce("next", "parent").alias("parent")
    )


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(node_col, lit(seed))

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("parent")
        )
        .groupBy("node")
        .agg(min_by("parent", hash_node("parent")).alias("parent"))
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for node_col in ("a", "b"):
        edges = edges.join(parents.toDF(node_col, f"new_{node_col}"), node_col)
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def bipartite_core(edges: DataFrame, min_degrees: dict[str, int]) -> DataFrame:
    """Return the largest subset of distinct ``edges`` in which every node meets its minimum degree.

    ``min_degrees`` maps each of the two node columns to its minimum degree. Nodes below it are
    pruned until none remain. Only the first few edges of each node are inspected, and the anti-join
    uses both endpoints, so a high-degree node's edges are never shuffled to a single task.
    """
    edges = materialize(edges)
    prev_count, edge_count = None, edges.count()
    while edge_count and edge_count != prev_count:
        to_prune = [
            _find_low_degree_edges(edges, node_col, min_degrees)
            for node_col in min_degrees
        ]
        edges = materialize(
            edges.join(
                to_prune[0].unionByName(to_prune[1]), list(min_degrees), "left_anti"
            )
        )
        prev_count, edge_count = edge_count, edges.count()
    return edges


def _find_low_degree_edges(
    edges: DataFrame, node_col: str, min_degrees: dict[str, int]
) -> DataFrame:
    endpoint_cols = list(min_degrees)
    return (
        top_n(
            edges.select(endpoint_cols),
            [node_col],
            endpoint_cols,
            min_degrees[node_col],
        )
        .withColumn("links", count("*").over(Window.partitionBy(node_col)))
        .filter(col("links") < min_degrees[node_col])
        .select(endpoint_cols)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute weighted PageRank from uniform initial scores, returning ``node`` and ``score``.

    ``nodes`` must be unique on ``node``. ``edges`` must be unique on ``source`` and ``target`` and
    have a ``weight``. A dangling node's score is redistributed evenly across all nodes.

    Nodes get numeric IDs, and edges are salted and partitioned once, so each iteration shuffles
    only IDs and scores. The uniform contribution to every node is computed as a single scalar.
    """
    nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    node_count = max(nodes.count(), 1)
    weights = materialize(_compute_transition_weights(nodes, edges, damping))
    salting = Salting.of(weights, ["id"])
    salted_edges = salting.spread(weights).repartition(
        get_shuffle_partitions(weights), *salting.on
    )

    def compute_score(contribs: DataFrame) -> Column:
        residual_mass = 1 - coalesce(
            contribs.select(F.sum("received")).scalar(), lit(0.0)
        )
        return coalesce("received", lit(0.0)) + residual_mass / node_count

    contribs = empty_table(nodes.sparkSession, "id bigint, received double")
    with cached(salted_edges.sortWithinPartitions(*salting.on)) as salted_edges:
        for _ in range(iterations):
            contribs = materialize(
                salted_edges.join(salting.copy(contribs), salting.on, "left")
                .withColumn("passed", col("share") * compute_score(contribs))
                .groupBy(col("target").alias("id"))
                .agg(F.sum("passed").alias("received"))
            )
    return nodes.join(contribs, "id", "left").select(
        "node", compute_score(contribs).alias("score")
    )


def _compute_transition_weights(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped ``share`` of its score that node ``id`` sends to node ID ``target``."""
    sources = (
        edges.groupBy("source")
        .agg(F.sum("weight").alias("outgoing"))
        .join(nodes.toDF("source", "id"), "source")
    )
    source_edges = salted_join(edges, sources, ["source"])
    return salted_join(
        source_edges, nodes.toDF("target", "target_id"), ["target"]
    ).select(
        "id",
        col("target_id").alias("target"),
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
