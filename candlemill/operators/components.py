"""Connected components of a graph."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.session import materialize


def connected_components(
    nodes: DataFrame, edges: DataFrame, key: str = "ticker"
) -> DataFrame:
    """Label each ``key`` in ``nodes`` with its ``component``, identified by one member node.

    ``edges`` has the columns ``key`` and ``neighbor``. Each iteration contracts every node into its
    lowest-ranked neighbor and rebuilds the graph on the remaining nodes. The first iteration ranks
    by name, which resolves star graphs centered on their smallest name in one step. Later ones rank
    by a reseeded hash, so even a long chain shrinks by a constant factor per iteration.
    """
    labels = nodes.select(key, F.col(key).alias("component"))
    edges = _symmetrize_edges(edges.select(F.col(key).alias("node"), "neighbor"))
    for iteration in itertools.count():
        if edges.isEmpty():
            break
        leaders = materialize(_elect_leaders(edges, seed=iteration))
        labels = materialize(_replace_with_leaders(labels, "component", leaders))
        edges = _symmetrize_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "node", leaders), "neighbor", leaders
            )
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, excluding self-loops."""
    directions = F.array(
        F.struct("node", "neighbor"),
        F.struct(F.col("neighbor").alias("node"), F.col("node").alias("neighbor")),
    )
    non_loop_edges = edges.filter(F.col("node") != F.col("neighbor"))
    return materialize(non_loop_edges.select(F.inline(directions)).distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(name: str):
        order = F.xxhash64(name, F.lit(seed)) if seed else F.lit(0)
        return F.struct(order.alias("order"), F.col(name).alias("name"))

    min_sort_key = F.min(F.least(sort_key("node"), sort_key("neighbor")))
    return edges.groupBy(F.col("node").alias("member")).agg(
        min_sort_key["name"].alias("leader")
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = df.join(leaders.withColumnRenamed("member", column), column, "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")
