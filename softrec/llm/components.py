"""Connected components by repeated local contraction (Lacki et al., 2018), in a logarithmic number of passes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.llm.frames import skew_safe_left_join, with_group_aggregates
from softrec.runtime import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with the smallest node id in its ``component``."""
    return with_group_aggregates(
        _label_components(edges, 0), ["leader"], "node", component=(F.min, "node")
    ).drop("leader")


def _label_components(edges: DataFrame, level: int) -> DataFrame:
    """Label nodes so that two share a ``leader`` if and only if they are connected.

    Each node's leader is the node with the smallest priority key among itself and its neighbours. The contracted
    graph of leaders is then labelled recursively.
    """
    arcs = store(
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    )
    min_priority = F.least(
        _node_priority("node", level), _node_priority("other", level)
    )
    leaders = store(arcs.groupBy("node").agg(F.min(min_priority)["id"].alias("leader")))
    by_edge = skew_safe_left_join(arcs, leaders, "node", "other").groupBy(
        F.least("node", "other"), F.greatest("node", "other")
    )
    leader_edges = by_edge.agg(
        F.max("leader").alias("node"), F.min("leader").alias("other")
    ).select("node", "other")
    contracted = store(leader_edges.filter("node != other").distinct())
    if contracted.isEmpty():
        return leaders
    root_labels = _label_components(contracted, level + 1).toDF("leader", "top")
    resolved = skew_safe_left_join(leaders, root_labels, "leader", "node")
    return store(resolved.select("node", F.coalesce("top", "leader").alias("leader")))


def _node_priority(node_col: str, level: int) -> Column:
    """Return the sort key used to select leaders.

    Level 0 orders by id, which contracts a star centred on its smallest node in one pass. Later levels use a
    pseudorandom hash order to contract paths.
    """
    rank = F.xxhash64(node_col, F.lit(level)) if level else F.col(node_col)
    return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))
