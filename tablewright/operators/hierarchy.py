"""Resolve the root of each node in a parent-child hierarchy of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tablewright.frames import union_all
from tablewright.operators.joins import enrich, with_match_flag
from tablewright.session import materialize

_JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Return one row per node with its `root_id` and `depth`, the number of edges to that root.

    A node whose parent is null or unknown is its own root. Both columns are null for a node that is in a
    cycle or leads into one. Uses pointer jumping, so the number of passes is logarithmic in the depth.
    Each pass is materialized to the shared folder and contains only the nodes that were still unresolved
    when it started.
    """
    edges = nodes.select(col(node).alias("node"), col(parent).alias("parent"))
    edges = with_match_flag(edges, edges, {"parent": "node"}, "has_parent")
    latest_pass = materialize(
        edges.selectExpr(
            "node",
            "IF(has_parent, parent, node) AS top",
            "BIGINT(has_parent) AS depth",
            "NOT has_parent AS settled",
        )
    )
    resolved_dfs, depth_limit = [], 1
    while _has_deeper_nodes(latest_pass, depth_limit):
        pointers = union_all([*resolved_dfs, latest_pass])
        unresolved_df = latest_pass.filter("NOT settled")
        for _ in range(_JUMPS_PER_PASS):
            unresolved_df = _jump_pointers(unresolved_df, pointers)
        resolved_dfs.append(latest_pass.filter("settled"))
        latest_pass = materialize(unresolved_df)
        depth_limit = depth_limit * (_JUMPS_PER_PASS + 1)
    return union_all([*resolved_dfs, latest_pass]).select(
        col("node").alias(node),
        when(col("settled"), col("top")).alias("root_id"),
        when(col("settled"), col("depth")).alias("depth"),
    )


def _has_deeper_nodes(latest_pass: DataFrame, depth_limit: int) -> bool:
    """Check whether another pass could resolve more nodes.

    All depths less than `depth_limit` are resolved, and depths are contiguous. If the last of those levels is
    empty, every remaining node is in a cycle or leads into one.
    """
    max_depth, unresolved_count = latest_pass.selectExpr(
        "max(IF(settled, depth, NULL))", "count_if(NOT settled)"
    ).first()
    return unresolved_count > 0 and max_depth == depth_limit - 1


def _jump_pointers(unresolved_df: DataFrame, pointers: DataFrame) -> DataFrame:
    ancestors = pointers.toDF("top", "next_top", "next_depth", "next_settled")
    return enrich(unresolved_df, ancestors, "top").selectExpr(
        "node",
        "next_top AS top",
        "depth + next_depth AS depth",
        "next_settled AS settled",
    )
