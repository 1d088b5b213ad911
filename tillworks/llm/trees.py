"""Depth-first ordering of a forest of any depth and width, using only built-in functions.

An Euler tour enters and exits every node once, and each step's predecessor is determined by the node's
parent, previous sibling or last child. Pointer jumping then counts the nodes entered so far, in a number of
passes logarithmic in the size of the largest tree. No two steps share a predecessor, so no join is skewed.

Tarjan and Vishkin, "An Efficient Parallel Biconnectivity Algorithm" (1985).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ranking import with_ranks
from tillworks.session import materialize


def depth_first_positions(nodes: DataFrame) -> DataFrame:
    """Return each node's preorder ``position``, given materialized rows of ``node`` and ``parent`` (null for a root).

    Each root has position 0. A node's descendants come right after it, and siblings are in ascending order.
    """
    steps = materialize(_build_euler_tour(nodes))
    while not (unresolved := steps.filter("before IS NOT NULL")).isEmpty():
        predecessors = steps.selectExpr(
            "step AS before", "before AS further", "entered AS entered_before"
        )
        advanced = unresolved.join(predecessors, "before").selectExpr(
            "step", "further", "entered + entered_before"
        )
        steps = materialize(
            steps.filter("before IS NULL").union(advanced).hint("rebalance")
        )
    return steps.filter("step % 2 = 0").selectExpr(
        "step DIV 2 AS node", "entered - 1 AS position"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build steps 2n (enter node n) and 2n + 1 (exit it), each with a predecessor ``before`` and an ``entered`` count."""
    children = nodes.filter("parent IS NOT NULL")
    ranked = with_ranks(children, {"place": F.struct("parent", "node")}, "node")
    prev_siblings = ranked.join(
        ranked.selectExpr("parent", "place + 1 AS place", "node AS elder"),
        ["parent", "place"],
    )
    last_children = (
        children.groupBy("parent").agg(F.max("node")).toDF("node", "youngest")
    )
    enter_step = "struct(2 * node AS step, nvl(2 * elder + 1, 2 * parent) AS before, 1L AS entered)"
    exit_step = "struct(2 * node + 1 AS step, nvl(2 * youngest + 1, 2 * node) AS before, 0L AS entered)"
    joined = nodes.join(prev_siblings.select("node", "elder"), "node", "left").join(
        last_children, "node", "left"
    )
    return joined.selectExpr(f"inline(array({enter_step}, {exit_step}))")
