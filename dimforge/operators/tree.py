"""Walking parent links upward through a set of nodes.

The walk is an iterative self-join: each step joins the current frontier of
``(start, current, depth)`` to the parent edges and keeps the new ancestors.
A step stops before a code that is the start itself (a cycle, whose length is
recorded) or that was already listed for the start, and after a code that is
not a node (it has no parent edge to follow).  Each step's rows are written
with ``checkpoint()`` to the session's shared checkpoint folder, which cuts
the lineage so a long walk never replans all previous steps and a lost
executor recomputes only the current step.  The loop ends when a step adds no
rows; the number of steps is the longest chain, not the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import ensure_checkpoint_dir


def walk_up(edges: DataFrame, node: str = "node", parent: str = "parent",
            max_steps: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Ancestors and cycles of every node.

    ``edges`` has one row per node with its parent code.  Returns
    ``(ancestors, cycles)``: ``ancestors`` has ``node, ancestor, depth`` (1 for
    the parent) and ``cycles`` has ``node, cycle_length`` for every node whose
    links lead back to itself (length 1 for its own parent).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = edges.select(F.col(node).alias("cur"), F.col(parent).alias("nxt"))
    frontier = edges.select(F.col(node).alias("node"), F.col(node).alias("cur"), F.lit(0).alias("depth"))
    found: list[DataFrame] = []
    loops: list[DataFrame] = []
    listed = spark.createDataFrame([], "node string, ancestor string")
    for _ in range(max_steps):
        step = (frontier.join(links, "cur")
                        .select("node", F.col("nxt").alias("ancestor"), (F.col("depth") + 1).alias("depth")))
        loops.append(step.where(F.col("ancestor") == F.col("node"))
                         .select("node", F.col("depth").alias("cycle_length")))
        fresh = (step.where(F.col("ancestor") != F.col("node"))
                     .join(listed, ["node", "ancestor"], "left_anti")
                     .checkpoint())
        if fresh.isEmpty():
            break
        found.append(fresh)
        listed = listed.unionByName(fresh.select("node", "ancestor"))
        frontier = fresh.select("node", F.col("ancestor").alias("cur"), "depth")
    else:
        raise RuntimeError(f"parent links still unresolved after {max_steps} steps")
    empty = spark.createDataFrame([], "node string, ancestor string, depth int")
    ancestors = empty
    for part in found:
        ancestors = ancestors.unionByName(part)
    cycles = loops[0]
    for part in loops[1:]:
        cycles = cycles.unionByName(part)
    return ancestors, cycles
