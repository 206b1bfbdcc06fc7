"""Coarsening columns until every combination of their values covers enough people.

Each column has a series of steps that make it coarser.  A choice of steps, one
number per column, is a node of a lattice.  Coarser combinations cover at least
the people of the finer ones in them, so a node that suffices makes all coarser
nodes suffice: the least number of steps is found by bisection, and only the
nodes with that many steps are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dimforge.session import written

Steps = dict[str, list[Callable[[Column], Column]]]
Node = tuple[int, ...]


def coarsened(steps: Steps, node: Node) -> list[Column]:
    """The columns after ``node[i]`` steps each; the last step of a series applies to the stored value."""
    return [(series[taken - 1](F.col(column)) if taken else F.col(column)).alias(column)
            for (column, series), taken in zip(steps.items(), node)]


def combinations(rows: DataFrame, person: str, columns: list[str]) -> DataFrame:
    """The distinct values of ``columns`` with the ``people`` and the number of ``rows`` that have them.

    People with a single combination are only counted.  The others stay by name,
    as coarser combinations may count them once where they now have several.
    """
    held = rows.groupBy(person, *columns).agg(F.count("*").alias("rows"))
    several = held.groupBy(F.col(person).alias("someone")).agg(F.count("*").alias("n")).where("n > 1").select("someone")
    marked = held.join(several, F.col(person) == F.col("someone"), "left")
    return marked.groupBy("someone", *columns).agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("someone").isNull(), F.col(person).isNotNull().cast("int"))
                                           .otherwise(0)).alias("single"))


def _covered(combined: GroupedData) -> DataFrame:
    """Rows and people of each group that ``combined`` is grouped by."""
    return combined.agg(F.sum("rows").alias("rows"), (F.sum("single") + F.count_distinct("someone")).alias("people"))


def _sufficient(found: DataFrame, steps: Steps, nodes: list[Node], least: int, allowed: float) -> list[Node]:
    """Those of ``nodes`` that leave at most ``allowed`` rows in combinations of fewer than ``least`` people."""
    choices = F.array(*[F.struct(F.lit(i).alias("node"), *coarsened(steps, node)) for i, node in enumerate(nodes)])
    each = found.select("someone", "single", "rows", F.explode(choices).alias("c")).select("someone", "single", "rows", "c.*")
    small = (_covered(each.groupBy("node", *steps)).groupBy("node")
             .agg(F.sum(F.when(F.col("people") < least, F.col("rows")).otherwise(0)).alias("small")))
    return [nodes[row["node"]] for row in small.where(F.col("small") <= allowed).collect()]


def least_coarsening(rows: DataFrame, person: str, steps: Steps, least: int, max_small_share: float) -> tuple[Node, DataFrame] | None:
    """The fewest steps after which few rows are in small combinations, and the combinations that are large then.

    A combination is small if fewer than ``least`` people have it; at most
    ``max_small_share`` of the rows may be in small ones.  Of equally many steps,
    those win that take fewer in the first column, then in the second, and so on.
    None if no coarsening suffices.
    """
    found = written(combinations(rows, person, list(steps)), "combinations")
    allowed = max_small_share * (found.agg(F.sum("rows")).first()[0] or 0)
    levels: dict[int, list[Node]] = {}
    for node in product(*(range(len(series) + 1) for series in steps.values())):
        levels.setdefault(sum(node), []).append(node)
    low, high, best = 0, max(levels), []
    while low <= high:
        middle = (low + high) // 2
        sufficient = _sufficient(found, steps, levels[middle], least, allowed)
        if sufficient:
            best, high = sufficient, middle - 1
        else:
            low = middle + 1
    if not best:
        return None
    large = _covered(found.select("someone", "single", "rows", *coarsened(steps, min(best))).groupBy(*steps))
    return min(best), large.where(F.col("people") >= least).select(*steps)
