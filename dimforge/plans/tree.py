"""Jobs over the branch tree encoded in department codes.

The tree's edges come from the branch dimension's parent rule: every distinct
stripped department code is a branch and its parent is derived from the code.
The jobs list each branch's ancestors, find cycles (the root ``FU`` and a
department ``00`` point at each other), find parents that are not branches,
find codes listed under several names, and count clients per subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.hierarchy import parent_code
from dimforge.functions.text import strip
from dimforge.operators.quality import count_if, sorted_distinct
from dimforge.operators.tree import walk_up
from dimforge.plans.client import CLIENT_MASTER_SQL
from dimforge.plans.reports import client_rows
from dimforge.session import checked_broadcast
from dimforge.sources.staging import read_staging


def branch_edges(spark: SparkSession, staging_dir: str) -> DataFrame:
    """One row per distinct non-NULL stripped branch code with its parent code."""
    d = read_staging(spark, staging_dir, "department")
    return (d.select(strip("departmentid").alias("node"), parent_code("departmentid").alias("parent"))
             .where(F.col("node").isNotNull())
             .distinct())


def branch_ancestors(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every ancestor of every branch with its distance (1 for the parent)."""
    ancestors, _ = walk_up(branch_edges(spark, staging_dir))
    return ancestors.select(F.col("node").alias("branch_id"), F.col("ancestor").alias("ancestor_id"), "depth")


def branch_cycles(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Branches whose parent links lead back to themselves, with the loop's length."""
    _, cycles = walk_up(branch_edges(spark, staging_dir))
    return cycles.select(F.col("node").alias("branch_id"), F.col("cycle_length").cast("int"))


def code_placement(code) -> Column:
    """How the parent rule places a stripped branch code."""
    d = strip(code)
    n = F.char_length(d)
    return (F.when(d.isNull(), "no_code").when(d == "FU", "root").when(n == 2, "under_root")
             .when(n.isin(4, 6), "under_prefix").when(n > 6, "under_office").otherwise("own_parent"))


def branch_code_levels(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Department rows and distinct codes per stripped code length and placement.

    Malformed codes show up as lengths placed ``own_parent`` (0, 1, 3, 5) and
    long service-point codes as ``under_office`` (they hang off their first six
    characters, skipping any level in between).
    """
    d = read_staging(spark, staging_dir, "department")
    return (d.select(F.char_length(strip("departmentid")).alias("code_length"),
                     code_placement("departmentid").alias("placement"),
                     strip("departmentid").alias("code"))
             .groupBy("code_length", "placement")
             .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("code").alias("distinct_codes")))


def branch_orphan_parents(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Branches whose derived parent is neither themselves nor any branch."""
    edges = branch_edges(spark, staging_dir)
    nodes = edges.select(F.col("node").alias("parent"))
    return (edges.where(F.col("parent") != F.col("node"))
                 .join(nodes, "parent", "left_anti")
                 .select(F.col("node").alias("branch_id"), F.col("parent").alias("up_branch_no")))


def branch_name_conflicts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Branch codes listed with two or more different stripped names."""
    d = read_staging(spark, staging_dir, "department")
    rows = d.select(strip("departmentid").alias("branch_id"), strip("departmentname").alias("name")) \
            .where(F.col("branch_id").isNotNull())
    names = (rows.where(F.col("name").isNotNull())
                 .groupBy("branch_id", "name").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("branch_id").agg(F.count(F.lit(1)).alias("distinct_names"),
                                           sorted_distinct(F.col("name")).alias("names"))
                 .where(F.col("distinct_names") >= 2))
    counts = rows.groupBy("branch_id").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "branch_id").select("branch_id", "names", "rows")


def branch_subtree_client_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Distinct clients per branch, directly and including all descendant branches.

    Each client's branch is expanded to itself plus its ancestors (a small
    closure table, broadcast after a size check), and distinct clients are
    then counted per reached branch.
    """
    edges = branch_edges(spark, staging_dir)
    ancestors, _ = walk_up(edges)
    closure = (ancestors.select("node", "ancestor")
               .unionByName(edges.select("node", F.col("node").alias("ancestor")))
               .distinct())
    clients = (client_rows(spark, staging_dir).where(F.col("client_id").isNotNull())
               .select(F.col("branch_id").alias("node"), "client_id").distinct())
    reached = clients.join(checked_broadcast(closure), "node")
    counted = (reached.groupBy("ancestor", "client_id")
                      .agg(F.max(F.when(F.col("node") == F.col("ancestor"), 1).otherwise(0)).alias("direct"))
                      .groupBy("ancestor")
                      .agg(count_if(F.col("direct") == 1).alias("direct_clients"),
                           F.count(F.lit(1)).alias("subtree_clients")))
    branches = edges.select(F.col("node").alias("ancestor"))
    return (branches.join(counted, "ancestor", "left")
                    .select(F.col("ancestor").alias("branch_id"),
                            F.coalesce("direct_clients", F.lit(0).cast("bigint")).alias("direct_clients"),
                            F.coalesce("subtree_clients", F.lit(0).cast("bigint")).alias("subtree_clients")))


_EDGES_SQL = """
e AS (SELECT DISTINCT trim(departmentid, ' ') AS b,
             CASE WHEN trim(departmentid, ' ') = 'FU' THEN '00'
                  WHEN length(trim(departmentid, ' ')) = 2 THEN 'FU'
                  WHEN length(trim(departmentid, ' ')) = 4 THEN substring(trim(departmentid, ' '), 1, 2)
                  WHEN length(trim(departmentid, ' ')) = 6 THEN substring(trim(departmentid, ' '), 1, 4)
                  ELSE substring(trim(departmentid, ' '), 1, 6) END AS p
      FROM department WHERE departmentid IS NOT NULL)"""

_WALK_SQL = "WITH RECURSIVE" + _EDGES_SQL + """,
walk(b, a, depth, path) AS (
  SELECT b, p, 1, [p] FROM e WHERE p <> b
  UNION ALL
  SELECT w.b, e.p, w.depth + 1, list_append(w.path, e.p)
  FROM walk w JOIN e ON e.b = w.a
  WHERE e.p <> w.b AND NOT list_contains(w.path, e.p))
"""

# DuckDB forms of the tree jobs (a recursive walk carrying the path so far).
BRANCH_ANCESTORS_SQL = _WALK_SQL + "SELECT b AS branch_id, a AS ancestor_id, CAST(depth AS INTEGER) AS depth FROM walk"

BRANCH_CYCLES_SQL = _WALK_SQL + """
SELECT b AS branch_id, 1 AS cycle_length FROM e WHERE p = b
UNION ALL
SELECT w.b, CAST(w.depth + 1 AS INTEGER) FROM walk w JOIN e ON e.b = w.a WHERE e.p = w.b
"""

BRANCH_ORPHAN_PARENTS_SQL = "WITH" + _EDGES_SQL + """
SELECT b AS branch_id, p AS up_branch_no FROM e WHERE p <> b AND p NOT IN (SELECT b FROM e)
"""

BRANCH_CODE_LEVELS_SQL = """
SELECT CAST(length(trim(departmentid, ' ')) AS INTEGER) AS code_length,
       CASE WHEN departmentid IS NULL THEN 'no_code'
            WHEN trim(departmentid, ' ') = 'FU' THEN 'root'
            WHEN length(trim(departmentid, ' ')) = 2 THEN 'under_root'
            WHEN length(trim(departmentid, ' ')) IN (4, 6) THEN 'under_prefix'
            WHEN length(trim(departmentid, ' ')) > 6 THEN 'under_office'
            ELSE 'own_parent' END AS placement,
       count(*) AS rows, count(DISTINCT trim(departmentid, ' ')) AS distinct_codes
FROM department GROUP BY 1, 2
"""

BRANCH_NAME_CONFLICTS_SQL = """
SELECT trim(departmentid, ' ') AS branch_id,
       list_sort(list(DISTINCT trim(departmentname, ' ')) FILTER (WHERE departmentname IS NOT NULL)) AS names,
       count(*) AS rows
FROM department WHERE departmentid IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT trim(departmentname, ' ')) >= 2
"""


def _subtree_sql() -> str:
    return ("WITH RECURSIVE cm AS (" + CLIENT_MASTER_SQL + ")," + _EDGES_SQL + """,
walk(b, a, depth, path) AS (
  SELECT b, p, 1, [p] FROM e WHERE p <> b
  UNION ALL
  SELECT w.b, e.p, w.depth + 1, list_append(w.path, e.p)
  FROM walk w JOIN e ON e.b = w.a
  WHERE e.p <> w.b AND NOT list_contains(w.path, e.p)),
closure AS (SELECT b, a FROM walk UNION SELECT b, b FROM e)
SELECT e.b AS branch_id,
       (SELECT count(DISTINCT client_id) FROM cm WHERE cm.branch_id = e.b) AS direct_clients,
       (SELECT count(DISTINCT cm.client_id) FROM cm JOIN closure ON closure.b = cm.branch_id
        WHERE closure.a = e.b) AS subtree_clients
FROM e
""")


BRANCH_SUBTREE_CLIENT_COUNTS_SQL = _subtree_sql()
