"""Reports over the built client master.

Every report starts from the client master rows (one row per join match) and
aggregates them.  Distinct-client counts are planned as a first aggregate on
``(group, client)`` followed by one on ``group``, so the hot online desk -
which holds a large share of all clients - is spread over many tasks in the
first step and reduced to one partial count per task before the second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.text import is_eight_digit_date
from dimforge.functions.translate import CodeBook
from dimforge.operators.quality import column_profile, count_if
from dimforge.plans.branch import branch_rows
from dimforge.plans.client import CLIENT_COLUMNS, CLIENT_MASTER_SQL, TRANSLATED_COLUMNS, client_master_rows
from dimforge.session import checked_broadcast, written
from dimforge.sources.staging import Staging


def client_rows(spark: SparkSession, staging_dir: str, codes: Sequence[str] = ()) -> DataFrame:
    """Client master rows computed from the staging tables (not re-read from a target).

    Of the translated columns only ``codes`` are there, so a report pays for
    no lookup that it doesn't show.
    """
    staging = Staging(spark, staging_dir)
    columns = [column for column in CLIENT_COLUMNS if column not in TRANSLATED_COLUMNS or column in codes]
    return client_master_rows(staging, CodeBook(staging["code_book"]), columns)


def distinct_clients(rows: DataFrame, groups: list[str], flags: dict[str, Column] | None = None) -> DataFrame:
    """Per group: master rows, distinct non-NULL clients, and clients with each flag.

    Rows are first reduced to one per ``(groups, client)``, carrying whether any
    of its rows has each flag; the second aggregate then only sums.
    """
    flags = flags or {}
    per_client = (rows.groupBy(*groups, "client_id")
                      .agg(F.count(F.lit(1)).alias("__rows"),
                           *[F.max(F.when(cond, 1).otherwise(0)).alias(f"__{name}") for name, cond in flags.items()]))
    known = F.col("client_id").isNotNull()
    return per_client.groupBy(*groups).agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        count_if(known).alias("clients"),
        *[count_if(known & (F.col(f"__{name}") == 1)).alias(name) for name in flags],
    )


def clients_per_branch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Client master rows and distinct clients per branch (NULL being one branch)."""
    return distinct_clients(client_rows(spark, staging_dir), ["branch_id"]).select("branch_id", "rows", "clients")


def clients_per_province(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Distinct clients per translated province name."""
    return distinct_clients(client_rows(spark, staging_dir, ["addr_province"]), ["addr_province"]).select("addr_province", "clients")


def open_month(open_date: Column) -> Column:
    """``yyyyMM`` of an eight-digit opening date, else ``'invalid'``."""
    return F.when(is_eight_digit_date(open_date), F.substring(open_date, 1, 6)).otherwise(F.lit("invalid"))


def new_clients_by_month(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Distinct clients per branch and opening month."""
    rows = client_rows(spark, staging_dir).withColumn("open_month", open_month(F.col("open_date")))
    return distinct_clients(rows, ["branch_id", "open_month"]).select("branch_id", "open_month", "clients")


def top_branches_by_clients(spark: SparkSession, staging_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` branches with most distinct clients, ties by branch code.

    The ranking is a top-k (``orderBy`` + ``limit``, planned as a bounded
    heap per task); numbering happens only on the ``n`` rows kept.
    """
    rows = client_rows(spark, staging_dir).where(F.col("branch_id").isNotNull())
    counts = distinct_clients(rows, ["branch_id"])
    order = [F.col("clients").desc(), F.col("branch_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "branch_id", "clients")


def frozen_clients_by_branch(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Frozen and non-standard distinct clients per branch, for compliance review."""
    status = F.col("standard_status")
    return distinct_clients(
        client_rows(spark, staging_dir), ["branch_id"],
        {"frozen": F.col("frozen_status") == "1",
         "nonstandard": status.isNotNull() & (status != "") & (status != "0")},
    ).select("branch_id", "frozen", "nonstandard", "clients")


def client_master_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Rows, NULLs, empty values and distinct values of every client master column."""
    profile = column_profile(client_rows(spark, staging_dir, TRANSLATED_COLUMNS), CLIENT_COLUMNS, chars="")
    return profile.select("column_name", "rows", "nulls", "blanks", "distinct_values")


def branch_lookup(spark: SparkSession, staging_dir: str) -> DataFrame:
    """One branch row per branch id: the least non-NULL name and the parent code."""
    branches = branch_rows(Staging(spark, staging_dir)["department"])
    return (branches.where(F.col("branch_id").isNotNull())
                    .groupBy("branch_id")
                    .agg(F.min("branch_name").alias("branch_name"), F.first("up_branch_no").alias("up_branch_no")))


def branch_client_join(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Client master rows with their branch's name and parent code.

    The branch side is one row per branch; it is broadcast after its size is
    checked, otherwise the join shuffles both sides on the branch code.
    """
    clients = client_rows(spark, staging_dir).select("client_id", "branch_id")
    branches = checked_broadcast(branch_lookup(spark, staging_dir))
    return clients.join(branches, "branch_id", "left").select("client_id", "branch_id", "branch_name", "up_branch_no")


# Branch code widths rolled up: region, branch and office.
LEVEL_WIDTHS = (2, 4, 6)


def clients_by_branch_level(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Client counts rolled up the branch code levels with subtotals and a total."""
    rows = client_rows(spark, staging_dir).where(F.col("branch_id").isNotNull())
    rows = rows.select("client_id", *[F.substring("branch_id", 1, w).alias(f"level{w}") for w in LEVEL_WIDTHS])
    levels = [f"level{w}" for w in LEVEL_WIDTHS]
    grouped = rows.rollup(*levels).agg(F.grouping_id().alias("gid"),
                                       F.count_distinct("client_id").alias("clients"),
                                       F.count(F.lit(1)).alias("rows"))
    grouping_level = F.lit(len(levels)) - F.bit_count(F.col("gid"))
    return grouped.select(*levels, grouping_level.cast("int").alias("grouping_level"), "clients", "rows")


def _seeded_uniform(seed: int, *cols: str) -> Column:
    """A reproducible uniform number in [0, 1) per row, from a hash of its columns."""
    h = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("\u0000null")) for c in cols])
    return (F.abs(h % F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def client_audit_sample(spark: SparkSession, staging_dir: str, seed: int = 17, per: int = 100) -> DataFrame:
    """A stratified sample of ``max(1, round(N / per))`` distinct clients per branch.

    Every client of a branch gets a seeded uniform number; the sample is the
    ``k`` clients with the smallest numbers.  To keep a hot branch out of a
    single sort, only clients under a threshold a few standard deviations
    above ``k / N`` are ranked; a branch whose candidates fall short (a rare
    event) is ranked again from all its clients, so the sample is always exact.
    """
    rows = client_rows(spark, staging_dir).where(F.col("client_id").isNotNull())
    clients = rows.groupBy("branch_id", "client_id").agg(F.count(F.lit(1)).alias("rows"))
    clients = clients.withColumn("u", _seeded_uniform(seed, "branch_id", "client_id"))
    sizes = clients.groupBy(F.col("branch_id").alias("size_branch")).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("k", F.greatest(F.lit(1), F.round(F.col("n") / per).cast("bigint")))
    sizes = sizes.withColumn("t", F.least(F.lit(1.0), (F.col("k") + 4 * F.sqrt("k") + 8) / F.col("n")))
    # One row per branch: broadcast, so that the clients of a hot branch stay where they are.
    sizes = checked_broadcast(written(sizes, "branch-sizes"))
    keyed = clients.join(sizes, F.col("branch_id").eqNullSafe(F.col("size_branch"))).drop("size_branch")
    short = (keyed.groupBy(F.col("branch_id").alias("short_branch"))
                  .agg(F.count(F.when(F.col("u") < F.col("t"), 1)).alias("m"), F.first("k").alias("k2"))
                  .where(F.col("m") < F.col("k2"))
                  .select("short_branch", F.lit(True).alias("short")))
    short = checked_broadcast(written(short, "short-samples"))
    keyed = (keyed.join(short, F.col("branch_id").eqNullSafe(F.col("short_branch")), "left")
                  .where(F.col("short").isNotNull() | (F.col("u") < F.col("t"))))
    ranked = keyed.withColumn("pos", F.row_number().over(
        Window.partitionBy("branch_id").orderBy("u", "client_id")))
    return ranked.where(F.col("pos") <= F.col("k")).select("branch_id", "client_id", "rows")


_CLIENT_MASTER_CTE = "WITH cm AS ({client_master})\n"


def _over_client_master(sql: str) -> str:
    return _CLIENT_MASTER_CTE.format(client_master=CLIENT_MASTER_SQL) + sql


# DuckDB forms of the reports, each over the DuckDB form of the client master.
CLIENTS_PER_BRANCH_SQL = _over_client_master(
    "SELECT branch_id, count(*) AS rows, count(DISTINCT client_id) AS clients FROM cm GROUP BY branch_id")
CLIENTS_PER_PROVINCE_SQL = _over_client_master(
    "SELECT addr_province, count(DISTINCT client_id) AS clients FROM cm GROUP BY addr_province")
NEW_CLIENTS_BY_MONTH_SQL = _over_client_master("""
SELECT branch_id, CASE WHEN regexp_full_match(open_date, '[0-9]{8}') THEN substring(open_date, 1, 6)
                       ELSE 'invalid' END AS open_month,
       count(DISTINCT client_id) AS clients
FROM cm GROUP BY 1, 2""")
TOP_BRANCHES_BY_CLIENTS_SQL = _over_client_master("""
SELECT CAST(row_number() OVER (ORDER BY clients DESC, branch_id) AS INTEGER) AS rank, branch_id, clients
FROM (SELECT branch_id, count(DISTINCT client_id) AS clients FROM cm WHERE branch_id IS NOT NULL
      GROUP BY branch_id)
ORDER BY clients DESC, branch_id LIMIT 10""")
FROZEN_CLIENTS_BY_BRANCH_SQL = _over_client_master("""
SELECT branch_id, count(DISTINCT client_id) FILTER (WHERE frozen_status = '1') AS frozen,
       count(DISTINCT client_id) FILTER (WHERE standard_status IS NOT NULL AND standard_status <> ''
                                          AND standard_status <> '0') AS nonstandard,
       count(DISTINCT client_id) AS clients
FROM cm GROUP BY branch_id""")
CLIENT_MASTER_PROFILE_SQL = _over_client_master("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS blanks, count(DISTINCT {c}) AS distinct_values FROM cm"
    for c in CLIENT_COLUMNS))
BRANCH_CLIENT_JOIN_SQL = _over_client_master("""
, b AS (SELECT trim(departmentid, ' ') AS branch_id, min(trim(departmentname, ' ')) AS branch_name,
               any_value(CASE WHEN trim(departmentid, ' ') = 'FU' THEN '00'
                   WHEN length(trim(departmentid, ' ')) = 2 THEN 'FU'
                   WHEN length(trim(departmentid, ' ')) = 4 THEN substring(trim(departmentid, ' '), 1, 2)
                   WHEN length(trim(departmentid, ' ')) = 6 THEN substring(trim(departmentid, ' '), 1, 4)
                   ELSE substring(trim(departmentid, ' '), 1, 6) END) AS up_branch_no
        FROM department WHERE departmentid IS NOT NULL GROUP BY 1)
SELECT cm.client_id, cm.branch_id, b.branch_name, b.up_branch_no
FROM cm LEFT JOIN b ON b.branch_id = cm.branch_id""")
CLIENTS_BY_BRANCH_LEVEL_SQL = _over_client_master("""
SELECT substring(branch_id, 1, 2) AS level2, substring(branch_id, 1, 4) AS level4,
       substring(branch_id, 1, 6) AS level6, 3 - CAST(bit_count(grouping(level2, level4, level6)) AS INTEGER)
       AS grouping_level, count(DISTINCT client_id) AS clients, count(*) AS rows
FROM cm WHERE branch_id IS NOT NULL
GROUP BY ROLLUP (level2, level4, level6)""")
