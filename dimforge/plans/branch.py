"""The branch dimension: one branch row per department row, with its parent.

The job is a single projection over the department table (no join, no
shuffle): codes and names are stripped, the parent is derived from the prefix
code, constants tag the branch type and source, and the run's business date is
stamped on every row.  The result is conformed to the target table and
replaces its contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.hierarchy import parent_code
from dimforge.functions.text import strip
from dimforge.sources import catalog
from dimforge.sources.staging import read_staging, require_columns
from dimforge.session import fresh_path

BRANCH_COLUMNS = ["branch_id", "branch_no", "branch_name", "up_branch_no", "branch_type",
                  "data_source", "brokers_id", "ds_date"]
BRANCH_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in BRANCH_COLUMNS])

# Constants that tag every branch row: its type and its source system.
BRANCH_TYPE = "0"
BRANCH_SOURCE = "00"


def business_date(d: str | None):
    """The run's business date as a string column; a NULL string when absent."""
    return F.lit(d).cast("string")


def branch_rows(department: DataFrame, ds_date: str | None = None) -> DataFrame:
    """Branch dimension rows from raw department rows.

    ``brokers_id`` keeps the broker id exactly as stored (it is not stripped,
    unlike the client master's).  Repeated and NULL-coded rows are kept.
    """
    d = strip("departmentid")
    return department.select(
        d.alias("branch_id"),
        d.alias("branch_no"),
        strip("departmentname").alias("branch_name"),
        parent_code("departmentid").alias("up_branch_no"),
        F.lit(BRANCH_TYPE).alias("branch_type"),
        F.lit(BRANCH_SOURCE).alias("data_source"),
        F.col("brokerid").alias("brokers_id"),
        business_date(ds_date).alias("ds_date"),
    )


def ensure_target(spark: SparkSession, table: str, schema: T.StructType = BRANCH_SCHEMA,
                  partition_by: list[str] | None = None) -> None:
    """Create the target table at a fresh location when the catalog lacks it."""
    if not spark.catalog.tableExists(table):
        catalog.create_table(spark, table, schema, partition_by=partition_by,
                             location=fresh_path(spark, f"tables/{table}"))


def branch_dimension(spark: SparkSession, staging_dir: str, ds_date: str | None = None,
                     target: str = "branch_dimension") -> DataFrame:
    """Full refresh of the branch target; returns the target's rows afterwards."""
    require_columns(spark, staging_dir, ["department"])
    ensure_target(spark, target)
    catalog.load(branch_rows(read_staging(spark, staging_dir, "department"), ds_date), target,
                 "overwrite")
    return spark.table(target)


def branch_dimension_daily_load(spark: SparkSession, staging_dir: str,
                                dates: tuple[str, ...] = ("20261230", "20261231", "20261230"),
                                target: str = "branch_dimension_daily") -> DataFrame:
    """Load each business date into its own ``ds_date`` partition, in order.

    Reloading a date replaces only that date's partition; the others stay.
    """
    require_columns(spark, staging_dir, ["department"])
    ensure_target(spark, target, partition_by=["ds_date"])
    department = read_staging(spark, staging_dir, "department")
    for d in dates:
        catalog.load_partition(branch_rows(department, d), target, "ds_date", d)
    return spark.table(target).select(*BRANCH_COLUMNS)


# DuckDB form of the branch dimension for a run without business date; used by
# the tests to check the Spark job.
BRANCH_DIMENSION_SQL = """
SELECT trim(departmentid, ' ') AS branch_id,
       trim(departmentid, ' ') AS branch_no,
       trim(departmentname, ' ') AS branch_name,
       CASE WHEN trim(departmentid, ' ') = 'FU' THEN '00'
            WHEN length(trim(departmentid, ' ')) = 2 THEN 'FU'
            WHEN length(trim(departmentid, ' ')) = 4 THEN substring(trim(departmentid, ' '), 1, 2)
            WHEN length(trim(departmentid, ' ')) = 6 THEN substring(trim(departmentid, ' '), 1, 4)
            ELSE substring(trim(departmentid, ' '), 1, 6) END AS up_branch_no,
       '0' AS branch_type,
       '00' AS data_source,
       brokerid AS brokers_id,
       CAST(NULL AS VARCHAR) AS ds_date
FROM department
"""

# DuckDB form of the partitioned daily loads: one copy of the branch rows per date.
BRANCH_DIMENSION_DAILY_LOAD_SQL = "\nUNION ALL\n".join(
    BRANCH_DIMENSION_SQL.replace("CAST(NULL AS VARCHAR) AS ds_date", f"'{d}' AS ds_date")
    for d in ("20261230", "20261231"))
