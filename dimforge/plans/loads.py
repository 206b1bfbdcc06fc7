"""Load jobs: conforming rows to downstream targets and loading the code book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimforge.functions.translate import BOOK_COLUMNS, CodeBook
from dimforge.plans.branch import branch_rows, ensure_target
from dimforge.session import work_root
from dimforge.sources import catalog
from dimforge.sources.staging import read_staging, require_columns

# A downstream branch roster: it shares some branch columns, orders them its
# own way and carries columns that other processes fill (manager, head count).
BRANCH_ROSTER_SCHEMA = T.StructType([
    T.StructField("ds_date", T.StringType(), True),
    T.StructField("branch_id", T.StringType(), True),
    T.StructField("branch_name", T.StringType(), True),
    T.StructField("up_branch_no", T.StringType(), True),
    T.StructField("manager", T.StringType(), True),
    T.StructField("head_count", T.IntegerType(), True),
])


def conform_branch_roster(spark: SparkSession, staging_dir: str, ds_date: str = "20261231",
                          schema: T.StructType = BRANCH_ROSTER_SCHEMA) -> DataFrame:
    """Branch rows of one business date shaped to the roster's schema."""
    return catalog.conform(branch_rows(read_staging(spark, staging_dir, "department"), ds_date), schema)


CONFORM_SCHEMA_SQL = """
SELECT '20261231' AS ds_date, trim(departmentid, ' ') AS branch_id,
       trim(departmentname, ' ') AS branch_name,
       CASE WHEN trim(departmentid, ' ') = 'FU' THEN '00'
            WHEN length(trim(departmentid, ' ')) = 2 THEN 'FU'
            WHEN length(trim(departmentid, ' ')) = 4 THEN substring(trim(departmentid, ' '), 1, 2)
            WHEN length(trim(departmentid, ' ')) = 6 THEN substring(trim(departmentid, ' '), 1, 4)
            ELSE substring(trim(departmentid, ' '), 1, 6) END AS up_branch_no,
       CAST(NULL AS VARCHAR) AS manager, CAST(NULL AS INTEGER) AS head_count
FROM department
"""

CODE_BOOK_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in BOOK_COLUMNS])


def code_book_load(spark: SparkSession, staging_dir: str, target: str = "code_book_clean") -> DataFrame:
    """Validate the raw code book and load it as a clean lookup table.

    A NULL field or a key with two different values fails the job before
    anything is written; exact repeated rows are kept once.  The table is
    replaced in one catalog switch, so readers never see a partial book.
    """
    require_columns(spark, staging_dir, ["code_book"])
    book = CodeBook(read_staging(spark, staging_dir, "code_book"))
    ensure_target(spark, target, CODE_BOOK_SCHEMA)
    catalog.replace_atomically(book.clean, target, f"{work_root(spark)}/versions/{target}")
    return spark.table(target)


CODE_BOOK_LOAD_SQL = "SELECT DISTINCT system, domain, code, value FROM code_book"
