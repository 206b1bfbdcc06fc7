"""Raw staging tables: declared schemas, reads and schema checks.

Staging tables are read with a declared schema rather than an inferred one:
every business column is a nullable string (codes and dates included) and the
capture time ``ods_load_ts`` is a timestamp.  Reading with a declared schema
keeps column pruning and filter pushdown at the Parquet scan, and a column that
a file lacks comes back as NULL, which ``schema_check`` reports before any job
relies on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Client columns that the trading-system master and the back-office override
# share, in stored order.
SHARED_CLIENT_COLUMNS = [
    "investorid", "departmentid", "investorname", "investorfullname", "investortype",
    "identifiedcardtype", "identifiedcardno", "sex", "zipcode", "mobile", "telephone",
    "email", "fax", "opendate", "canceldate", "idcardvaliditystart", "risklevel",
    "isactive", "province", "city", "clientregion", "classify", "appropriatype",
    "contractcode", "linkman", "assetmgrclienttype", "clientmode", "birthday",
    "institutionextracode", "licenseno",
]

# Stored column order of each staging table (ods_load_ts is the only timestamp).
STAGING_COLUMNS: dict[str, list[str]] = {
    "ctp_investor": [
        "investorid", "brokerid", "departmentid", "investorname", "investorfullname",
        "investortype", "identifiedcardtype", "identifiedcardno", "sex", "zipcode",
        "mobile", "telephone", "email", "fax", "opendate", "canceldate",
        "idcardvaliditystart", "risklevel", "isactive", "province", "city",
        "clientregion", "classify", "appropriatype", "contractcode", "linkman",
        "assetmgrclienttype", "clientmode", "birthday", "institutionextracode",
        "licenseno", "national", "country", "region", "investorgroupid",
        "commmodelid", "marginmodelid", "ods_load_ts",
    ],
    "cap_investor": SHARED_CLIENT_COLUMNS + [
        "occupation", "nationality", "idcardaddress", "freezestatus", "standardstatus",
        "freezedate", "activedate", "phoneareacode", "ods_load_ts",
    ],
    "investor_property": [
        "investorid", "freezestatus", "standardstatus", "freezedate", "activedate",
        "ods_load_ts",
    ],
    "trading_account": ["accountid", "password", "currencyid", "brokerid", "ods_load_ts"],
    "investor_ex": ["investorid", "idcardaddress"],
    "investor_edu": ["investorid", "education"],
    "department": ["departmentid", "departmentname", "brokerid"],
    "code_book": ["system", "domain", "code", "value"],
}

# Tables beside those of the dimension loads: captures of addresses and education
# codes with their times, and pairs of records that a reviewer has judged.
COMPARED_FIELDS = ["investorname", "investorfullname", "identifiedcardtype", "identifiedcardno", "mobile",
                   "telephone", "email", "birthday", "idcardaddress"]
EXTRA_COLUMNS = {
    "investor_ex_capture": ["investorid", "idcardaddress", "ods_load_ts"],
    "investor_edu_capture": ["investorid", "education", "ods_load_ts"],
    "reviewed_pair": ["same_person", *[f"{side}_{field}" for side in ("master", "override")
                                       for field in COMPARED_FIELDS]],
}

# The client key of each table, as the dimension jobs join it.
KEY_COLUMNS = {
    "ctp_investor": "investorid",
    "cap_investor": "investorid",
    "investor_property": "investorid",
    "trading_account": "accountid",
    "investor_ex": "investorid",
    "investor_edu": "investorid",
    "department": "departmentid",
}

CLIENT_TABLES = [
    "ctp_investor", "cap_investor", "investor_property", "trading_account",
    "investor_ex", "investor_edu",
]


def staging_schema(name: str) -> T.StructType:
    """Declared schema of a staging table."""
    return T.StructType([
        T.StructField(c, T.TimestampType() if c == "ods_load_ts" else T.StringType(), True)
        for c in (STAGING_COLUMNS | EXTRA_COLUMNS)[name]
    ])


def staging_path(staging_dir: str, name: str) -> str:
    return f"{staging_dir.rstrip('/')}/{name}.parquet"


def read_staging(spark: SparkSession, staging_dir: str, name: str) -> DataFrame:
    """Read one staging table with its declared schema."""
    return spark.read.schema(staging_schema(name)).parquet(staging_path(staging_dir, name))


class Staging:
    """The staging tables of one load, read lazily by name.

    ``tables["ctp_investor"]`` returns the DataFrame; each table is planned
    once per ``Staging`` so that a job reading it twice scans the same relation.
    """

    def __init__(self, spark: SparkSession, staging_dir: str):
        self.spark = spark
        self.staging_dir = staging_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_staging(self.spark, self.staging_dir, name)
        return self._frames[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Staging":
        """Staging tables given as DataFrames (from another source, or built in memory)."""
        staging = cls(spark, "")
        staging._frames = dict(frames)
        return staging

    def register_views(self, names: list[str] | None = None) -> None:
        """Make staging tables queryable by name from SQL text."""
        for name in names or list(STAGING_COLUMNS):
            self[name].createOrReplaceTempView(name)


def table_scan(spark: SparkSession, staging_dir: str, name: str = "ctp_investor") -> DataFrame:
    """Read a whole staging table by name, exactly as stored."""
    Staging(spark, staging_dir).register_views([name])
    return spark.table(name)


# DuckDB form of a whole-table scan of the master.
TABLE_SCAN_SQL = "SELECT * FROM ctp_investor"


def sql_select(spark: SparkSession, staging_dir: str,
               sql: str = "select * from department", tables: list[str] | None = None) -> DataFrame:
    """Run SQL text over the staging tables, registered under their own names."""
    Staging(spark, staging_dir).register_views(tables)
    return spark.sql(sql)


# DuckDB form of the ad hoc department query.
SQL_SELECT_SQL = "SELECT * FROM department"


def limit_rows(spark: SparkSession, staging_dir: str, name: str = "department", n: int = 10) -> DataFrame:
    """Any ``n`` stored rows of a table, for a quick look."""
    return read_staging(spark, staging_dir, name).limit(n)


class MissingColumnsError(ValueError):
    """A staging table lacks columns that a dependent job reads."""


def schema_check(spark: SparkSession, staging_dir: str,
                 names: list[str] | None = None) -> DataFrame:
    """One row per staging table: stored row count and missing required columns.

    The stored columns come from the Parquet footers (no data is read for them);
    the row count is one aggregate per table, answered from footer statistics.
    """
    names = names or ["department", "ctp_investor", "cap_investor", "investor_property",
                      "trading_account", "investor_ex", "investor_edu", "code_book"]
    frames = []
    for name in names:
        stored = set(spark.read.parquet(staging_path(staging_dir, name)).columns)
        required = [c for c in STAGING_COLUMNS[name] if c != "ods_load_ts"]
        missing = sorted(c for c in required if c not in stored)
        counted = read_staging(spark, staging_dir, name).select(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        )
        frames.append(counted)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# DuckDB form of the schema check on complete tables: stored row counts, nothing missing.
STAGING_SCHEMA_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, []::VARCHAR[] AS missing_columns FROM {t}"
    for t in ["department", "ctp_investor", "cap_investor", "investor_property", "trading_account",
              "investor_ex", "investor_edu", "code_book"])


def require_columns(spark: SparkSession, staging_dir: str, names: list[str]) -> None:
    """Stop a dependent job when a staging table lacks a required column."""
    for name in names:
        stored = set(spark.read.parquet(staging_path(staging_dir, name)).columns)
        missing = sorted(c for c in (STAGING_COLUMNS | EXTRA_COLUMNS)[name]
                         if c != "ods_load_ts" and c not in stored)
        if missing:
            raise MissingColumnsError(f"staging table {name} lacks columns: {', '.join(missing)}")
