"""Client data in the forms that its readers need.

* ``client_golden_record``: one row per client, for facts to join;
* ``account_client_as_of``: accounts with their client's values of that time;
* ``client_masked_extract``: the client master without personal data;
* ``masked_extract_risk``: that extract, coarse enough that no client stands out.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Callable
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import PROFILE_WHITESPACE, bare, strip
from dimforge.functions.translate import CodeBook
from dimforge.operators.assemble import home_currency
from dimforge.operators.coarsening import coarsened, least_coarsening
from dimforge.plans.branch import ensure_target
from dimforge.plans.client import CLIENT_MASTER_SQL, CLIENT_SCHEMA, client_master_rows
from dimforge.session import checked_broadcast, work_root
from dimforge.sources import catalog
from dimforge.sources.staging import CLIENT_TABLES, STAGING_COLUMNS, Staging, require_columns

# The table that each source of the client master is read from when captures count.
CAPTURE_TABLES = {
    "ctp_investor": "ctp_investor", "cap_investor": "cap_investor", "investor_property": "investor_property",
    "trading_account": "trading_account", "investor_ex": "investor_ex_capture", "investor_edu": "investor_edu_capture",
}


def latest_row(captures: DataFrame) -> DataFrame:
    """Per client id (the first column, without padding) the row captured last.

    Of rows captured at the same time the greater one stays, comparing the other
    columns in order.
    """
    key, *others = captures.columns
    order = F.struct("ods_load_ts", *[column for column in others if column != "ods_load_ts"])
    latest = captures.groupBy(bare(key).alias(key)).agg(F.max(order).alias("latest")).where(F.col(key).isNotNull())
    return latest.select(key, *[f"latest.{column}" for column in others])


def client_golden_record(spark: SparkSession, staging_dir: str, target: str = "client_golden_record") -> DataFrame:
    """Replace the client dimension: the client master's rules over each source's latest row per client."""
    require_columns(spark, staging_dir, [*CAPTURE_TABLES.values(), "code_book"])
    staging = Staging(spark, staging_dir)
    sources = {name: staging[table] for name, table in CAPTURE_TABLES.items()}
    sources["trading_account"] = sources["trading_account"].where(home_currency("currencyid"))
    latest = Staging.from_frames(spark, {name: latest_row(rows) for name, rows in sources.items()})
    ensure_target(spark, target, CLIENT_SCHEMA)
    catalog.replace_atomically(client_master_rows(latest, CodeBook(staging["code_book"])), target,
                               f"{work_root(spark)}/versions/{target}")
    return spark.table(target)


def _latest_row_sql(name: str, table: str) -> str:
    key, *others = STAGING_COLUMNS[name]
    order = ", ".join(f"{column} DESC NULLS LAST" for column in others if column != "ods_load_ts")
    where = "WHERE coalesce(trim(currencyid, ' '), 'CNY') = 'CNY'" if name == "trading_account" else ""
    return f"""{name} AS (
  SELECT * FROM (SELECT * REPLACE (trim({key}, '{PROFILE_WHITESPACE}') AS {key}) FROM main.{table} {where})
  WHERE {key} <> '' QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ods_load_ts DESC, {order}) = 1)"""


# DuckDB form of the golden record: the client master over the latest rows.
CLIENT_GOLDEN_RECORD_SQL = ("WITH " + ",\n".join(_latest_row_sql(*pair) for pair in CAPTURE_TABLES.items())
                            + f"\nSELECT * FROM ({CLIENT_MASTER_SQL})")


def account_client_as_of(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every trading account with its client's latest master capture up to the account's own.

    Accounts and captures of a client are put in one order, in which an account
    takes the last capture before it.  The order is made within each client and
    day; an account before its day's first capture takes the last one of the
    days before.  So no task has to order all rows of a very busy client.
    """
    staging = Staging(spark, staging_dir)
    capture = F.struct(F.col("ods_load_ts").alias("client_ts"), F.col("investorid").alias("source_id"),
                       strip("departmentid").alias("branch_id"), strip("isactive").alias("isactive"),
                       strip("risklevel").alias("risk_level"))
    clients = staging["ctp_investor"].select(strip("investorid").alias("client_id"), F.col("ods_load_ts").alias("ts"),
                                             capture.alias("capture")).where("client_id <> ''")
    accounts = staging["trading_account"].select(strip("accountid").alias("client_id"), "currencyid",
                                                 F.col("ods_load_ts").alias("ts"), F.lit(True).alias("is_account"))
    known = F.coalesce(F.col("client_id") != "", F.lit(False))
    rows = (accounts.where(known).unionByName(clients, allowMissingColumns=True)
            .withColumn("day", F.date_trunc("day", "ts")))

    in_day = Window.partitionBy("client_id", "day").orderBy("ts", F.col("is_account").asc_nulls_first(), "capture")
    days_before = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("same_day", F.last("capture", ignorenulls=True).over(in_day)).where("is_account")
    days = (clients.select("client_id", F.date_trunc("day", "ts").alias("day"), "capture")
            .unionByName(rows.select("client_id", "day"), allowMissingColumns=True)
            .groupBy("client_id", "day").agg(F.max("capture").alias("capture"))
            .select("client_id", "day", F.last("capture", ignorenulls=True).over(days_before).alias("earlier")))
    found = rows.join(days, ["client_id", "day"]).withColumn("capture", F.coalesce("same_day", "earlier"))
    unknown = accounts.where(~known).withColumn("capture", F.lit(None).cast(clients.schema["capture"].dataType))
    columns = ["client_id", "currencyid", "ts", "capture"]
    return found.select(columns).union(unknown.select(columns)).select(
        "client_id", "currencyid", F.col("ts").alias("account_ts"), "capture.client_ts", "capture.branch_id",
        "capture.isactive", "capture.risk_level")


ACCOUNT_CLIENT_AS_OF_SQL = """
SELECT trim(t.accountid, ' ') AS client_id, t.currencyid, t.ods_load_ts AS account_ts, m.ods_load_ts AS client_ts,
       trim(m.departmentid, ' ') AS branch_id, trim(m.isactive, ' ') AS isactive, trim(m.risklevel, ' ') AS risk_level
FROM (SELECT *, row_number() OVER () AS n FROM trading_account) t
LEFT JOIN ctp_investor m ON trim(m.investorid, ' ') = trim(t.accountid, ' ') AND trim(m.investorid, ' ') <> ''
                        AND m.ods_load_ts <= t.ods_load_ts
QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY m.ods_load_ts DESC NULLS LAST, m.investorid DESC) = 1
"""

MASKED_EXTRACT_COLUMNS = ["client_token", "document_token", "birth_year", "branch_id", "client_type", "gender",
                          "addr_province", "risk_level", "isactive", "open_date"]


def keyed_tokens(secret: str):
    """A function that replaces values by tokens that only the holder of ``secret`` can work out.

    The tokens are HMAC-SHA256 digests.  They are computed in Python because the
    arguments of built-in functions appear in query plans and logs, and with them
    the secret would.
    """
    key = secret.encode()

    @F.pandas_udf(T.StringType())
    def token(values: pd.Series) -> pd.Series:
        return values.map(lambda value: hmac.new(key, value.encode(), hashlib.sha256).hexdigest(), na_action="ignore")

    return token


def client_masked_extract(spark: SparkSession, staging_dir: str, secret: str | None = None,
                          target: str = "client_masked_extract") -> DataFrame:
    """Replace the analysts' table: client master rows with tokens for ids and without personal data.

    The same ``secret`` gives the same tokens in later runs.  Without one a new
    secret is drawn and forgotten, so the tokens join within this extract only.
    """
    require_columns(spark, staging_dir, [*CLIENT_TABLES, "code_book"])
    staging = Staging(spark, staging_dir)
    columns = ["client_id", "id_no", "client_birthday", *MASKED_EXTRACT_COLUMNS[3:]]
    rows = client_master_rows(staging, CodeBook(staging["code_book"]), columns)
    token = keyed_tokens(secret or secrets.token_hex(32))
    masked = rows.select(
        token("client_id").alias("client_token"), token("id_no").alias("document_token"),
        F.when(F.col("client_birthday").rlike(r"^[0-9]{8}\z"), F.substring("client_birthday", 1, 4)).alias("birth_year"),
        *MASKED_EXTRACT_COLUMNS[3:])
    ensure_target(spark, target, masked.schema)
    catalog.replace_atomically(masked, target, f"{work_root(spark)}/versions/{target}")
    return spark.table(target)


def _nothing(value: Column) -> Column:
    return F.lit(None).cast("string")


def _prefix(n: int) -> Callable[[Column], Column]:
    return lambda value: F.substring(value, 1, n)


# Fewer steps in the first columns are preferred.
COARSENING = {
    "branch_id": [_prefix(6), _prefix(4), _prefix(2), _nothing],
    "birth_year": [lambda year: F.concat(F.substring(year, 1, 3), F.lit("0")), _nothing],
    "addr_province": [_nothing],
    "gender": [_nothing],
}
RELEASED_COLUMNS = ["client_token", "birth_year", "branch_id", "gender", "addr_province", "risk_level", "isactive"]


def masked_extract_risk(spark: SparkSession, staging_dir: str, least_clients: int = 10, max_small_share: float = 0.05,
                        target: str = "client_masked_release") -> DataFrame:
    """Replace the released table: the masked extract, so coarse that values of a few people don't give them away.

    Birth year, branch, gender and province take the fewest steps after which at
    most ``max_small_share`` of the rows are in combinations that fewer than
    ``least_clients`` clients have.  Those rows are left out.  If no coarsening
    suffices, nothing is released.
    """
    extract = client_masked_extract(spark, staging_dir)
    chosen = least_coarsening(extract, "client_token", COARSENING, least_clients, max_small_share)
    if chosen is None:
        released = extract.select(RELEASED_COLUMNS).limit(0)
    else:
        node, large = chosen
        rows = extract.select("client_token", "risk_level", "isactive", *coarsened(COARSENING, node))
        large = checked_broadcast(large.toDF(*[f"large_{column}" for column in large.columns]))
        same = [F.col(column).eqNullSafe(F.col(f"large_{column}")) for column in COARSENING]
        released = rows.join(large, reduce(and_, same), "left_semi").select(RELEASED_COLUMNS)
    ensure_target(spark, target, released.schema)
    catalog.replace_atomically(released, target, f"{work_root(spark)}/versions/{target}")
    return spark.table(target)
