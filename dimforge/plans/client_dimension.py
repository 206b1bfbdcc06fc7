"""The client dimension with its history, so that facts of any date can join the client as it stood then.

A client's state at a time is its golden record from the captures up to then.
It can only change when one of the six sources captures the client, so the
states at those times are all there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import PROFILE_WHITESPACE, bare
from dimforge.functions.translate import CodeBook
from dimforge.operators.assemble import home_currency, hot_keys
from dimforge.operators.captures import versions
from dimforge.plans.branch import ensure_target
from dimforge.plans.client import CLIENT_COLUMNS, CLIENT_MASTER_SQL, CLIENT_SCHEMA, merged_rows
from dimforge.plans.client_views import CAPTURE_TABLES
from dimforge.session import work_root, written
from dimforge.sources import catalog
from dimforge.sources.staging import STAGING_COLUMNS, Staging, require_columns

# The short name of each source in the merge; clients without a required one have no state.
SOURCES = {"ctp_investor": "m", "cap_investor": "c", "investor_property": "s", "investor_ex": "a",
           "trading_account": "t", "investor_edu": "e"}
REQUIRED = ("m", "s")
# The captures of a client with at least this many are spread over tasks by day.
BUSY_CAPTURES = 1_000_000
HISTORY_SCHEMA = T.StructType([
    *CLIENT_SCHEMA.fields, T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    T.StructField("is_current", T.BooleanType())])


def source_captures(staging: Staging) -> DataFrame:
    """The captures of all sources: client, time, and the values in the column of their source."""
    parts = []
    for source, name in SOURCES.items():
        rows = staging[CAPTURE_TABLES[source]]
        if source == "trading_account":
            rows = rows.where(home_currency("currencyid"))
        key, *others = STAGING_COLUMNS[source]
        values = F.struct(*[column for column in others if column != "ods_load_ts"])
        parts.append(rows.select(bare(key).alias("client_id"), F.col("ods_load_ts").alias("load_ts"), values.alias(name))
                     .where("client_id IS NOT NULL"))
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), parts)


def capture_times(captures: DataFrame) -> DataFrame:
    """One row per client and time of a capture, with what each source captured then, NULL for nothing.

    Of rows that a source captured at the same time the greater one counts.
    """
    return captures.groupBy("client_id", "load_ts").agg(*[F.max(name).alias(name) for name in SOURCES.values()])


def known_rows(times: DataFrame) -> DataFrame:
    """``times`` with the latest row of every source up to each time in place of the rows of that time.

    The rows are ordered within each client and day, and the days of a client by
    their last rows, so no task has to order all captures of a very busy client.
    """
    names = list(SOURCES.values())
    times = times.withColumn("day", F.date_trunc("day", "load_ts"))
    days_before = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (times.groupBy("client_id", "day")
               .agg(*[F.max(F.when(F.col(name).isNotNull(), F.struct("load_ts", name))).alias(name) for name in names])
               .select("client_id", "day", *[F.last(f"{name}.{name}", ignorenulls=True).over(days_before)
                                             .alias(f"earlier_{name}") for name in names]))
    in_day = Window.partitionBy("client_id", "day").orderBy("load_ts")
    same_day = times.select("client_id", "day", "load_ts",
                            *[F.last(name, ignorenulls=True).over(in_day).alias(name) for name in names])
    return same_day.join(earlier, ["client_id", "day"]).select(
        "client_id", "load_ts", *[F.coalesce(name, f"earlier_{name}").alias(name) for name in names])


def client_states(known: DataFrame, book: CodeBook) -> DataFrame:
    """The merged client at every time from which both required sources know it, as of ``load_ts``.

    ``source_id`` is the client's id as it is in ``known``.
    """
    for name in REQUIRED:
        known = known.where(F.col(name).isNotNull())
    joined = known.select("load_ts", F.col("client_id").alias("source_id"), F.col("client_id").alias("m_investorid"), *[
        F.col(f"{name}.{column}").alias(f"{name}_{column}") for source, name in SOURCES.items()
        for column in STAGING_COLUMNS[source][1:] if column != "ods_load_ts"])
    return merged_rows(joined, book, carried=["load_ts", "source_id"])


def history_in_order(captures: DataFrame, book: CodeBook) -> DataFrame:
    """The history of clients whose captures fit a task: one shuffle brings those of a client together, in order."""
    by_time = Window.partitionBy("client_id").orderBy("load_ts")
    known = capture_times(captures.repartition("client_id")).select(
        "client_id", "load_ts", *[F.last(name, ignorenulls=True).over(by_time).alias(name) for name in SOURCES.values()])
    by_time = Window.partitionBy("source_id").orderBy("load_ts")
    values = F.struct(*CLIENT_COLUMNS)
    starts = (client_states(known, book).withColumn("before", F.lag(values).over(by_time))
              .where(~values.eqNullSafe(F.col("before"))))
    return (starts.withColumn("valid_to", F.lead("load_ts").over(by_time))
            .select(*CLIENT_COLUMNS, F.col("load_ts").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def history_by_day(captures: DataFrame, book: CodeBook) -> DataFrame:
    """The same history for very busy clients, put together from their days."""
    known = known_rows(written(capture_times(captures), "client-captures"))
    return versions(written(client_states(known, book), "client-states"), names=CLIENT_COLUMNS[1:])


def client_dimension_history(spark: SparkSession, staging_dir: str, target: str = "client_dimension_history") -> DataFrame:
    """Replace the history of the client dimension: one row per client and span in which no column changes.

    A span ends where the client's next one begins; the current one is open.
    """
    require_columns(spark, staging_dir, [*CAPTURE_TABLES.values(), "code_book"])
    staging = Staging(spark, staging_dir)
    captures, book = source_captures(staging), CodeBook(staging["code_book"])
    busy = hot_keys(captures, "client_id", BUSY_CAPTURES)
    is_busy = F.col("client_id").isin(busy)
    history = history_in_order(captures.where(~is_busy) if busy else captures, book)
    if busy:
        history = history.unionByName(history_by_day(captures.where(is_busy), book))
    ensure_target(spark, target, HISTORY_SCHEMA)
    catalog.replace_atomically(history, target, f"{work_root(spark)}/versions/{target}")
    return spark.table(target)


def _rows_sql(source: str) -> str:
    """One row per client and time of a capture in ``source``."""
    key, *others = STAGING_COLUMNS[source]
    order = ", ".join(f"{column} DESC NULLS LAST" for column in others if column != "ods_load_ts")
    where = "AND coalesce(trim(currencyid, ' '), 'CNY') = 'CNY'" if source == "trading_account" else ""
    return f"""{source}_rows AS (
  SELECT * REPLACE (trim({key}, '{PROFILE_WHITESPACE}') AS {key}) FROM main.{CAPTURE_TABLES[source]}
  WHERE trim({key}, '{PROFILE_WHITESPACE}') <> '' {where}
  QUALIFY row_number() OVER (PARTITION BY trim({key}, '{PROFILE_WHITESPACE}'), ods_load_ts ORDER BY {order}) = 1)"""


def _known_sql(source: str) -> str:
    """What ``source`` says at every time of a capture, with a key per client and time."""
    key = STAGING_COLUMNS[source][0]
    return f"""{source} AS (
  SELECT r.* REPLACE (t.id || '|' || epoch_us(t.ts) AS {key})
  FROM times t ASOF JOIN {source}_rows r ON t.id = r.{key} AND t.ts >= r.ods_load_ts)"""


_TIMES_SQL = " UNION ".join(f"SELECT {STAGING_COLUMNS[source][0]} AS id, ods_load_ts AS ts FROM {source}_rows"
                            for source in SOURCES)

# DuckDB form of the history: the client master at every time of a capture, then its changes.
CLIENT_DIMENSION_HISTORY_SQL = f"""
WITH {", ".join(map(_rows_sql, SOURCES))},
times AS ({_TIMES_SQL}),
{", ".join(map(_known_sql, SOURCES))},
states AS (SELECT * REPLACE (regexp_replace(client_id, '[|][0-9]+$', '') AS client_id),
                  make_timestamp(regexp_extract(client_id, '[0-9]+$')::BIGINT) AS valid_from
           FROM ({CLIENT_MASTER_SQL})),
changes AS (SELECT * FROM states
            QUALIFY row({", ".join(CLIENT_COLUMNS)}) IS DISTINCT FROM
                    lag(row({", ".join(CLIENT_COLUMNS)})) OVER (PARTITION BY client_id ORDER BY valid_from))
SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY client_id ORDER BY valid_from)
"""
