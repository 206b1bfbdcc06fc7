"""Jobs that keep client state over time from repeated master captures.

* ``client_latest_capture``: the latest capture per client;
* ``client_master_upsert``: a keyed client table built from earlier captures
  and merged with later ones, newer captures winning;
* ``client_history_scd2``: versions with validity intervals;
* ``client_snapshot_diff``: clients added or changed between two times;
* ``frozen_period_overlap``: versions that were valid while the client was frozen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.captures import (KEYED_SCHEMA, TRACKED_NAMES, as_latest_table, captures, changed_columns,
                                         latest_per_key, versions)
from dimforge.functions.text import strip
from dimforge.operators.intervals import overlaps
from dimforge.session import fresh_name, fresh_path, written
from dimforge.sources.batches import BatchTable
from dimforge.sources.staging import read_staging

UTC = dt.timezone.utc
FROZEN = "1"


def client_latest_capture(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The latest master capture per stripped client id."""
    caps = captures(read_staging(spark, staging_dir, "ctp_investor"))
    return as_latest_table(latest_per_key(caps))


def client_master_upsert(spark: SparkSession, staging_dir: str,
                         cutoff: dt.datetime = dt.datetime(2026, 12, 1, tzinfo=UTC),
                         target: str | None = None) -> DataFrame:
    """Build the keyed table from captures before ``cutoff``, then merge the later ones.

    Each merge writes only its own captures; of several captures of a client the
    latest counts.  Merging the same captures again changes nothing.
    """
    caps = captures(read_staging(spark, staging_dir, "ctp_investor"))
    keyed = BatchTable(spark, target or fresh_name("client_latest"), KEYED_SCHEMA, latest_per_key).create()
    keyed.write(latest_per_key(caps.where(F.col("load_ts") < F.lit(cutoff))), 0)
    keyed.write(latest_per_key(caps.where(F.col("load_ts") >= F.lit(cutoff))), 1)
    return as_latest_table(keyed.rows())


def client_history_scd2(spark: SparkSession, staging_dir: str, history_path: str | None = None) -> DataFrame:
    """Write the client history table (one row per version) and return it."""
    caps = captures(read_staging(spark, staging_dir, "ctp_investor"))
    path = history_path or fresh_path(spark, "history/client_versions")
    versions(caps).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def frozen_periods(status: DataFrame) -> DataFrame:
    """Per client the spans in which every status capture said frozen, with ``start`` and ``end`` (NULL: still frozen)."""
    captured = status.select(strip("investorid").alias("client_id"), F.col("ods_load_ts").alias("load_ts"),
                             F.col("investorid").alias("source_id"),
                             F.coalesce(strip("freezestatus") == FROZEN, F.lit(False)).alias("frozen"))
    return (versions(captured.where("client_id <> ''"), names=["frozen"]).where("frozen")
            .select("client_id", F.col("valid_from").alias("start"), F.col("valid_to").alias("end")))


def frozen_period_overlap(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Client versions that were valid in a frozen period, and whether they began in it as a change."""
    history = written(versions(captures(read_staging(spark, staging_dir, "ctp_investor")))
                      .select("client_id", F.col("valid_from").alias("start"), F.col("valid_to").alias("end")), "history")
    # Of versions that start together, the one that ends at once is the earlier.
    first = history.groupBy("client_id").agg(F.min(F.struct(
        "start", F.col("end").isNull().alias("open"), "end")).alias("first"))
    marked = history.join(first, "client_id").select(
        "client_id", "start", "end", (~F.struct("start", F.col("end").isNull().alias("open"), "end")
                                      .eqNullSafe(F.col("first"))).alias("is_change"))
    # The join reads each side several times, so the spans are written before it.
    frozen = frozen_periods(read_staging(spark, staging_dir, "investor_property"))
    found = overlaps(written(marked, "client-versions"), written(frozen, "frozen-periods"), "client_id")
    return found.select(
        "client_id", F.col("left.start").alias("valid_from"), F.col("left.end").alias("valid_to"),
        F.col("right.start").alias("frozen_from"), F.col("right.end").alias("frozen_to"),
        (F.col("left.is_change") & (F.col("left.start") >= F.col("right.start"))).alias("changed_while_frozen"))


def state_at(caps: DataFrame, when: dt.datetime) -> DataFrame:
    """The latest capture per key among captures strictly before ``when``."""
    return latest_per_key(caps.where(F.col("load_ts") < F.lit(when)))


def client_snapshot_diff(spark: SparkSession, staging_dir: str,
                         t1: dt.datetime = dt.datetime(2026, 11, 15, tzinfo=UTC),
                         t2: dt.datetime = dt.datetime(2027, 1, 1, tzinfo=UTC)) -> DataFrame:
    """Clients added between ``t1`` and ``t2``, or whose tracked values changed."""
    caps = captures(read_staging(spark, staging_dir, "ctp_investor"))
    new = state_at(caps, t2).select("client_id", F.struct(*TRACKED_NAMES).alias("new"))
    old = state_at(caps, t1).select("client_id", F.struct(*TRACKED_NAMES).alias("old"))
    diff = new.join(old, "client_id", "left").select(
        "client_id",
        F.when(F.col("old").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(F.col("old").isNull(), F.array().cast("array<string>"))
         .otherwise(changed_columns("old", "new")).alias("changed_columns"))
    return diff.where((F.col("change") == "added") | (F.size("changed_columns") > 0))


_CAPTURES_SQL = """
caps AS (SELECT trim(investorid, ' ') AS client_id, ods_load_ts AS load_ts, investorid AS source_id,
                trim(mobile, ' ') AS mobile, trim(email, ' ') AS email, trim(isactive, ' ') AS isactive,
                trim(risklevel, ' ') AS risk_level
         FROM ctp_investor WHERE trim(investorid, ' ') <> '')"""


def _latest_sql(where: str = "TRUE") -> str:
    return f"""(SELECT client_id, mobile, email, isactive, risk_level, load_ts AS last_load_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY load_ts DESC, source_id DESC) AS rn
    FROM caps WHERE {where}) WHERE rn = 1)"""


# DuckDB forms of the history jobs.
CLIENT_LATEST_CAPTURE_SQL = "WITH" + _CAPTURES_SQL + "\nSELECT * FROM " + _latest_sql()
CLIENT_MASTER_UPSERT_SQL = CLIENT_LATEST_CAPTURE_SQL

CLIENT_HISTORY_SCD2_SQL = "WITH" + _CAPTURES_SQL + """,
d AS (SELECT DISTINCT ON (client_id, load_ts, source_id) * FROM caps),
s AS (SELECT *, lag(load_ts) OVER w IS NULL
                OR mobile IS DISTINCT FROM lag(mobile) OVER w OR email IS DISTINCT FROM lag(email) OVER w
                OR isactive IS DISTINCT FROM lag(isactive) OVER w
                OR risk_level IS DISTINCT FROM lag(risk_level) OVER w AS is_start
      FROM d WINDOW w AS (PARTITION BY client_id ORDER BY load_ts, source_id))
SELECT client_id, mobile, email, isactive, risk_level, load_ts AS valid_from,
       lead(load_ts) OVER (PARTITION BY client_id ORDER BY load_ts, source_id) AS valid_to,
       lead(load_ts) OVER (PARTITION BY client_id ORDER BY load_ts, source_id) IS NULL AS is_current
FROM s WHERE is_start
"""

FROZEN_PERIOD_OVERLAP_SQL = f"""
WITH history AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY valid_from, valid_to NULLS LAST) > 1 AS is_change
                 FROM ({CLIENT_HISTORY_SCD2_SQL})),
status AS (SELECT trim(investorid, ' ') AS client_id, investorid, ods_load_ts AS ts,
                  coalesce(trim(freezestatus, ' ') = '1', false) AS frozen
           FROM investor_property WHERE trim(investorid, ' ') <> ''),
turns AS (SELECT *, frozen IS DISTINCT FROM lag(frozen) OVER w AS turned
          FROM status WINDOW w AS (PARTITION BY client_id ORDER BY ts, investorid)),
periods AS (SELECT *, lead(ts) OVER (PARTITION BY client_id ORDER BY ts, investorid) AS ended FROM turns WHERE turned)
SELECT h.client_id, valid_from, valid_to, ts AS frozen_from, ended AS frozen_to,
       is_change AND valid_from >= ts AS changed_while_frozen
FROM history h JOIN periods p ON p.client_id = h.client_id AND frozen
WHERE greatest(valid_from, ts) < coalesce(least(valid_to, ended), 'infinity'::TIMESTAMPTZ)
"""

CLIENT_SNAPSHOT_DIFF_SQL = "WITH" + _CAPTURES_SQL + f""",
n AS {_latest_sql("load_ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'")},
o AS {_latest_sql("load_ts < TIMESTAMPTZ '2026-11-15 00:00:00+00'")}
SELECT * FROM (
  SELECT n.client_id, CASE WHEN o.client_id IS NULL THEN 'added' ELSE 'changed' END AS change,
         CASE WHEN o.client_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN n.mobile IS DISTINCT FROM o.mobile THEN 'mobile' END,
           CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
           CASE WHEN n.isactive IS DISTINCT FROM o.isactive THEN 'isactive' END,
           CASE WHEN n.risk_level IS DISTINCT FROM o.risk_level THEN 'risk_level' END], lambda x: x IS NOT NULL)
         END AS changed_columns
  FROM n LEFT JOIN o ON o.client_id = n.client_id)
WHERE change = 'added' OR len(changed_columns) > 0
"""
