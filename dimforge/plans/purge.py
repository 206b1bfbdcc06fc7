"""A store of the client staging tables from which the data of former clients can be removed.

Spark manages the files of the store, so rows that are removed from it are
removed from storage as well.  Every change writes the rows that stay to new
partitions, which nobody reads yet.  The tables are views that show the latest
change named in the log.  One catalog switch of the log therefore changes all
tables together, and a run that is stopped at any point changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import bare, is_eight_digit_date, pick
from dimforge.plans.branch import ensure_target
from dimforge.plans.client_views import latest_row
from dimforge.session import checked_broadcast, fresh_path
from dimforge.sources import catalog
from dimforge.sources.staging import CLIENT_TABLES, Staging, require_columns, staging_schema

STORED_TABLES = [*CLIENT_TABLES, "investor_ex_capture", "investor_edu_capture"]
# The tables that also hold people's documents, some of them without an id.
DOCUMENT_TABLES = ("ctp_investor", "cap_investor")
RUN_FIELD = T.StructField("run", T.LongType())
LOG_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_removed", T.LongType()),
                           T.StructField("rows_kept", T.LongType()), RUN_FIELD])


def closed_clients(staging: Staging, before: str) -> DataFrame:
    """The ids of master clients whose latest close date is a date earlier than ``before``.

    As in the client dimension, the back office's date comes before the master's.
    """
    master, override = (latest_row(staging[table]).select("investorid", F.col("canceldate").alias(f"{name}_canceldate"))
                        for table, name in zip(DOCUMENT_TABLES, "mc"))
    closed = pick("c_canceldate", "m_canceldate")
    return (master.join(override, "investorid", "left").where(is_eight_digit_date(closed) & (closed < before))
            .select(F.col("investorid").alias("closed_id")))


def documents_of(staging: Staging, clients: DataFrame) -> DataFrame:
    """The identity documents that occur with one id only, where that is one of ``clients``."""
    held = [staging[table].select(bare("investorid").alias("id"), bare("identifiedcardno").alias("closed_document"))
            for table in DOCUMENT_TABLES]
    single = (held[0].union(held[1]).where("id IS NOT NULL AND closed_document IS NOT NULL")
              .groupBy("closed_document").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last"))
    return single.join(clients, F.col("id") == F.col("closed_id"), "left_semi").select("closed_document")


def _without(rows: DataFrame, value: Column, removed: DataFrame) -> DataFrame:
    """``rows`` without those whose ``value`` is in ``removed``; rows without a value stay and aren't shuffled."""
    kept = rows.where(value.isNotNull()).join(removed, value == F.col(removed.columns[0]), "left_anti")
    return kept.union(rows.where(value.isNull()))


class StagingStore:
    """The client staging tables as ``<prefix>_<table>``, changed by one run at a time."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark, self.prefix, self.log = spark, prefix, f"{prefix}_log"
        ensure_target(spark, self.log, LOG_SCHEMA, ["run"])
        for table in STORED_TABLES:
            schema = staging_schema(table)
            if not spark.catalog.tableExists(f"{prefix}_{table}_rows"):
                catalog.create_table(spark, f"{prefix}_{table}_rows", T.StructType([*schema.fields, RUN_FIELD]), ["run"])
            spark.sql(f"CREATE OR REPLACE VIEW {prefix}_{table} AS SELECT {', '.join(schema.names)} "
                      f"FROM {prefix}_{table}_rows WHERE run = (SELECT max(run) FROM {self.log})")

    def staging(self) -> Staging:
        """The stored tables, for any job that reads staging tables."""
        return Staging.from_frames(self.spark, {table: self.spark.table(f"{self.prefix}_{table}") for table in STORED_TABLES})

    def take_in(self, staging_dir: str) -> DataFrame:
        """Replace all tables by those in ``staging_dir``; returns the log of it."""
        require_columns(self.spark, staging_dir, STORED_TABLES)
        staging = Staging(self.spark, staging_dir)
        return self._replace(staging, {table: staging[table] for table in STORED_TABLES})

    def remove_closed_clients(self, before: str) -> DataFrame:
        """Remove everything about clients who closed their accounts before ``before``, as ``yyyyMMdd``.

        Master and override rows without an id go as well if their identity
        document belongs to such a client alone.  Returns the rows removed and kept
        per table; neither the log nor the work area gets any personal data.
        """
        staging = self.staging()
        clients = closed_clients(staging, before).persist()
        documents = documents_of(staging, clients).persist()
        try:
            ids, cards, kept = checked_broadcast(clients), checked_broadcast(documents), {}
            for table in STORED_TABLES:
                rows, client_id = staging[table], bare(staging_schema(table).names[0])
                kept[table] = _without(rows, client_id, ids)
                if table in DOCUMENT_TABLES:
                    nameless = _without(rows.where(client_id.isNull()), bare("identifiedcardno"), cards)
                    kept[table] = kept[table].where(client_id.isNotNull()).union(nameless)
            return self._replace(staging, kept)
        finally:
            documents.unpersist()
            clients.unpersist()

    def _replace(self, staging: Staging, kept: dict[str, DataFrame]) -> DataFrame:
        self._remove_hidden()
        last = self.spark.table(self.log).agg(F.max("run")).first()[0] or 0
        run, log = max(last + 1, time.time_ns() // 1000), []
        for table, rows in kept.items():
            stored = f"{self.prefix}_{table}_rows"
            catalog.load(rows.withColumn("run", F.lit(run)), stored, "append")
            n_kept = self.spark.table(stored).where(F.col("run") == run).count()
            log.append((table, staging[table].count() - n_kept, n_kept))
        folder = fresh_path(self.spark, f"logs/{self.log}")
        self.spark.createDataFrame(log, T.StructType(LOG_SCHEMA.fields[:-1])).coalesce(1).write.parquet(folder)
        catalog.point_to(self.spark, self.log, folder, f"run={run}")
        self._remove_hidden()
        return self.spark.table(self.log).where(F.col("run") == run).drop("run")

    def _remove_hidden(self) -> None:
        """Drop the rows that no table shows: replaced ones, and those of runs that were stopped."""
        shown = self.spark.table(self.log).agg(F.max("run")).first()[0]
        for table in STORED_TABLES:
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.prefix}_{table}_rows").collect():
                if partition != f"run={shown}":
                    self.spark.sql(f"ALTER TABLE {self.prefix}_{table}_rows DROP PARTITION (run = {partition.split('=')[1]})")
