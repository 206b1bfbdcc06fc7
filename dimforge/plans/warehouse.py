"""The daily run: code book, branch dimension and client master of one business date as a unit.

Every run adds its rows to tables of loads, in partitions of its own, which
nobody reads yet.  The targets are views that show the loads named in the run
log.  One catalog switch of the log's partition therefore publishes all targets
together with their log, and a run that is stopped at any point, even by a lost
driver, changes nothing.  The next run removes what is no longer shown.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.translate import CodeBook
from dimforge.plans.branch import BRANCH_SCHEMA, branch_rows, ensure_target
from dimforge.plans.client import CLIENT_MASTER_SQL, CLIENT_SCHEMA, client_master_rows
from dimforge.plans.loads import CODE_BOOK_SCHEMA
from dimforge.session import fresh_path, written
from dimforge.sources import catalog
from dimforge.sources.staging import CLIENT_TABLES, Staging, require_columns

DATE_FIELD = T.StructField("ds_date", T.StringType(), True)
RUN_FIELD = T.StructField("run", T.LongType(), True)
LOG_SCHEMA = T.StructType([
    T.StructField("target", T.StringType(), True), T.StructField("rows_read", T.LongType(), True),
    T.StructField("rows_dropped", T.LongType(), True), T.StructField("rows_loaded", T.LongType(), True), RUN_FIELD,
    DATE_FIELD])
# The columns of each target, and which of its loads are shown.
BY_DATE = "(ds_date, run) IN (SELECT ds_date, run FROM {log})"
TARGETS = {
    "code_book": (CODE_BOOK_SCHEMA.names, "run = (SELECT max(run) FROM {log})"),
    "branch": ([*BRANCH_SCHEMA.names[:-1], "ds_date"], BY_DATE),
    "client": ([*CLIENT_SCHEMA.names, "ds_date"], BY_DATE),
}


class DailyRun:
    """Loads business dates into targets whose names begin with ``prefix``, one run at a time."""

    def __init__(self, spark: SparkSession, staging_dir: str, prefix: str):
        self.spark, self.staging_dir, self.prefix = spark, staging_dir, prefix
        self.log = f"{prefix}_run_log"
        ensure_target(spark, self.log, LOG_SCHEMA, ["ds_date"])
        for target, (columns, shown) in TARGETS.items():
            loads = self._loads(target)
            if not spark.catalog.tableExists(loads):
                fields = [T.StructField(column, T.StringType(), True) for column in columns if column != "ds_date"]
                # Spark manages the files of this table, and removes those of a partition that is dropped.
                catalog.create_table(spark, loads, T.StructType([*fields, DATE_FIELD, RUN_FIELD]), ["ds_date", "run"])
            spark.sql(f"CREATE OR REPLACE VIEW {prefix}_{target} AS SELECT {', '.join(columns)} FROM {loads} "
                      f"WHERE {shown.format(log=self.log)}")

    def _loads(self, target: str) -> str:
        return f"{self.prefix}_{target}_loads"

    def remove_hidden(self) -> None:
        """Drop the loads that no target shows: replaced ones, and those of runs that were stopped."""
        shown = {(row.ds_date, row.run) for row in self.spark.table(self.log).select("ds_date", "run").distinct().collect()}
        latest = max(shown, key=lambda load: load[1], default=None)
        for target in TARGETS:
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self._loads(target)}").collect():
                ds_date, run = (part.split("=")[1] for part in partition.split("/"))
                if (ds_date, int(run)) not in ({latest} if target == "code_book" else shown):
                    self.spark.sql(f"ALTER TABLE {self._loads(target)} DROP PARTITION (ds_date = '{ds_date}', run = {run})")

    def prepare(self, n_loads: int = 1) -> list[tuple[str, int, int, DataFrame]]:
        """Per target the rows read and dropped, and the rows to load, from the staging tables as they are now.

        For several loads the client rows are written first, so the sources are joined once.
        """
        require_columns(self.spark, self.staging_dir, [*CLIENT_TABLES, "department", "code_book"])
        staging = Staging(self.spark, self.staging_dir)
        book = CodeBook(staging["code_book"])
        master = staging["ctp_investor"]
        dropped = master.join(staging["investor_property"], "investorid", "left_anti").count()
        clients = client_master_rows(staging, book)
        return [("code_book", staging["code_book"].count(), 0, book.clean),
                ("branch", staging["department"].count(), 0, branch_rows(staging["department"])),
                ("client", master.count(), dropped, written(clients, "client-rows") if n_loads > 1 else clients)]

    def load(self, ds_date: str, prepared: list[tuple[str, int, int, DataFrame]]) -> None:
        """Load the ``prepared`` rows for one business date in place of what the targets showed for it."""
        self.remove_hidden()
        last = self.spark.table(self.log).agg(F.max("run")).first()[0] or 0
        run, log = max(last + 1, time.time_ns() // 1000), []
        for target, read, dropped, rows in prepared:
            stamped = rows.withColumns({"ds_date": F.lit(ds_date), "run": F.lit(run)})
            catalog.load(stamped, self._loads(target), "append")
            loaded = self.spark.table(self._loads(target)).where(F.col("run") == run).count()
            log.append((target, read, dropped, loaded, run))
        folder = fresh_path(self.spark, f"daily/{self.log}")
        self.spark.createDataFrame(log, T.StructType(LOG_SCHEMA.fields[:-1])).coalesce(1).write.parquet(folder)
        catalog.point_to(self.spark, self.log, folder, f"ds_date={ds_date}")
        self.remove_hidden()


def warehouse_daily_run(spark: SparkSession, staging_dir: str,
                        dates: Sequence[str] = ("20261230", "20261231", "20261230"),
                        prefix: str = "warehouse") -> DataFrame:
    """Load the business dates in order and return the run log: rows read, dropped and loaded per target."""
    run = DailyRun(spark, staging_dir, prefix)
    prepared = run.prepare(len(dates))
    for ds_date in dates:
        run.load(ds_date, prepared)
    return spark.table(run.log).select("ds_date", "target", "rows_read", "rows_dropped", "rows_loaded")


# DuckDB form of the run log after loading two business dates.
WAREHOUSE_RUN_LOG_SQL = f"""
SELECT ds_date, target, rows_read, rows_dropped, rows_loaded
FROM (VALUES ('20261230'), ('20261231')) dates(ds_date), (
  SELECT 'code_book' AS target, count(*) AS rows_read, 0 AS rows_dropped,
         (SELECT count(*) FROM (SELECT DISTINCT system, domain, code, value FROM code_book)) AS rows_loaded
  FROM code_book
  UNION ALL SELECT 'branch', count(*), 0, count(*) FROM department
  UNION ALL SELECT 'client', count(*),
         count(*) FILTER (WHERE investorid NOT IN (SELECT investorid FROM investor_property)),
         (SELECT count(*) FROM ({CLIENT_MASTER_SQL})) FROM ctp_investor)
"""
