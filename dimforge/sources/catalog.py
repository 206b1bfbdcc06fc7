"""Loading computed rows into existing catalog tables.

A target table must already exist and dictates the stored schema.  Rows are
conformed to it first (missing target columns become typed NULLs, extra
columns are dropped, the order follows the target) because ``insertInto`` is
positional.  Only ``overwrite`` and ``append`` are accepted; any other mode is
rejected before anything is written.

Three overwrite scopes are offered:

* ``load`` replaces the whole table (or appends to it);
* ``load_partition`` replaces only one partition of a partitioned target, via
  an explicit ``PARTITION`` clause, so other dates survive a reload;
* ``replace_atomically`` writes the new contents to a fresh folder and then
  points the table at it in one catalog operation, so readers see either the
  complete old or the complete new contents, and a run that dies part way
  leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_MODES = ("overwrite", "append")


class TargetMissingError(LookupError):
    """The target table does not exist; loads never create it."""


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape ``df`` to ``schema``: fill, drop and reorder columns by name.

    Names match without regard to case, as Spark resolves them.  A column whose
    type cannot be stored in the target type raises an analysis error rather
    than being cast silently (``DataFrame.to`` applies the store rules).
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").alias(field.name))
    return df.select(*cols).to(schema)


def _check_mode(mode: str) -> None:
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode must be one of {LOAD_MODES}, not {mode!r}")


def _target_schema(spark: SparkSession, table: str) -> T.StructType:
    if not spark.catalog.tableExists(table):
        raise TargetMissingError(f"target table {table} does not exist")
    return spark.table(table).schema


def load(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Conform rows to an existing table, then overwrite or append them.

    Overwriting a partitioned table would remove the partitions that ``df``
    lacks, so it is refused; ``load_partition`` names what it replaces.
    """
    _check_mode(mode)
    spark = df.sparkSession
    schema = _target_schema(spark, table)
    if mode == "overwrite" and any(column.isPartition for column in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned: replace one of its partitions with load_partition")
    conformed = conform(df, schema)
    conformed.write.insertInto(table, overwrite=(mode == "overwrite"))


_PARTITION_VALUE = re.compile(r"^[0-9A-Za-z_\-]+$")


def load_partition(df: DataFrame, table: str, partition_column: str, value: str) -> None:
    """Replace exactly one partition of a partitioned target.

    The rows are stamped with ``value`` and written with a static
    ``PARTITION (col = value)`` clause, which replaces only that partition
    whatever the session's partition-overwrite setting is.
    """
    if not _PARTITION_VALUE.match(value):
        raise ValueError(f"unsafe partition value {value!r}")
    spark = df.sparkSession
    schema = _target_schema(spark, table)
    data_fields = T.StructType([f for f in schema.fields if f.name.lower() != partition_column.lower()])
    conformed = conform(df, data_fields)
    view = f"load_partition_{uuid.uuid4().hex}"
    conformed.createOrReplaceTempView(view)
    column_list = ", ".join(f"`{f.name}`" for f in data_fields.fields)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_column}` = '{value}') "
                  f"SELECT {column_list} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def create_table(spark: SparkSession, table: str, schema: T.StructType,
                 partition_by: list[str] | None = None, location: str | None = None) -> None:
    """Create a Parquet catalog table (the deployment step before any load)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE {table} ({cols}) USING parquet"
    if partition_by:
        ddl += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")"
    if location:
        ddl += f" LOCATION '{location}'"
    spark.sql(ddl)


def location_of(spark: SparkSession, table: str, partition: str | None = None) -> str | None:
    """The folder that a table, or one partition such as ``ds_date=20261231``, is read from.

    None for a partition that the table lacks.
    """
    clause = ""
    if partition is not None:
        if partition not in {row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}:
            return None
        clause = f" PARTITION ({_quoted(partition)})"
    details = spark.sql(f"DESCRIBE EXTENDED {table}{clause}").where("col_name = 'Location'").collect()
    return details[0].data_type


def _quoted(partition: str) -> str:
    column, value = partition.split("=")
    if not _PARTITION_VALUE.match(value):
        raise ValueError(f"unsafe partition value {value!r}")
    return f"`{column}` = '{value}'"


def point_to(spark: SparkSession, table: str, location: str | None, partition: str | None = None) -> None:
    """Let a table or one of its partitions be read from ``location``, with one catalog switch.

    Without a location the partition is removed from the table.
    """
    if partition is None:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    elif location is None:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_quoted(partition)})")
    else:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({_quoted(partition)}) LOCATION '{location}'")
        spark.sql(f"ALTER TABLE {table} PARTITION ({_quoted(partition)}) SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def replace_atomically(df: DataFrame, table: str, versions_root: str) -> str:
    """Replace all rows of ``table`` with one catalog switch.

    The rows are conformed and written in full to a new folder under
    ``versions_root``; only after that write has committed is the table pointed
    at the folder.  A run that dies part way leaves an unreferenced folder and
    the table unchanged, so a rerun ends exactly as one clean run.  Returns the
    new location.
    """
    spark = df.sparkSession
    conformed = conform(df, _target_schema(spark, table))
    location = f"{versions_root.rstrip('/')}/v_{uuid.uuid4().hex}"
    conformed.write.mode("errorifexists").parquet(location)
    point_to(spark, table, location)
    return location
