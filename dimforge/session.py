"""Session-level helpers shared by the jobs.

Nothing here creates a session: callers bring their own ``SparkSession``, which
on a cluster carries the warehouse location, the shared checkpoint folder and
the adaptive-execution settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size of a lookup side, as text, that is broadcast.  A copy goes to every
# executor, so the bound is kept well below what an executor can hold.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; when the session has no
    such setting the warehouse folder is used, which is shared storage as well.
    """
    jsc = spark.sparkContext._jsc
    checkpoint_dir = jsc.sc().getCheckpointDir()
    if checkpoint_dir.isDefined():
        return checkpoint_dir.get().rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_dimforge_work"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    root = work_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    This cuts the lineage: a lost executor then costs the tasks that it ran,
    not the steps before them.
    """
    path = fresh_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(prefix: str) -> str:
    """A new table name, so that repeated runs never collide."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def row_bytes(*columns: str) -> Column:
    """The size of a row's columns as text."""
    return F.octet_length(F.to_json(F.struct(*columns)))


def checked_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its rows take at most ``max_bytes``.

    The size is one small aggregate on the lookup side.  Above the bound the
    DataFrame is returned unhinted, so the join shuffles both sides instead.
    """
    size = df.agg(F.sum(row_bytes(*df.columns))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
