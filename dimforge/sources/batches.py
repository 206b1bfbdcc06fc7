"""Tables that are filled batch by batch and survive a replayed batch.

Every batch is written to a partition of its own, so the bytes written follow
the batch and not the table.  A partition appears with one catalog switch after
its files are complete; a batch that is replayed after a failure switches the
same partition to its new files and so counts once.

Readers get the batches combined: the counts summed, say, or the latest row of
every key.  Now and then the finished batches are folded into one base table,
again with one switch.  Its rows carry the last batch that they hold, so a reader
skips exactly the batches that the base already covers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.session import fresh_path, work_root
from dimforge.sources import catalog

FOLD_EVERY = 50


@dataclass(frozen=True)
class BatchTable:
    """``name`` holds rows of ``schema``; ``combine`` reduces the rows of several batches."""

    spark: SparkSession
    name: str
    schema: T.StructType
    combine: Callable[[DataFrame], DataFrame]

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    def create(self, checkpoint: str = "") -> BatchTable:
        """Create the tables where they are missing.

        Batch numbers have a meaning within one checkpoint only, so a table that
        another checkpoint filled is refused.
        """
        if not self.spark.catalog.tableExists(self.name):
            for table, number, partitions in [(self.base, "through", None), (self.name, "batch", ["batch"])]:
                if not self.spark.catalog.tableExists(table):
                    schema = T.StructType([*self.schema.fields, T.StructField(number, T.LongType(), True)])
                    catalog.create_table(self.spark, table, schema, partitions,
                                         fresh_path(self.spark, f"tables/{table}"))
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('checkpoint' = '{checkpoint}')")
        filled_from = {row.key: row.value for row in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        if filled_from.get("checkpoint") != checkpoint:
            raise ValueError(f"{self.name} is filled from checkpoint {filled_from.get('checkpoint')!r}")
        return self

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of one batch in place of what an earlier try stored for it."""
        location = fresh_path(self.spark, f"batches/{self.name}")
        catalog.conform(rows, self.schema).write.parquet(location)
        catalog.point_to(self.spark, self.name, location, f"batch={batch}")
        if batch and batch % FOLD_EVERY == 0:
            self.fold(batch - 1)

    def rows(self, through: int | None = None) -> DataFrame:
        """The combined rows, by default of all batches."""
        base = self.spark.table(self.base)
        folded = base.agg(F.max("through")).first()[0]
        later = self.spark.table(self.name)
        if folded is not None:
            later = later.where(F.col("batch") > folded)
        if through is not None:
            later = later.where(F.col("batch") <= through)
        return self.combine(base.drop("through").unionByName(later.drop("batch")))

    def fold(self, through: int) -> None:
        """Move the batches up to ``through``, which can't be replayed any more, into the base.

        Their partitions stay until the next fold, for readers who still see the former base.
        """
        folded = self.spark.table(self.base).agg(F.max("through")).first()[0]
        rows = self.rows(through).withColumn("through", F.lit(through).cast("long"))
        catalog.replace_atomically(rows, self.base, f"{work_root(self.spark)}/versions/{self.base}")
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            if folded is not None and int(partition.removeprefix("batch=")) <= folded:
                catalog.point_to(self.spark, self.name, None, partition)
