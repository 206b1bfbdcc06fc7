"""What the text operators share: reading tables and row identity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import written

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ordered_rows(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a long column ``row`` that is unique and rises with ``doc_id``.

    Unique ids serve as they are.  When ids repeat or are missing, the rows are
    sorted by id (missing ones last) and text, numbered, and written, so that
    the numbers stay the same however often they are read.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    if unclear.isEmpty():
        return docs.withColumn(row, F.col("doc_id").cast("long"))
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    numbered = (docs.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn(row, F.monotonically_increasing_id()))
    return written(numbered, "ordered-rows")


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Token ids, given as little-endian 32-bit numbers, as a column of lists."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in encoded)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
