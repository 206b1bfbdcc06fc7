"""Removal of lines that many documents share.

Two Bloom filters note which line hashes have been seen once and twice.  They
are built in slices, each in a task of its own, from hashes alone; the twice-seen
filter has a fixed size and goes to every task.  Only lines that it knows are
shuffled with their text, which settles how many documents hold them and which
one keeps them.  A fuller filter costs time, never a line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import WHITE_SPACE, documents, ordered_rows
from dimforge.session import written

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Bits of each filter, as a power of two: 16 MB, cut into slices.
FILTER_BITS = 27
SLICE_BITS = 21
PROBES = 4

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _keyed_lines(text: str, min_chars: int) -> dict[str, list[int]]:
    """The numbers of the lines that hold each key of at least ``min_chars`` characters."""
    found: dict[str, list[int]] = {}
    for number, line in enumerate(text.split("\n")):
        if len(line) >= min_chars and len(key := line.strip(WHITE_SPACE).translate(_LOWER)) >= min_chars:
            found.setdefault(key, []).append(number)
    return found


def _probes(hashes: np.ndarray) -> np.ndarray:
    """The bits of each hash in a slice: one row of ``PROBES`` per hash."""
    step = hashes >> np.uint64(20) | np.uint64(1)
    times = np.arange(PROBES, dtype=np.uint64)
    return (hashes[:, None] + step[:, None] * times) & np.uint64((1 << SLICE_BITS) - 1)


def _slice_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS + SLICE_BITS)).astype(np.int32)


def _hashes(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Per batch and slice, the hash of every line, at most twice however many documents hold it."""
    for batch in batches:
        hashes = np.array([xxhash.xxh3_64_intdigest(key) for text in batch.column("text")
                           for key in _keyed_lines(text.as_py(), min_chars)], np.uint64)
        hashes.sort()
        hashes = hashes[np.append([True, True], hashes[2:] != hashes[:-2])[:len(hashes)]]
        slices, starts = np.unique(_slice_of(hashes), return_index=True)
        packed = [part.tobytes() for part in np.split(hashes, starts[1:])] if len(hashes) else []
        yield pa.RecordBatch.from_pydict({"slice": pa.array(slices, pa.int32()), "hashes": pa.array(packed, pa.binary())})


def _twice_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill both filters of each slice; return the one of hashes seen twice."""
    once: dict[int, np.ndarray] = {}
    twice: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, packed in zip(batch.column("slice").to_pylist(), batch.column("hashes").to_pylist()):
            if number not in once:
                once[number], twice[number] = np.zeros((2, 1 << SLICE_BITS), bool)
            hashes = np.frombuffer(packed, np.uint64)
            again = np.append(False, hashes[1:] == hashes[:-1])
            bits = _probes(hashes)
            twice[number][bits[again | once[number][bits].all(axis=1)]] = True
            once[number][bits] = True
    for number, bits in twice.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()),
                                          "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})


def _suspects(batches: Iterator[pa.RecordBatch], repeated, min_chars: int) -> Iterator[pa.RecordBatch]:
    """The lines whose hash the twice-seen filter knows, once per document."""
    bits = np.frombuffer(repeated.value, np.uint8)
    for batch in batches:
        rows = [(row, key, lines) for row, text in zip(batch.column("row").to_pylist(), batch.column("text"))
                for key, lines in _keyed_lines(text.as_py(), min_chars).items()]
        hashes = np.array([xxhash.xxh3_64_intdigest(key) for _, key, _ in rows], np.uint64)
        at = _probes(hashes) + (_slice_of(hashes).astype(np.uint64) << np.uint64(SLICE_BITS))[:, None]
        known = (bits[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8) & 128).all(axis=1)
        kept = [rows[i] for i in np.flatnonzero(known)]
        row, key, lines = zip(*kept) if kept else ((), (), ())
        yield pa.RecordBatch.from_pydict({"row": pa.array(row, pa.int64()), "key": pa.array(key, pa.string()),
                                          "lines": pa.array(lines, pa.list_(pa.int32()))})


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, drops in zip(batch.column("text"), batch.column("drops").to_pylist()):
            lines = text.as_py().split("\n")
            gone = {number for part in drops or () for number in part}
            kept = "\n".join([line for number, line in enumerate(lines) if number not in gone])
            rows.append((len(lines), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
        n_lines, n_dropped, digests, texts = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_lines": pa.array(n_lines, pa.int64()),
            "n_dropped": pa.array(n_dropped, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
            "text": pa.array(texts, pa.string())})


def _repeated_hashes(rows: DataFrame, min_chars: int) -> bytes:
    """The twice-seen filter of all lines, of a fixed size."""
    slices = 1 << FILTER_BITS - SLICE_BITS
    found = (rows.select("text").mapInArrow(partial(_hashes, min_chars=min_chars), "slice int, hashes binary")
             .repartition(slices, "slice").mapInArrow(_twice_seen, "slice int, bits binary"))
    size = 1 << SLICE_BITS - 3
    bits = bytearray(slices * size)
    for row in found.toLocalIterator():
        bits[row["slice"] * size:(row["slice"] + 1) * size] = row["bits"]
    return bytes(bits)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the text that stays.

    Lines are compared without white space at their ends and without the case
    of A to Z.  A line of ``min_chars`` characters or more that
    ``min_documents`` documents hold stays only in the one with the largest id,
    there as often as it occurs.  Missing ids count as the largest, and rows
    that repeat an id as documents of their own.  A missing text is one empty
    line.  Other columns are ignored, and an empty table gives no rows.
    """
    rows = ordered_rows(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "row")
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_hashes(rows, min_chars))
    suspects = written(rows.select("row", "text").mapInArrow(
        partial(_suspects, repeated=repeated, min_chars=min_chars), "row long, key string, lines array<int>"),
        "repeated-lines")
    # Read back from a table, the keys don't tie the join to the aggregate's
    # partitions, so Spark can split a line that very many documents hold.
    shared = written(suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("row").alias("keeper"))
                     .where(F.col("n") >= min_documents).select("key", "keeper"), "shared-lines")
    drops = (suspects.join(shared, "key").where("row <> keeper")
             .groupBy("row").agg(F.collect_list("lines").alias("drops")))
    return rows.join(drops, "row", "left").select("doc_id", "text", "drops").mapInArrow(
        _without, "doc_id long, n_lines long, n_dropped long, kept_sha256 string, text string")


def drop_shared_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and digest what stays of every document without the lines it shares."""
    return drop_shared_lines(documents(spark, sf_dir)).drop("text")
