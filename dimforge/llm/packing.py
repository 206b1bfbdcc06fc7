"""Packing of tokenized documents into sequences of a fixed length.

Only the histogram of lengths, which has as many entries as a sequence has
tokens, is packed on the driver.  Patterns of two or three lengths that fill a
sequence exactly are fitted to it by non-negative least squares; their repeat
counts are rounded down, and what is left is packed best fit, longest first.
Each document then finds its place from its length and its rank among the
documents of that length, without any meeting of the documents themselves.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import documents, id_lists
from dimforge.llm.word_tokens import word_tokenizer
from dimforge.session import written

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Third lengths tried for every first one, in turn: pairs alone suit even
# spreads of lengths, triples others.  Steps of the fit.
THIRDS = (1, 12)
FIT_STEPS = 400
TEXTS_AT_A_TIME = 500

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int,
            with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Cut encoded documents into pieces, and number the pieces of each length."""
    tokenizer, task = word_tokenizer(tokenizer_path), TaskContext.get().partitionId()
    seen = np.zeros(capacity + 1, np.int64)
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_A_TIME):
            part = batch.slice(at, TEXTS_AT_A_TIME)
            rows, kept = [], []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                   tokenizer.encode(part.column("text").to_pylist())):
                ids += end
                for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                    own = ids[4 * start:4 * (start + capacity)]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start, length, zlib.crc32(own), task, seen[length]))
                    seen[length] += 1
                    if with_ids:
                        kept.append(own)
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            if with_ids:
                columns.append(id_lists(kept))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)


def exact_patterns(counts: np.ndarray, n_thirds: int) -> np.ndarray:
    """Triples of lengths that occur and add up to a full sequence; 0 stands for no third document.

    The third lengths are 0 and up to ``n_thirds`` - 1 others.
    """
    capacity = len(counts) - 1
    present = np.flatnonzero(counts)
    present = present[present < capacity]
    if not len(present):
        return np.zeros((0, 3), int)
    # Third lengths spread evenly over the documents rather than over the lengths.
    spread = np.searchsorted(np.cumsum(counts[present]), np.linspace(0, counts[present].sum(), n_thirds, endpoint=False),
                             side="right")[1:]
    thirds = np.unique(np.append(0, present[spread]))
    first, third = (side.ravel() for side in np.meshgrid(present, thirds))
    second = capacity - first - third
    fits = (second > 0) & (counts[np.maximum(second, 0)] > 0)
    return np.unique(np.sort(np.stack([first, second, third], axis=1)[fits], axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-negative repeats whose use of each length comes closest to ``counts`` in the least squares.

    The multiplicative steps keep the repeats positive and never raise the error.
    """
    wanted = counts.astype(float)
    wanted[0] = 0
    repeats = np.full(len(patterns), wanted.sum() / max(3 * len(patterns), 1))
    filled = patterns > 0
    pull = (wanted[patterns] * filled).sum(axis=1)
    for _ in range(FIT_STEPS):
        used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), len(counts))
        repeats *= pull / np.maximum((used[patterns] * filled).sum(axis=1), 1e-12)
    return repeats


def pack_lengths(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` documents of each length; returns patterns with their repeats.

    The last index is the length of a sequence.  Nothing here depends on how
    many documents there are, only on how many lengths.  Of the pattern lists
    that ``THIRDS`` gives, the one that needs the fewest sequences counts.
    """
    return min((_pack(counts, n_thirds) for n_thirds in THIRDS), key=lambda packed: sum(n for _, n in packed))


def _pack(counts: np.ndarray, n_thirds: int) -> list[tuple[tuple[int, ...], int]]:
    """Whole repeats of fitted patterns, then the best fit of what they leave."""
    left = counts.copy()
    left[0] = 0
    packed = []
    patterns = exact_patterns(counts, n_thirds)
    repeats = np.floor(fit_repeats(patterns, counts)).astype(int)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        pattern = patterns[i][patterns[i] > 0]
        lengths, times = np.unique(pattern, return_counts=True)
        n = min(int(repeats[i]), int((left[lengths] // times).min()))
        if n:
            left[lengths] -= n * times
            packed.append((tuple(pattern.tolist()), n))
    return packed + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, over bins that are alike instead of single ones."""
    capacity = len(left) - 1
    bins: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    open_ = np.zeros(capacity + 1, bool)
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            room = length + int(np.argmax(open_[length:]))
            if open_[room]:
                pattern, alike = bins[room].pop()
                taken = min(n, alike)
                if taken < alike:
                    bins[room].append((pattern, alike - taken))
                open_[room] = bool(bins[room])
                times = 1
            else:
                pattern, room, times = (), capacity, min(capacity // length, n)
                taken = n // times
            bins[room - times * length].append((pattern + (length,) * times, taken))
            open_[room - times * length] = True
            n -= taken * times
    return [group for alike in bins for group in alike]


class Places:
    """Where the documents of each length go: runs of ranks with a first sequence and an offset."""

    def __init__(self, packed: list[tuple[tuple[int, ...], int]]) -> None:
        taken: dict[int, int] = {}
        runs, sequence = [], 0
        for pattern, n in packed:
            offset = 0
            for length in pattern:
                runs.append((length, taken.get(length, 0), sequence, offset))
                taken[length] = taken.get(length, 0) + n
                offset += length
            sequence += n
        self.runs = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.key = self.runs[:, 0] << 48 | self.runs[:, 1]

    def __call__(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = self.runs[np.searchsorted(self.key, length << 48 | rank, side="right") - 1]
        return run[:, 2] + rank - run[:, 1], run[:, 3]


def _placed(places: Places) -> Callable:
    """A column function from a piece's length and rank to its ``sequence_id`` and ``offset``.

    Only these two columns go through Python, however long the ids are.
    """

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), places(length.to_numpy(), rank.to_numpy()))))

    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                   with_ids: bool = True) -> DataFrame:
    """One row per piece of each row of ``docs(doc_id, text)``, with its place in a sequence and its token ids.

    A document is its ids and an end mark; a missing text is the mark alone.
    Without ``with_ids`` the places come with checksums of the ids only.
    Only documents longer than a sequence are cut.  Rows that repeat an id are
    packed each on their own.  Other columns are ignored, and an empty table
    gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = written(texts.mapInArrow(partial(_pieces, tokenizer_path=tokenizer_path, capacity=capacity,
                                             with_ids=with_ids), _PIECES + ", ids array<int>" * with_ids), "pieces")
    per_task = pieces.groupBy("task", "length").count()
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = per_task.select("task", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ids = ["ids"] * with_ids
    ranked = pieces.join(first, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *ids, (F.col("first") + F.col("nth")).alias("rank"))
    place = _placed(Places(pack_lengths(counts)))("length", "rank").alias("place")
    return ranked.select(*ranked.columns[:-1], place).select(*ranked.columns[:-1], "place.sequence_id", "place.offset")


def pack_all_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents, with the tokenizer of the folder ``TOKENIZER_DIR``."""
    return pack_documents(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
                          with_ids=False)
