"""How text filters interact: what each one removes, alone and behind others.

Every document that fails a filter goes on that filter's list.  The lists are
kept per part of the corpus and per range of document numbers, in order, so
that the documents which a set of filters removes are the union of sorted lists.
Sizes of such unions add up over the ranges, and they tell what every order of
the filters removes at every step.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heapreplace
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents, ordered_rows
from dimforge.session import written

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
SYMBOLS = b"#$%&*|"
# Documents whose lists are merged at a time.
RANGE_ROWS = 100_000

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Sets of filters are numbers with one bit for each filter.
_BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
_ALL = (1 << len(FILTERS)) - 1

FILTER_AUDIT_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           CASE WHEN len(words) < 100 THEN 'A' ELSE '' END
           || CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END
           || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) THEN 'C' ELSE '' END
           || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
           || CASE WHEN row_number() OVER (PARTITION BY text ORDER BY doc_id) > 1 THEN 'E' ELSE '' END AS fails
    FROM texts t LEFT JOIN labels l USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), steps AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), outcomes AS (
    SELECT part, filter_order, step, filter_order[step] AS f, fails, good, toxic,
           contains(fails, filter_order[step]) AS failed,
           translate(filter_order[1:step - 1], fails, '') = filter_order[1:step - 1] AS present
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step, f,
           count(*) FILTER (present AND NOT failed) AS kept,
           count(*) FILTER (present AND failed) AS removed,
           count(*) FILTER (NOT present AND failed) AS redundant,
           count(*) FILTER (fails = f) AS unique_fails,
           count(*) FILTER (present AND failed AND good) AS good_lost,
           count(*) FILTER (present AND failed AND toxic) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, f)::BIGINT AS shapley
FROM counted
"""


def _failed(text: str, data: bytes) -> int:
    """The filters that a text fails by itself."""
    words = data.split()
    failed = _BIT["A"] * (len(words) < MIN_WORDS)
    failed |= _BIT["B"] * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    failed |= _BIT["C"] * (100 * capitals > MAX_CAPITAL_PERCENT * len(text))
    return failed | _BIT["D"] * (len(data.translate(None, SYMBOLS)) < len(data))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        failed, digests = [], []
        for text in batch.column("text"):
            text = text.as_py()
            data = text.encode()
            failed.append(_failed(text, data))
            digests.append(hashlib.sha256(data).digest())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("row", "doc_id", "part")),
             pa.array(failed, pa.int32()), pa.array(digests, pa.binary())],
            ["row", "doc_id", "part", "failed", "digest"])


def _gallop(ids: list[int], at: int, bound: int) -> int:
    """The first place from ``at`` whose id is ``bound`` or more, by steps that double."""
    step, size = 1, len(ids)
    while at + step < size and ids[at + step] < bound:
        at += step
        step *= 2
    return bisect_left(ids, bound, at, min(at + step, size))


def union(lists: Iterable[list[int]]) -> list[int]:
    """Merge sorted lists into one that holds each id once.

    The list with the smallest head hands over all ids before the next list's head at a time.
    """
    heads = [(ids[0], number, 0, ids) for number, ids in enumerate(lists) if ids]
    heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        head, number, at, ids = heads[0]
        bound = min(heads[1:3])[0]
        end = _gallop(ids, at, bound) if head < bound else at + 1
        if head < bound:
            merged += ids[at:end]
        if end < len(ids):
            heapreplace(heads, (ids[end], number, end, ids))
        else:
            heappop(heads)
    for _, _, at, ids in heads:
        merged += ids[at:]
    return merged


def difference_size(ids: list[int], others: list[int]) -> int:
    """How many of the sorted ``ids`` are missing from the sorted ``others``."""
    at, missing = 0, len(ids)
    for i in ids:
        at = _gallop(others, at, i)
        if at == len(others):
            break
        missing -= others[at] == i
    return missing


def _range_sizes(rows: list[tuple[int, str, int, bool, bool]]) -> Iterator[tuple[str, int, int, int, int]]:
    """Per part and set of filters: the documents that pass them all, and the good and toxic ones among them."""
    parts: dict[str, list[list[int]]] = {}
    for row, part, failed, good, toxic in rows:
        every, goods, toxics, *lists = parts.setdefault(part, [[] for _ in range(3 + len(FILTERS))])
        every.append(row)
        if good:
            goods.append(row)
        if toxic:
            toxics.append(row)
        for i, ids in enumerate(lists):
            if failed >> i & 1:
                ids.append(row)
    for part, (every, goods, toxics, *lists) in parts.items():
        for chosen in range(_ALL + 1):
            gone = union(ids for i, ids in enumerate(lists) if chosen >> i & 1)
            yield part, chosen, len(every) - len(gone), difference_size(goods, gone), difference_size(toxics, gone)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the lists of one range of ascending numbers after the other."""

    def sized(rows):
        columns = list(zip(*_range_sizes(rows)))
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, [pa.string(), pa.int32(), *[pa.int64()] * 3])],
            ["part", "chosen", "kept", "good", "toxic"])

    rows: list[tuple] = []
    for batch in batches:
        rows += zip(*(batch.column(name).to_pylist() for name in ("row", "part", "failed", "good", "toxic")))
        if len(rows) >= RANGE_ROWS:
            yield sized(rows)
            rows = []
    if rows:
        yield sized(rows)


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every order and step of the filters in each part, from what each set of filters keeps."""
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    for batch in batches:
        rows = []
        for part, sizes in zip(batch.column("part").to_pylist(), batch.column("sizes").to_pylist()):
            kept, good, toxic = ([size[name] for size in sizes] for name in ("kept", "good", "toxic"))
            shapley = dict.fromkeys(FILTERS, 0)
            for name, bit in _BIT.items():
                for before in range(_ALL + 1):
                    if not before & bit:
                        n = before.bit_count()
                        orders = factorial(n) * factorial(len(FILTERS) - 1 - n)
                        shapley[name] += orders * (kept[before] - kept[before | bit])
            for order in permutations(FILTERS):
                before = 0
                for step, name in enumerate(order, 1):
                    bit = _BIT[name]
                    after = before | bit
                    removed = kept[before] - kept[after]
                    rows.append((part, "".join(order), step, kept[after], removed, kept[0] - kept[bit] - removed,
                                 kept[_ALL ^ bit] - kept[_ALL], good[before] - good[after],
                                 toxic[before] - toxic[after], shapley[name]))
                    before = after
        columns = list(zip(*rows)) if rows else [[]] * 10
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(names)]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)],
                                         ["part", "filter_order", "step", *names])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each language of ``docs(doc_id, text, lang)`` in each order.

    A: too few words; B: too few different words; C: too many capitals; D: a
    symbol; E: the same text as an earlier document.  ``labels(doc_id, quality,
    toxic)`` tells which losses are good or toxic texts; a document that is
    labelled twice counts as either if any label says so.

    There is one row per language, order of the filters and step, also where
    nothing is removed.  A missing language or text counts as empty.  Rows that
    repeat an id or have none count as documents of their own, the latter as the
    last.  Other columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("lang", F.lit("")).alias("part"))
    judged = written(ordered_rows(texts, "row").select("row", F.col("doc_id").cast("long"), "part", "text").mapInArrow(
        _judge, "row long, doc_id long, part string, failed int, digest binary"), "filter-verdicts")
    # Read back from a table, the digests don't tie the join to the aggregate's
    # partitions, so Spark can split a text that very many documents hold.
    first = written(judged.groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("digest", "first"), "repeated-texts")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max(F.col(mark) == 1), F.lit(False)).alias(name)
          for mark, name in (("quality", "good"), ("toxic", "toxic"))))
    repeated = F.when(F.col("row") > F.col("first"), _BIT["E"]).otherwise(0)
    lists = (judged.join(first, "digest", "left").join(marks, "doc_id", "left")
             .select("row", "part", F.col("failed").bitwiseOR(repeated).alias("failed"), "good", "toxic"))
    sizes = (lists.repartitionByRange("row").sortWithinPartitions("row")
             .mapInArrow(_sizes, "part string, chosen int, kept long, good long, toxic long")
             .groupBy("part", "chosen").agg(*(F.sum(name).alias(name) for name in ("kept", "good", "toxic"))))
    counts = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return (sizes.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("chosen", "kept", "good", "toxic"))).alias("sizes"))
            .mapInArrow(_orders, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counts)))


def audit_document_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the filters over all documents, with the labels that some of them have."""
    return audit_filters(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
