"""How the sources of each language differ in their use of words.

Words are counted where the texts lie.  The counts are then arranged by term, so
that each source adds up its differences to all others row by row: it passes
its terms through the term's list of sources into one accumulator per source.
Terms that a source lacks have a small share too; that part is known in advance
for whole lists, and only corrected where both sources use a term.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.common import documents
from dimforge.session import written

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Different terms of all groups that a task counts before it passes them on.
MAX_COUNTED = 400_000
# Counts that are compared at a time, all those of a term together.
BLOCK_COUNTS = 200_000

# ASCII letters in lower case, other ASCII characters as spaces; parts of longer characters stay.
_LETTERS = bytes(code if code > 127 else ord(chr(code).lower()) if chr(code).isalpha() else 32 for code in range(256))

SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), occurrences AS (
    SELECT lang, source, doc_id, unnest(terms) AS term FROM texts
), kept AS (
    SELECT lang, term, count(*) AS total FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
), sizes AS (
    SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY lang
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM occurrences SEMI JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
    SELECT lang, source, coalesce(sum(n), 0) AS n
    FROM (SELECT DISTINCT lang, source FROM texts) LEFT JOIN counts USING (lang, source) GROUP BY ALL
), shares AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
           1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 1) // (g.n + s.v)::HUGEINT AS p,
           1 + 1000000000::HUGEINT * (k.total + 1) // (s.n + s.v)::HUGEINT AS q
    FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang) LEFT JOIN counts c USING (lang, source, term)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY ALL
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 200
"""


def _counted(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), (times, docs) in groups.items():
        n = len(times)
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([source] * n), pa.array(times, pa.binary()).cast(pa.string()),
                 pa.array(times.values(), pa.int64()), pa.array(map(docs.__getitem__, times), pa.int64())],
                ["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and source, how often each term occurs and in how many texts."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    n_counted = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(name) for name in ("lang", "source", "text"))):
            times, docs = groups.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
            terms = text.as_py().encode().translate(_LETTERS).split()
            n_counted -= len(times)
            times.update(terms)
            docs.update(set(terms))
            n_counted += len(times)
            if n_counted > MAX_COUNTED:
                yield from _counted(groups)
                groups, n_counted = {}, 0
    yield from _counted(groups)


def shares(times: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + 10**9 * (times + 1) // size``, exact beyond the range of 64 bits: three digits at a time."""
    share, rest = np.divmod(times + 1, size)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digits
    return share + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _accumulate(own: int, source: np.ndarray, share: np.ndarray, starts: np.ndarray, mine: np.ndarray,
                term: np.ndarray, zero: np.ndarray) -> np.ndarray:
    """The differences of source ``own`` to every source, summed over all terms of a block.

    ``source`` and ``share`` list the counts by term, from ``starts`` on;
    ``mine`` are the places of this source's own ones, and ``zero`` holds each
    source's share of a term that it lacks.
    """
    none = _differences(zero[own], zero)
    sums = (len(starts) - 1) * none
    for value, times in zip(*np.unique(share[mine], return_counts=True)):
        sums += times * (_differences(value, zero) - none)
    np.add.at(sums, source, _differences(zero[own], share) - none[source])
    # The terms that both have were counted as if either lacked them.
    sizes = np.diff(starts)[term[mine]]
    at = np.arange(sizes.sum()) + np.repeat(starts[term[mine]] - np.cumsum(sizes) + sizes, sizes)
    p, q, peer = np.repeat(share[mine], sizes), share[at], source[at]
    np.add.at(sums, peer, _differences(p, q) - _differences(p, zero[peer]) - _differences(zero[own], q) + none[peer])
    return sums


def _compare(terms: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """The differences between all sources of a language over one block of terms, and its most unusual terms."""
    names = groups["source"].combine_chunks()
    sizes, every = (groups[name].to_numpy() for name in ("size", "lang_size"))
    lists = terms["counts"].combine_chunks()
    starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    flat = lists.flatten()
    source = pc.index_in(flat.field("source"), value_set=names).to_numpy(zero_copy_only=False).astype(np.int64)
    term = np.repeat(np.arange(len(lists)), np.diff(starts))
    share = shares(flat.field("n").to_numpy(), sizes[source])
    usual = shares(terms["total"].to_numpy(), every[0])[term]
    zero = shares(np.zeros(len(names), np.int64), sizes)
    by_source = np.argsort(source, kind="stable")
    ends = np.searchsorted(source[by_source], np.arange(len(names) + 1))
    found = []
    for own in range(len(names)):
        mine = by_source[ends[own]:ends[own + 1]]
        sums = _accumulate(own, source, share, starts, mine, term, zero)
        others = np.delete(np.arange(len(names)), own)
        found.append((own, "pair", names.take(pa.array(others)), sums[others]))
        above = mine[share[mine] > usual[mine]]
        values = _differences(share[above], usual[above])
        if len(values) > top:
            # Terms below the last place of this block have none over all blocks either.
            best = values >= np.partition(values, -top)[-top]
            above, values = above[best], values[best]
        found.append((own, "term", terms["term"].take(pa.array(term[above])).combine_chunks(), values))
    lang = groups["lang"][0]
    return pa.concat_tables(pa.table({
        "lang": pa.repeat(lang, len(values)), "source": pa.repeat(names[own], len(values)),
        "part": pa.repeat(part, len(values)), "item": item, "value": pa.array(values, pa.int64()),
    }) for own, part, item, values in found)


def term_index(texts: DataFrame, min_documents: int) -> DataFrame:
    """Per language and term in enough texts: how often it occurs, in all and in each source."""
    counts = (texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return (counts.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                 F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= min_documents).drop("docs"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of ``docs(text, lang, source)`` differs from the others of its language.

    Terms are runs of letters, without the case of A to Z, that at least
    ``min_documents`` texts of the language hold.  A source's share of a term is
    smoothed, so that no share is zero.  Part ``pair`` lists every other source
    with the squared difference of the shares relative to the other's, summed
    over all terms; part ``term`` lists the ``top`` terms that are more frequent
    than in the whole language.  Ties rank by name.

    A missing text, language or source counts as empty, and repeated rows count
    each.  Sources without a term are compared like others; where a language
    has no term at all, the differences are zero.  Other columns are ignored,
    and an empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    index = written(term_index(texts, min_documents), "term-index")
    languages = index.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_total"))
    totals = (index.select("lang", F.explode("counts").alias("c")).groupBy("lang", F.col("c.source").alias("source"))
              .agg(F.sum("c.n").alias("n"), F.count("*").alias("n_counts")))
    groups = written(
        texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0).select("lang", "source", "n_counts",
                           # At least 1, as a language without terms has nothing to divide.
                           F.greatest(F.col("n") + F.col("n_terms"), F.lit(1)).alias("size"),
                           F.greatest(F.col("lang_total") + F.col("n_terms"), F.lit(1)).alias("lang_size")),
        "source-sizes")
    n_blocks = 1 + (groups.agg(F.sum("n_counts")).first()[0] or 0) // BLOCK_COUNTS
    blocks = index.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(n_blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    found = blocks.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block")).applyInArrow(
        partial(_compare, top=top), "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def audit_document_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(documents(spark, sf_dir))
