"""Exact deduplication of texts with Patricia tries.

Texts are compared without their white space.  Every task first merges the
equal texts of its own rows in a compressed radix trie over the full byte
strings, whose terminal nodes hold the best owner seen so far.  The distinct
texts then move to the task that owns their length and content hash, where a
second trie merges what the first ones left.  However often a text is copied,
it reaches its owner at most a few times per input partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import WHITE_SPACE, documents

# Bytes of distinct texts that one trie holds before it hands subtrees on.
TRIE_BYTES = 48 << 20

_OWNED = "text_sha256 string, n_bytes int, body string, keep_chars int, keep_id long, n_keep long, n_rows long"


def _better(a: list, b: list) -> list:
    """Merge two owners ``[chars, id, rows equal to it, rows]`` of one text.

    The longer original wins, then the smaller id; a missing id comes last.
    """
    rank_a, rank_b = (-a[0], a[1] is None, a[1] or 0), (-b[0], b[1] is None, b[1] or 0)
    best = a if rank_a <= rank_b else b
    n_keep = a[2] + b[2] if rank_a == rank_b else best[2]
    return [best[0], best[1], n_keep, a[3] + b[3]]


def _shared(a: bytes, b: bytes, low: int, high: int) -> int:
    """The first position from ``low`` at which ``a`` and ``b`` differ; they do before ``high``."""
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """A compressed radix trie from byte strings to their best owners.

    A node is ``[key, end, children, owner, tag]``: the path to it spells
    ``key[:end]``, so labels are never copied.  ``owner`` is None where no
    string ends.
    """

    def __init__(self) -> None:
        self.root = [b"", 0, {}, None, None]
        self.n_bytes = 0

    def add(self, key: bytes, owner: list, tag: str) -> None:
        node, size = self.root, len(key)
        while node[1] < size:
            at = node[1]
            child = node[2].get(key[at])
            if child is None:
                node[2][key[at]] = [key, size, {}, owner, tag]
                self.n_bytes += size
                return
            end = min(child[1], size)
            if key[at:end] == child[0][at:end]:
                split = end
            else:
                split = _shared(key, child[0], at, end)
            if split < child[1]:
                child = [child[0], split, {child[0][split]: child}, None, None]
                node[2][key[at]] = child
            node = child
            if node[1] == size:
                break
        if node[3] is None:
            node[3], node[4], self.n_bytes = owner, tag, self.n_bytes + size
            node[0] = key
        else:
            node[3] = _better(node[3], owner)

    def take(self, down_to: int = 0) -> Iterator[tuple[bytes, list, str]]:
        """Remove subtree after subtree and yield its texts, until ``down_to`` bytes are left."""
        if self.root[3] is not None:
            yield b"", self.root[3], self.root[4]
            self.root[3] = None
        while self.root[2] and self.n_bytes > down_to or self.root[2] and not down_to:
            stack = [self.root[2].popitem()[1]]
            while stack:
                key, end, children, owner, tag = stack.pop()
                stack.extend(children.values())
                if owner is not None:
                    self.n_bytes -= end
                    yield key[:end], owner, tag


def _batches(found: Iterator[tuple[bytes, list, str]], with_body: bool) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0

    def batch() -> pa.RecordBatch:
        bodies, owners, tags = zip(*rows)
        chars, ids, n_keep, n_rows = zip(*owners)
        columns = {"text_sha256": pa.array(tags, pa.string()), "n_bytes": pa.array(map(len, bodies), pa.int32())}
        if with_body:
            columns["body"] = pa.array(bodies, pa.binary()).cast(pa.string())
        columns |= {"keep_chars": pa.array(chars, pa.int32()), "keep_id": pa.array(ids, pa.int64()),
                    "n_keep": pa.array(n_keep, pa.int64()), "n_rows": pa.array(n_rows, pa.int64())}
        return pa.RecordBatch.from_pydict(columns)

    for row in found:
        rows.append(row)
        size += len(row[0])
        if size > 8 << 20 or len(rows) >= 10_000:
            yield batch()
            rows, size = [], 0
    if rows:
        yield batch()


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    bodies = batch.column("body").cast(pa.binary())
    rest = [batch.column(name).to_pylist() for name in ("text_sha256", "keep_chars", "keep_id", "n_keep", "n_rows")]
    for i, (tag, *owner) in enumerate(zip(*rest)):
        yield bodies[i].as_py(), owner, tag


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge equal texts; a full trie passes subtrees on, to be merged by their owners."""

    def found():
        trie = PatriciaTrie()
        for batch in batches:
            for body, owner, tag in _rows(batch):
                trie.add(body, owner, tag)
            if trie.n_bytes > TRIE_BYTES:
                yield from trie.take(TRIE_BYTES // 2)
        yield from trie.take()

    return _batches(found(), with_body=True)


def _merge_owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the texts of one partition, which arrive sorted by hash.

    A text's rows are neighbours, so a full trie can be emptied at any change of hash.
    """

    def found():
        trie, last = PatriciaTrie(), None
        for batch in batches:
            for body, owner, tag in _rows(batch):
                if tag != last and trie.n_bytes > TRIE_BYTES:
                    yield from trie.take()
                trie.add(body, owner, tag)
                last = tag
        yield from trie.take()

    return _batches(found(), with_body=False)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: which row stays in its group of equal texts.

    Texts are equal when they are the same without ASCII white space; a missing
    text counts as empty.  The row with the longest original text stays, then
    the one with the smallest id; a missing id comes last, and of rows that
    repeat both id and text one stays.  Other columns are ignored.  An empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = (docs.select("doc_id", F.length(text).alias("chars"), F.translate(text, WHITE_SPACE, "").alias("body"))
            .withColumn("text_sha256", F.sha2(F.col("body").cast("binary"), 256)))
    one = F.lit(1).cast("long")
    owned = (rows.select("text_sha256", F.octet_length("body").alias("n_bytes"), "body",
                         F.col("chars").alias("keep_chars"), F.col("doc_id").cast("long").alias("keep_id"),
                         one.alias("n_keep"), one.alias("n_rows"))
             .mapInArrow(_merge_locally, _OWNED)
             .repartition("n_bytes", "text_sha256").sortWithinPartitions("text_sha256")
             .mapInArrow(_merge_owned, _OWNED.replace("body string, ", "")))
    repeats = rows.groupBy("doc_id", "chars", "text_sha256").agg(F.count("*").cast("int").alias("n"))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("chars") == F.col("keep_chars"))
    return (repeats.join(owned, "text_sha256")
            .select("*", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
            .select("doc_id", "keep_id", F.col("n_rows").alias("group_size"),
                    (stays & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return exact_duplicates(documents(spark, sf_dir))
