"""Near-duplicate detection with SimHash fingerprints and a binary trie self-join.

Two fingerprints that differ in at most three of 64 bits agree in at least one
of four 16-bit blocks.  Each distinct fingerprint is therefore sent to four
groups, one per block value.  In a group the fingerprints form a binary trie,
and pairs of its nodes are walked down together: the differing bits add up, and
a pair is given up when they exceed the limit, or when all of its fingerprints
are linked already.  Only the links that join components leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents
from dimforge.operators.components import connected_components
from dimforge.session import written

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Node pairs that are compared directly, and node pairs walked at a time.
LEAF_PAIRS = 64
WALK_PAIRS = 1 << 18


def simhash(text: bytes, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    last = max(len(words) - words_per_shingle, 0)
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:last] + 1).tolist()]
    ends = ends[min(words_per_shingle, len(words)) - 1:].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.fromiter((hashed(joined[s:e], HASH_SEED) for s, e in zip(starts, ends)), ">u8", len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        prints = np.fromiter((simhash(text.as_py(), words_per_shingle) for text in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "print": pa.array(prints.view(np.int64))})


def _linked(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the components of each pair ``a[i]``, ``b[i]``."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        open_ = low < high
        if not open_.any():
            return labels
        parents = np.arange(len(labels))
        np.minimum.at(parents, high[open_], low[open_])
        while not np.array_equal(parents, jumped := parents[parents]):
            parents = jumped
        labels = parents[labels]
        a, b = a[open_], b[open_]


def trie_components(keys: np.ndarray, fixed_bits: int, max_distance: int) -> np.ndarray:
    """Component labels of sorted, distinct 64-bit keys that agree in their first ``fixed_bits``.

    Keys are linked at ``max_distance`` differing bits or fewer.  A trie node
    is a range of ``keys``; the walk holds node pairs as rows
    ``(low, high, low, high, differing bits)``.  Short distances go first, so
    that dense groups are one component before the long ones are tried.
    """
    labels = np.arange(len(keys))
    fixed = keys >> np.uint64(64 - fixed_bits)
    heads = np.flatnonzero(np.append(True, fixed[1:] != fixed[:-1]))
    tails = np.append(heads[1:], len(keys))
    many = tails - heads > 1
    top = np.stack([heads, tails, heads, tails, np.zeros_like(heads)], axis=1)[many]
    for budget in range(1, max_distance + 1):
        stack = [(fixed_bits, top)]
        while stack:
            depth, pairs = stack.pop()
            if len(pairs) > WALK_PAIRS:
                half = len(pairs) // 2
                stack += [(depth, pairs[half:]), (depth, pairs[:half])]
                continue
            changes = np.cumsum(np.diff(labels, prepend=labels[:1]) != 0)
            a_low, a_high, b_low, b_high, bits = pairs.T
            joined = ((changes[a_low] == changes[a_high - 1]) & (changes[b_low] == changes[b_high - 1])
                      & (labels[a_low] == labels[b_low]))
            pairs = pairs[~joined]
            a_low, a_high, b_low, b_high, bits = pairs.T
            sizes = (a_high - a_low) * (b_high - b_low)
            small = (sizes <= LEAF_PAIRS) | (depth == 64)
            if small.any():
                of = np.repeat(np.flatnonzero(small), sizes[small])
                nth = np.arange(len(of)) - np.repeat(np.cumsum(sizes[small]) - sizes[small], sizes[small])
                a = a_low[of] + nth // (b_high - b_low)[of]
                b = b_low[of] + nth % (b_high - b_low)[of]
                near = np.bitwise_count(keys[a] ^ keys[b]) <= budget
                labels = _linked(labels, a[near], b[near])
            pairs = pairs[~small]
            if len(pairs):
                stack.append((depth + 1, _children(keys, pairs, depth, budget)))
    return labels


def _children(keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """The pairs of child nodes that still differ in ``budget`` bits or fewer."""
    a_low, a_high, b_low, b_high, bits = pairs.T
    bit = np.uint64(1 << (63 - depth))
    above = ~np.uint64((1 << (64 - depth)) - 1)
    a_middle = np.clip(np.searchsorted(keys, keys[a_low] & above | bit), a_low, a_high)
    b_middle = np.clip(np.searchsorted(keys, keys[b_low] & above | bit), b_low, b_high)
    same = a_low == b_low
    down = np.concatenate([
        np.stack([a_low, a_middle, b_low, b_middle, bits], axis=1),
        np.stack([a_middle, a_high, b_middle, b_high, bits], axis=1),
        np.stack([a_low, a_middle, b_middle, b_high, bits + 1], axis=1),
        np.stack([a_middle, a_high, b_low, b_middle, bits + 1], axis=1)[~same]])
    alone = (down[:, 0] == down[:, 2]) & (down[:, 1] - down[:, 0] == 1)
    return down[(down[:, 0] < down[:, 1]) & (down[:, 2] < down[:, 3]) & (down[:, 4] <= budget) & ~alone]


def _rotated(keys: np.ndarray, left: int) -> np.ndarray:
    left %= 64
    return keys << np.uint64(left) | keys >> np.uint64(64 - left) if left else keys


def _links(batches: Iterator[pa.RecordBatch], max_distance: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of one partition that span its components."""
    parts = [(batch.column("block").to_numpy(), batch.column("print").to_numpy()) for batch in batches]
    if not parts:
        return
    block_of, prints = (np.concatenate(column) for column in zip(*parts))
    width = 64 // blocks
    for block in range(blocks):
        keys = np.sort(_rotated(prints[block_of == block].view(np.uint64), block * width))
        if len(keys) < 2:
            continue
        roots = keys[trie_components(keys, width, max_distance)]
        linked = roots != keys
        ends = {"a": keys[linked], "b": roots[linked]}
        yield pa.RecordBatch.from_pydict({name: pa.array(_rotated(end, 64 - block * width).view(np.int64))
                                          for name, end in ends.items()})


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with its fingerprint and component.

    The component id is the smallest id that links reach.  A missing text
    counts as empty; texts without words have fingerprint 0 and are linked like
    any others.  A missing id never names a component that has another id.
    Other columns are ignored, and an empty table gives no rows.
    """
    blocks = max_distance + 1
    while 64 % blocks:
        blocks += 1
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    prints = written(texts.mapInArrow(partial(_fingerprints, words_per_shingle=words_per_shingle),
                                      "doc_id long, print long"), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    width = 64 // blocks
    value = F.expr(f"shiftrightunsigned(shiftleft(print, block * {width}), {64 - width})")
    links = (distinct.select("print", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
             .repartition("block", value)
             .mapInArrow(partial(_links, max_distance=max_distance, blocks=blocks), "a long, b long"))
    member = connected_components(links)
    root = F.coalesce("root", "print")
    groups = distinct.join(member.withColumnRenamed("node", "print"), "print", "left").withColumn("root", root)
    ids = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(ids, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def link_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose fingerprints are linked."""
    return near_duplicates(documents(spark, sf_dir))
