"""Exact copies, near duplicates, shared lines and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import defaultdict

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dimforge.llm import exact_dedup, line_dedup, simhash
from dimforge.operators.components import connected_components

WHITE = " \t\n\v\f\r"


def _components(nodes, linked):
    """The smallest node that each one reaches."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(nodes, 2):
            if root[a] != root[b] and linked(a, b):
                low, high = sorted((root[a], root[b]))
                root = {node: low if at == high else at for node, at in root.items()}
                changed = True
    return root


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.binary(max_size=6), st.integers(0, 3), st.integers(0, 9)), max_size=40))
def test_trie_holds_the_best_owner_of_every_string(items):
    trie, want = exact_dedup.PatriciaTrie(), {}
    for key, chars, doc_id in items:
        trie.add(key, [chars, doc_id, 1, 1], "")
        want.setdefault(key, []).append((-chars, doc_id))
    got = {key: owner for key, owner, _ in trie.take()}
    assert trie.n_bytes == 0
    assert got == {key: [-min(own)[0], min(own)[1], own.count(min(own)), len(own)] for key, own in want.items()}


def test_exact_duplicates(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc_id, text in odd_rows:
        groups[re.sub(f"[{WHITE}]", "", text or "")].append((-len(text or ""), doc_id))
    want = {(doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(key.encode()).hexdigest())
            for key, group in groups.items() for _, doc_id in group}
    got = [tuple(row) for row in exact_dedup.exact_duplicates(odd_docs).collect()]
    assert len(got) == len(odd_rows) and set(got) == want


def test_exact_duplicates_keep_one_of_fully_equal_rows(repeated_docs):
    rows = exact_dedup.exact_duplicates(repeated_docs).collect()
    assert len(rows) == 7
    assert sorted((row.doc_id, row.group_size) for row in rows if row.kept) == [(1, 1), (1, 4), (2, 2)]


def _fingerprint(text):
    words = re.findall(f"[^{WHITE}]+", re.sub("[A-Z]", lambda match: match.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(odd_docs, odd_rows):
    prints = {doc_id: _fingerprint(text) for doc_id, text in odd_rows}
    roots = _components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {tuple(row) for row in simhash.near_duplicates(odd_docs).collect()}
    assert got == {(doc_id, f"{prints[doc_id]:016x}", roots[doc_id]) for doc_id in prints}


def test_trie_walk_finds_the_same_components_as_all_pairs():
    pick = np.random.default_rng(2)
    centres = pick.integers(0, 1 << 63, 12, np.uint64)
    keys = centres[pick.integers(0, 12, 700)]
    for _ in range(4):
        keys = keys ^ (np.uint64(1) << pick.integers(0, 48, 700, np.uint64))
    keys = np.unique(keys)
    labels = simhash.trie_components(keys, 16, 3)
    near = (np.bitwise_count(keys[:, None] ^ keys) <= 3) & (keys[:, None] >> np.uint64(48) == keys >> np.uint64(48))
    want = np.arange(len(keys))
    while not np.array_equal(want, new := np.where(near, want, len(keys)).min(axis=1)):
        want = new
    assert np.array_equal(labels, want)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, 100 + i) for i in range(1, 30)]
    got = connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {(row.node, row.root) for row in got} == {(i, 0) for i in range(1, 41)} | {(100 + i, 100) for i in range(1, 30)}


def test_shared_lines(odd_docs, odd_rows):
    def key(line):
        return re.sub("[A-Z]", lambda match: match.group().lower(), line.strip(WHITE))

    holders = defaultdict(set)
    for doc_id, text in odd_rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = {}
    for doc_id, text in odd_rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3
                or max(holders[key(line)]) == doc_id]
        want[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = {row.doc_id: (row.n_lines, row.n_dropped, row.text) for row in line_dedup.drop_shared_lines(odd_docs).collect()}
    assert got == want and sum(dropped for _, dropped, _ in want.values()) > 5


def _without_repeats(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            passage = text[at:at + 100]
            if passage in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(passage)
        kept[doc_id] = (bytes(byte for byte, out in zip(text, gone) if not out), len(re.findall(b"\1+", bytes(gone))))
    return kept
