"""Filter interactions, source divergence and secrets."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re

import pytest

from dimforge.llm import divergence, filter_audit, secret_scan

LABELS = "doc_id long, quality int, toxic int"


def test_filter_audit_matches_sql(spark, small_dir, matches_sql):
    matches_sql(filter_audit.audit_document_filters(spark, small_dir), filter_audit.FILTER_AUDIT_SQL, small_dir)


def test_filter_audit_of_odd_rows(spark, odd_docs, repeated_docs, no_docs):
    labels = spark.createDataFrame([(10, 1, None), (10, 0, 1), (None, 1, 1), (99, 1, 1)], LABELS)
    n_docs = odd_docs.count()
    rows = filter_audit.audit_filters(odd_docs, labels).collect()
    assert len(rows) == 600 and {row.part for row in rows} == {"en"}
    assert all(row.kept + row.removed + row.redundant <= n_docs for row in rows)
    last = {row.kept for row in rows if row.step == 5}
    assert len(last) == 1, "what stays in the end doesn't depend on the order"
    orders = {row.filter_order for row in rows}
    assert all(sum(row.removed for row in rows if row.filter_order == order) + min(last) == n_docs
               for order in orders)
    repeated = [row for row in filter_audit.audit_filters(repeated_docs, labels).collect()
                if row.filter_order == "EABCD" and row.step == 1]
    # Seven rows with three different texts, a missing one counting as empty.
    assert [(row.kept, row.removed) for row in repeated] == [(3, 4)]
    assert filter_audit.audit_filters(no_docs, labels).count() == 0
    assert filter_audit.audit_filters(odd_docs, labels.limit(0)).where("good_lost + toxic_lost > 0").isEmpty()


def test_sorted_lists_merge_like_sets():
    pick = random.Random(4)
    for _ in range(300):
        lists = [sorted(pick.sample(range(60), pick.randint(0, 30))) for _ in range(pick.randint(0, 5))]
        lists.append(list(range(pick.randint(0, 50), 60)))
        merged = filter_audit.union(lists)
        assert merged == sorted(set().union(*lists))
        assert filter_audit.difference_size(lists[0], merged[::2]) == len(set(lists[0]) - set(merged[::2]))


def test_source_divergence_matches_sql(spark, small_dir, matches_sql):
    matches_sql(divergence.audit_document_sources(spark, small_dir), divergence.SOURCE_DIVERGENCE_SQL, small_dir)


def _divergence(rows, min_documents):
    """The parts of the audit by definition, with exact numbers."""
    texts = [tuple(value or "" for value in row) for row in rows]
    found = set()
    for lang in {lang for _, lang, _ in texts}:
        words = [(source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)))
                 for text, own, source in texts if own == lang]
        sources = {source for source, _ in words}
        terms = {term for _, found_terms in words for term in found_terms}
        kept = [t for t in terms if sum(t in found_terms for _, found_terms in words) >= min_documents]
        times = {(s, t): sum(f.count(t) for own, f in words if s in (own, None)) for s in (*sources, None) for t in kept}

        def share(source, term):
            size = sum(times[source, t] for t in kept) + len(kept)
            return 1 + 10**9 * (times[source, term] + 1) // size

        for source in sources:
            pairs = [(sum((share(source, t) - share(o, t)) ** 2 // share(o, t) for t in kept), o)
                     for o in sources if o != source]
            own = [((share(source, t) - share(None, t)) ** 2 // share(None, t), t)
                   for t in kept if times[source, t] and share(source, t) > share(None, t)]
            for part, items in (("pair", pairs), ("term", own)):
                ranked = sorted(items, key=lambda item: (-item[0], item[1].encode()))
                found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_source_divergence_of_odd_rows(spark, odd_docs, no_docs):
    rows = [("River stone river", "en", "a"), ("stone Éclair", "en", "b"), ("stone light, light", "en", "b"),
            (None, "en", "c"), ("", None, "a"), ("1234", None, None), ("STONE river", "en", "a"), ("x" * 50_000, "en", "a"),
            ("river", "en", "a"), ("river", "en", "a"), ("über alles", "de", "a"), ("über ÜBER", "de", None)]
    docs = spark.createDataFrame([(*row, 1, "p") for row in rows],
                                 "text string, lang string, source string, rank int, part string").repartition(3)
    for min_documents in (1, 2, 3):
        found = divergence.source_divergence(docs, min_documents).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == _divergence(rows, min_documents)
    top = divergence.source_divergence(docs, 1, top=1).where("part = 'term'").collect()
    assert {row.rank for row in top} == {1}
    assert divergence.source_divergence(odd_docs).where("part = 'pair'").count() == 0, "there is one source only"
    assert divergence.source_divergence(no_docs).count() == 0


# All credentials below are made up for the tests; the keys hold no real numbers.


def _der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + size + body


def _numbers(*sizes: int) -> bytes:
    return b"".join(_der(2, b"\x55" * size) for size in sizes)


def _ssh(part: bytes) -> bytes:
    return len(part).to_bytes(4) + part


def _text(data: bytes, width: int = 0, end: str = "\n") -> str:
    run = base64.b64encode(data).decode()
    return end.join(run[i:i + width] for i in range(0, len(run), width)) if width else run


RSA = _der(0x30, _der(2, b"\0"), _numbers(129, 3, 64, 64, 64, 64, 64, 64))
ALGORITHM = _der(0x30, _der(6, bytes.fromhex("2a864886f70d010101")), _der(5))
PRIVATE = _der(0x30, _der(2, b"\0"), ALGORITHM, _der(4, RSA))
CURVE = _der(0x30, _der(2, b"\1"), _der(4, b"k" * 32))
SSH = b"openssh-key-v1\0" + _ssh(b"none") * 2 + _ssh(b"") + (1).to_bytes(4) + _ssh(b"p" * 51) + _ssh(b"q" * 140)
TOKEN = ".".join(_text(part).rstrip("=") for part in (b'{"alg":"HS256"}', b'{"sub":"1"}', b"s" * 32))


@pytest.mark.parametrize("kind, before, secret, after", [
    ("key", "key ", _text(RSA), " end"),
    ("key", "-----BEGIN PRIVATE KEY-----\n", _text(PRIVATE, 64), "\n-----END PRIVATE KEY-----"),
    ("key", '"-----BEGIN PRIVATE KEY-----\\n', _text(PRIVATE, 64, "\\n"), '\\n-----END PRIVATE KEY-----\\n"'),
    ("key", "Über ", _text(SSH, 70), "\nThen the text goes on"),
    ("key", "(", CURVE.hex(), ")"),
    ("token", "Bearer ", TOKEN, ", and more"),
    ("encoded", "", _text(b"the password: made-up-value, as ever"), " end"),
    ("encoded", "data=", _text(b"a key: " + _text(PRIVATE).encode()), ""),
])
def test_encoded_secrets(kind, before, secret, after):
    assert secret_scan.confirmed_spans(before + secret + after) == [(len(before), len(before) + len(secret), kind)]


@pytest.mark.parametrize("text", [
    _text(_der(0x30, ALGORITHM, _der(3, b"\0" * 90))),  # a public key
    _text(RSA[:-1]),  # the lengths don't add up
    _text(b"Just a long sentence without anything to hide in it."),
    hashlib.sha256(b"").hexdigest(), "Abc/" * 100, "eyJ" * 50, TOKEN.replace("eyJ", "eyK", 1), TOKEN.rsplit(".", 1)[0],
])
def test_other_encoded_data_is_left_alone(text):
    assert secret_scan.confirmed_spans(text) == []


def _plain(text):
    """The patterns by definition: leftmost matches, those that are too short dropped."""
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]""" \
             r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (("assign", assign, 2, 12), ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
    found = [(m.start(), number, m.end(), kind) for number, (kind, pattern, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_secret_patterns_and_odd_rows(spark, odd_docs, odd_rows, no_docs):
    pick = random.Random(8)
    parts = ["password", "Token", "SECRET", "api_key", "apikey", "passwd", " ", " ", ":", "=", '"', "'", "\n", "é", "ſ", "K",
             "AKIA", "AKIA1234567890ABCD", "0123456789abcdef", "abcdef", "made.up-value", "A", "x"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 25))) for _ in range(3000)]
    rows = [*odd_rows, *enumerate(texts, 1000)]
    docs = odd_docs.select("doc_id", "text", "kept").unionByName(
        spark.createDataFrame([(i, text, "k") for i, text in rows if i >= 1000], "doc_id long, text string, kept string"))
    found = {row.doc_id: row for row in secret_scan.find_secrets(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        want = _plain(text or "")
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert set(want.split(",")) <= set(row.spans.split(","))
        assert [row.n_assign, row.n_access, row.n_hex] == [want.count(f"{kind}:") for kind in ("assign", "access", "hex")]
    assert secret_scan.find_secrets(no_docs).count() == 0


def test_long_texts_take_linear_time():
    for text in itertools.chain(("A" * 10**6, "eyJ." * 10**6, "password " * 10**5, ("A" * 40 + "\n") * 10**5)):
        assert secret_scan.pattern_spans(text) == secret_scan.confirmed_spans(text) == []
