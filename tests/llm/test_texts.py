"""Quality, language, personal data, pages, tokens and packing."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dimforge.llm import language, packing, page_blocks, page_text, personal_data, quality
from dimforge.llm.word_tokens import WordTokenizer

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def _counts(text):
    words = re.findall(WORD, text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts(odd_docs, odd_rows, no_docs):
    rows = quality.judge_quality(odd_docs).collect()
    assert {row.doc_id: tuple(row)[1:6] for row in rows} == {doc_id: _counts(text) for doc_id, text in odd_rows}
    assert all(row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words) for row in rows)
    assert not any(row.kept and row.base_failed for row in rows)
    assert quality.judge_quality(no_docs).count() == 0


def test_quality_ranges_follow_each_source(spark):
    pick = random.Random(2)

    def text(sign):
        return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) + sign for _ in range(60))

    rows = [(i, text("#" if i % 40 == 0 or i % 2 else ""), "en", "signs" if i % 2 else None) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {row.doc_id for row in quality.judge_quality(docs).where("NOT kept").collect()}
    assert dropped == {i for i in range(0, 800, 40)}


@pytest.mark.parametrize("size", [90, 110, 1000])
def test_junk_in_a_third_of_a_source_is_dropped_whatever_its_size(spark, size):
    pick = random.Random(4)
    rows = [(i, " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) + "#" * (i % 10 < 3) for _ in range(60)),
             "en", "mixed") for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    dropped = {row.doc_id for row in quality.judge_quality(docs).where("NOT kept").collect()}
    assert dropped == {i for i in range(size) if i % 10 < 3}


def test_word_scraps_are_dropped(spark):
    pick = random.Random(7)
    rows = [(i, " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(2, 8) if i % 20 else 1)) for _ in range(60)),
             "en", "words") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = quality.judge_quality(docs).where("NOT kept AND NOT base_failed").collect()
    assert {row.doc_id for row in found} == set(range(0, 400, 20))


def test_language_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    found = language.identify_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in found) > 0.98 * len(found) > 0
    assert all(0 <= row.score <= 1 for row in found)


def test_language_of_odd_texts(odd_docs, odd_rows, no_docs):
    found = {row.doc_id: row for row in language.identify_languages(odd_docs).collect()}
    for doc_id, text in odd_rows:
        assert found[doc_id].lang_pred == ("en" if any(map(str.isalpha, text or "")) else "und")
        assert found[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
    assert language.identify_languages(no_docs).count() == 0


def test_code_lengths_are_sums_over_the_contexts():
    trees = language.ContextTrees({"a": [b"abracadabra"], "b": [b"bananas and more"]})
    texts = [b"abra", b"", b"zebra bananas", b"q" * 50]
    whole = trees.code_lengths(texts)
    assert np.allclose(whole, [trees.code_lengths([text])[0] for text in texts])
    assert whole[0, 0] < whole[0, 1] and not whole[1].any()


# Identifiers made up for the tests.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_plain_identifiers_match_their_patterns():
    pick = random.Random(6)
    for _ in range(1500):
        text = "".join(pick.choices("ab12345 1..@+-()\n", k=120))
        found = personal_data.plain_spans(text)
        assert found["email"] == [match.span() for match in EMAIL.finditer(text)]
        assert found["ip"] == [match.span() for match in IP.finditer(text)
                               if all(int(part) <= 255 for part in match.group().split("."))]
    assert personal_data.plain_spans("x 4111 1111 1111 1111 +1 (555) 010-9999")["card"] == [(2, 21)]
    assert personal_data.plain_spans("9" * 200_000 + "a" * 200_000 + "@")["email"] == []


@pytest.mark.parametrize("text, masked", [
    ("write to ann.b [at] example [dot] org now", "write to [EMAIL] now"),
    ("ann at mail dot example dot org", "[EMAIL]"),
    ("аnn@exаmple.org", "[EMAIL]"),
    ("call plus four nine three zero five five five zero one zero nine today", "call [PHONE] today"),
    ("host one nine two dot zero dot two dot one", "host [IP]"),
    ("at a point in time, at the dot", "at a point in time, at the dot"),
    ("by ann dot b at mail dot org or ann.b at mail.org", "by [EMAIL] or [EMAIL]"),
    ("ann @ mail.org, ann@mail dot org", "[EMAIL], [EMAIL]"),
    ("a dot b dot c dot d dot e dot f dot g at mail dot org", "[EMAIL]"),
    ("ann." + "b" * 59 + " " * 70 + "at mail.org", "[EMAIL]"),
    ("see fn.call at module.path, 4.a at python.org and os.walk at docs.python.org",
     "see fn.call at module.path, 4.a at python.org and os.walk at docs.python.org"),
    ("run.me at main.py, x @ self.weight, a.b at c.io.path", "run.me at main.py, x @ self.weight, a.b at c.io.path"),
    ("look at mail.org: 5 @ 1.50, 2 at 3.5 in 10l", "look at mail.org: 5 @ 1.50, 2 at 3.5 in 10l"),
    ("192 dot 168 dot 0 dot 1 and l92.168.O.1", "[IP] and l92.168.O.1"),
    ("4III 1111\u00a01111\u20131111", "[CARD]"),
    ("to jоhn.smith@example.com now", "to [EMAIL] now"),
    ("to ann [dot] smith@example.org now", "to [EMAIL] now"),
    ("call +49 170 1234 five six seven eight now", "call [PHONE] now"),
    ("mail a@b.cd, 10.0.0.1", "mail [EMAIL], [IP]"), ("", ""), (None, None)])
def test_masking(text, masked):
    assert personal_data.mask(text) == masked


def test_disguised_spans_stand_beside_the_plain_ones_they_extend():
    text = "jоhn.smith@example.com, ann@exаmple.org, bob@example.org"
    plain = personal_data.plain_spans(text)
    assert plain["email"] == [(2, 22), (41, 56)]
    assert personal_data.disguised_spans(text, plain)["email"] == [(0, 22), (24, 39)]


def test_personal_data_of_odd_texts(odd_docs, odd_rows, no_docs):
    rows = personal_data.find_personal_data(odd_docs).collect()
    assert len(rows) == len(odd_rows) and not any(row.spans for row in rows)
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_field_tells_main_text_on_pages_it_has_not_seen():
    field = page_text.BlockLabeller([page_blocks.labelled_page(i) for i in range(200)])
    right = total = 0
    for seed in range(5000, 5100):
        blocks, main = page_blocks.labelled_page(seed)
        right += sum(a == b for a, b in zip(field.main_text(blocks), main))
        total += len(main)
    assert right > 0.97 * total


def test_main_text_of_odd_pages(spark):
    page = ("<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>A &amp; B</h1><script>x()</script>"
            "<p>First  part,\n long enough.<br>Still &eacute;t&eacute;.<p>Second <b>part</b>.</article>"
            "<footer>&copy; 2020 Somebody</footer>")
    pages = spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5), (3, "v", "", 5), (None, "w", "<p", 5)],
                                  "page_id long, url string, html string, text int")
    found = {row.url: row.text for row in page_text.extract_main_text(pages).collect()}
    assert found["u"] == "A & B\nFirst part, long enough. Still été.\nSecond part."
    assert found[None] == found["v"] == "" and len(found) == 4
    assert page_text.extract_main_text(pages.where("page_id > 9")).count() == 0


STORY = "The long story of a river that runs through the town and never ends."


@pytest.fixture(scope="module")
def field():
    return page_text.BlockLabeller([page_blocks.labelled_page(i) for i in range(page_text.TRAINING_PAGES)])


@pytest.mark.parametrize("page", [
    "<body><h1>A title</h1><p>{0}</p><p>{0}</p></body>",
    '<div id="header"><h1>Our site</h1></div><div id="content"><h1>A title</h1><p>{0}</p><p>{0}</p></div>'
    '<div id="sidebar"><p>About the author of this site, who likes it.</p></div>',
    '<article><h1>A title</h1><p>{0}</p><p>{0}</p><div class="comments"><p>I liked this story, thanks.</p><p>Me too!</p>'
    "</div></article>",
    "<script>if (a <!--b) x()</script><h1>A title</h1><p>{0}</p><p>{0}</p><!-- <p>hidden</p>",
])
def test_main_text_of_common_layouts(field, page):
    assert field.extract(page.format(STORY)) == f"A title\n{STORY}\n{STORY}"


def test_labels_are_the_best_of_all(field):
    def score(blocks, labels):
        moves = sum(field.moves[2 * a + b] for a, b in zip(labels, labels[1:]))
        return moves + sum(field._sum([*block.place.marks(), *page_text._near_features(block.place),
                                       *page_text._text_features(block)]) for block, main in zip(blocks, labels) if main)

    for seed in range(7000, 7040):
        blocks = page_blocks.labelled_page(seed)[0][-9:]
        best = max(itertools.product((False, True), repeat=len(blocks)), key=lambda labels: score(blocks, labels))
        assert score(blocks, field.main_text(blocks)) == pytest.approx(score(blocks, best))


@pytest.mark.parametrize("part", ["<ul><li>x", "<!--", "<p>x<b>", "</p>x", "<a ", "<script><!-- </script>", "<div class='a b'>x"])
def test_bad_pages_take_linear_time(field, part):
    def seconds(n):
        start = time.process_time()
        field.extract(part * n)
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 25 * seconds(4000) + 0.2


@pytest.mark.parametrize("page", [
    "<html><head><title>x</title><body><p>Text",
    "<head><meta charset=utf-8><title>x</title><p>Text</p>",
    "<head><title>x</title><a href=/>Text</a>",
    "<head><title>x</title><style>p {}</style>\nText",
    "<head><noscript><div>x</div></noscript><template><p>x</p></template></head><body>Text"])
def test_text_after_a_head_without_end_tag(page):
    assert [block.text for block in page_blocks.page_blocks(page)] == ["Text"]


def test_word_tokens_equal_the_tokenizer(odd_rows, tokenizer_path):
    texts = [text or "" for _, text in odd_rows] + [
        "ΑΣ ΑΣΑ", "<|endoftext|> a<|ENDOFTEXT|>b", "it's we'll. a_. _, x... !!. b,　c", "_. a_b, ½ ² ﬁ 12.5.",
        "হয় বড় আষাঢ়", "सड़क पढ़ क़लम", "\u09b9\u09df \u09ac\u09dc \u0938\u095c\u0915 \u0958\u0932\u092e",
        "\ufb2a\ufb1d\ufb4b שלום", "H\u0331anukkah J\u030c T\u0308 W\u030a", "Σ İstanbul", "new letters \U0002ebf0 \U00031350 \u1c89"]
    want = Tokenizer.from_file(tokenizer_path).encode_batch(texts, add_special_tokens=False)
    assert WordTokenizer(tokenizer_path).encode(texts) == [np.array(one.ids, "<u4").tobytes() for one in want]


def test_tokens_of_letters_with_marks(tokenizer_path):
    pick = random.Random(12)
    marks = [chr(code) for code in range(0x300, 0x345)]
    texts = ["".join(pick.choice("AaEehHjJtTwWyYsSıİǰ .,") + pick.choice(["", "", *pick.sample(marks, 2)])
                     for _ in range(pick.randint(1, 30))) for _ in range(3000)]
    want = Tokenizer.from_file(tokenizer_path).encode_batch(texts, add_special_tokens=False)
    for text, found, one in zip(texts, WordTokenizer(tokenizer_path).encode(texts), want):
        assert found == np.array(one.ids, "<u4").tobytes(), text


def test_packing(odd_docs, odd_rows, no_docs, repeated_docs, tokenizer_path):
    rows = packing.pack_documents(odd_docs, tokenizer_path, capacity=256).collect()
    tokenizer, pieces = Tokenizer.from_file(tokenizer_path), {}
    for doc_id, text in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            own = ids[start:start + 256]
            pieces[doc_id, piece] = (start, len(own), zlib.crc32(own.tobytes()))
    assert {(row.doc_id, row.piece): (row.start, row.length, row.ids_crc32) for row in rows} == pieces
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= sum(row.length for row in rows) / 256 + 3
    assert packing.pack_documents(repeated_docs, tokenizer_path).count() == 7
    assert packing.pack_documents(no_docs, tokenizer_path).count() == 0


def test_packed_lengths_use_every_document_once():
    counts = np.bincount(np.random.default_rng(3).integers(1, 513, 20_000), minlength=513)
    used, sequences = Counter(), 0
    for pattern, n in packing.pack_lengths(counts):
        assert sum(pattern) <= 512
        sequences += n
        for length in pattern:
            used[length] += n
    assert used == {length: n for length, n in enumerate(counts.tolist()) if n}
    assert sequences <= 1.01 * (counts * np.arange(513)).sum() / 512


def _all_paths(lattice, text):
    if not text:
        return [(0.0, b"")]
    found = []
    for end in range(1, len(text) + 1):
        score, ids = lattice.pieces.get(text[:end], (None, None))
        if ids is None and end == 1:
            score, ids = lattice.unknown, b"".join(lattice.bytes[byte] for byte in text[:1].encode())
        if ids is not None:
            found += [(score + more, ids + rest) for more, rest in _all_paths(lattice, text[end:])]
    return found


def test_unlabelled_documents_with_letters_stay(spark, odd_docs, odd_rows):
    kept = corpus_pipeline.known_language(spark, odd_docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {row.doc_id for row in kept.collect()} == {i for i, text in odd_rows if any(map(str.isalpha, text or ""))}


def test_predicted_languages_take_effect(spark):
    """Made-up texts, some without a label, and some that could be any of three languages."""
    rows = [(i, text, lang, "s") for i, (text, lang) in enumerate(
        [("the river and the stone " * 9, "en"), ("der Fluss und das Licht " * 9, "de")] * 8
        + [("the stone and the river", None), ("das Licht und der Fluss", None), ("12 34", "en"), (None, "de")]
        + [("la casa grande " * 9, lang) for lang in ("es", "it", "pt")] * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, found string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id: row.lang for row in kept.collect()} == {i: lang or {16: "en", 17: "de"}[i]
                                                               for i, _, lang, _ in rows if i < 18}


def test_pipeline_keeps_one_document_of_each_kind(spark, odd_docs, repeated_docs, no_docs, tokenizer_path):
    for docs, least in ((odd_docs, 15), (repeated_docs, 1), (no_docs, 0)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, "")
            assert docs.columns == columns
        texts = [row.text for row in docs.collect()]
        assert len(texts) == len(set(texts)) >= least
        pieces = corpus_pipeline.packed(spark, docs, "").orderBy("doc_id", "start").collect()
        assert len(pieces) >= least
        tokenizer = Tokenizer.from_file(tokenizer_path)
        sequences = Counter(token for piece in pieces for token in piece.ids)
        assert sequences == Counter(token for text in texts for token in [
            *tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT])
