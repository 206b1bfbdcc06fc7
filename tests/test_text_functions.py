"""Column helpers on odd strings: white space kinds, blanks, padding and date forms."""

from pyspark.sql import functions as F

from dimforge.functions import text


def values(spark, rows, expr):
    df = spark.createDataFrame([(r,) for r in rows], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_removes_only_spaces(spark):
    rows = ["  a  ", "\ta\t", " a ", "　a　", " a b ", "   ", None]
    assert values(spark, rows, text.strip) == ["a", "\ta\t", " a ", "　a　", "a b", "", None]


def test_pick_keeps_blanks_and_casts(spark):
    df = spark.createDataFrame([("  ", "x"), (None, " y "), (None, None)], "a string, b string")
    got = [r[0] for r in df.select(text.pick("a", "b", default="d")).collect()]
    assert got == ["", "y", "d"]


def test_first_non_null_keeps_padding(spark):
    df = spark.createDataFrame([(" a ", "b"), (None, " b")], "a string, b string")
    assert [r[0] for r in df.select(text.first_non_null("a", "b")).collect()] == [" a ", " b"]


def test_blank_and_padded(spark):
    rows = ["", " ", "\t　", "a", " a", "a ", "\na", None]
    assert values(spark, rows, text.is_blank) == [True, True, True, False, False, False, False, None]
    assert values(spark, rows, text.is_padded) == [False, False, False, False, True, True, False, None]


def test_eight_digit_dates(spark):
    rows = ["20261231", "2026-12-31", "2026123", "202612311", "20261231\n", "２０２６１２３１", " 20261231", None]
    assert values(spark, rows, text.is_eight_digit_date) == [True, False, False, False, False, False, False, None]


def test_code_length_counts_characters(spark):
    rows = [" 北京 ", "　ab", "", None]
    assert values(spark, rows, text.code_length) == [2, 3, 0, None]


def test_classify_first_match_and_null(spark):
    def expr(c):
        return text.classify(c, [("0", "org"), ("0", "again"), ("1", "person")], "other")

    assert values(spark, ["0", "1", "2", None, ""], expr) == ["org", "person", "other", "other", "other"]


def test_key_padding_counts_every_white_space_kind(spark):
    from dimforge.operators.quality import key_whitespace

    keys = ["1", " 1", "1\u2003", "\n1", " 1\u00a0", "\u3000", "", "  ", None, "1 1"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    r = key_whitespace(df, "k").first()
    assert (r.rows, r.null_keys) == (10, 1)
    assert r.space_padded == 3       # leading space, leading space, two spaces
    assert r.other_padded == 4       # em space, line feed, no-break space, ideographic space
    assert r.blank_keys == 3         # ideographic space, empty, spaces
