"""Map, join, SQL-function and dictionary forms of translation agree on generated books and codes."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dimforge.functions.translate import CodeBook

CODES = st.sampled_from(["A", "a", "A ", " A", "B", "O", "N", "", "1", "01", "156440000", "北京", "x　"])
SYSTEMS = st.sampled_from(["SQ63", "sq63", "KS07"])
DOMAINS = st.sampled_from(["ct_ck.id_type", "CT_CK.id_type", "ct_ck.isactive"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(book=st.dictionaries(st.tuples(SYSTEMS, DOMAINS, CODES), CODES, max_size=12),
       probes=st.lists(st.tuples(SYSTEMS, DOMAINS, st.one_of(st.none(), CODES)), min_size=1, max_size=12))
def test_forms_agree(spark, book, probes):
    rows = [(s, d, c, v) for (s, d, c), v in book.items()]
    book_df = spark.createDataFrame(rows + rows[:2], "system string, domain string, code string, value string")
    cb, joining = CodeBook(book_df), CodeBook(book_df, max_map_entries=0)
    data = spark.createDataFrame([(i, s, d, c) for i, (s, d, c) in enumerate(probes)],
                                 "i int, s string, d string, c string")
    expected = {i: book.get((s, d, c), c) for i, (s, d, c) in enumerate(probes)}
    # The map and join forms take one system and domain per translated column.
    for s, d, _ in set(probes):
        part = data.where((F.col("s") == s) & (F.col("d") == d))
        both = joining.translate(cb.translate(part, [("mapped", F.col("c"), s, d)]), [("joined", F.col("c"), s, d)])
        got = {i: {mapped, joined} for i, mapped, joined in both.select("i", "mapped", "joined").collect()}
        assert got == {i: {expected[i]} for i, (ps, pd, _) in enumerate(probes) if (ps, pd) == (s, d)}
    cb.register_sql_function(spark, "translate_prop")
    data.createOrReplaceTempView("probes")
    got_sql = dict(spark.sql("SELECT i, translate_prop(s, d, c) FROM probes").collect())
    assert got_sql == expected


# Translation cases: (system, domain, code, expected result).
CASES = [
    ("SQ63", "ct_ck.id_type", "A", "a"), ("SQ63", "ct_ck.id_type", "E", "E"), ("SQ63", "ct_ck.id_type", "O", "N"),
    ("SQ63", "ct_ck.id_type", "A ", "A "), ("SQ63", "ct_ck.id_type", "", ""), ("SQ63", "ct_ck.id_type", None, None),
    ("SQ63", "ct_ck.money_type", "USD", "1"), ("SQ63", "ct_ck.money_type", "usd", "usd"),
    ("SQ63", "ct_ck.trade_type", "6", "12"), ("SQ63", "ct_ck.sett_trade_type", "31", "2"),
    ("SQ63", "ct_ck.bank_no", "Z", "z"), ("SQ63", "ct_ck.isactive", "1", "0"),
    ("SQ63", "ct_ck.city_cn", "156440300", "深圳市"), ("SQ63", "ct_ck.gender", "1", "1"),
    ("SQ63", None, "A", "A"), ("other", "ct_ck.id_type", "A", "A"), (None, "ct_ck.id_type", "A", "A"),
]
BOOK = [
    ("SQ63", "ct_ck.id_type", "A", "a"), ("SQ63", "ct_ck.id_type", "N", "y"), ("SQ63", "ct_ck.id_type", "O", "N"),
    ("SQ63", "ct_ck.money_type", "USD", "1"), ("SQ63", "ct_ck.trade_type", "2", "12"),
    ("SQ63", "ct_ck.trade_type", "6", "12"), ("SQ63", "ct_ck.sett_trade_type", "31", "2"),
    ("SQ63", "ct_ck.bank_no", "Z", "z"), ("SQ63", "ct_ck.isactive", "1", "0"),
    ("SQ63", "ct_ck.city_cn", "156440300", "深圳市"),
]


def test_translation_cases_through_sql(spark):
    cb = CodeBook(spark.createDataFrame(BOOK, "system string, domain string, code string, value string"))
    cb.register_sql_function(spark, "translate_case")
    spark.createDataFrame([(i, s, d, c) for i, (s, d, c, _) in enumerate(CASES)],
                          "i int, s string, d string, c string").createOrReplaceTempView("cases")
    got = dict(spark.sql("SELECT i, translate_case(s, d, c) FROM cases").collect())
    assert got == {i: want for i, (_, _, _, want) in enumerate(CASES)}
