from pyspark.sql import functions as F

from dimforge.operators.membership import KeySet


def _rows(spark):
    return spark.range(2000).select(
        F.when(F.col("id") % 10 != 7, F.concat(F.lit("c"), F.col("id") % 900)).alias("client"), "id")


def test_rows_are_told_apart_exactly_by_however_few_words(spark):
    rows = _rows(spark)
    keys = {f"c{i}" for i in range(0, 900, 4)}
    expected = {row.id for row in rows.collect() if row.client in keys}
    for words in (1, 8, 1 << 20):
        clients = KeySet(spark.createDataFrame([(key,) for key in keys], "k string"), words)
        mistaken = clients.mistaken(rows.select("client"))
        assert mistaken.isEmpty() == (words > 8)
        within = clients.within(rows, F.col("client"), mistaken)
        outside = clients.outside(rows, F.col("client"), mistaken)
        assert within.columns == outside.columns == rows.columns
        assert sorted(row.id for row in within.collect()) == sorted(expected)
        assert sorted(row.id for row in outside.collect()) == sorted(set(range(2000)) - expected)


def test_an_empty_set_holds_no_row(spark):
    rows, clients = _rows(spark), KeySet(spark.createDataFrame([], "k string"))
    mistaken = clients.mistaken(rows.select("client"))
    assert clients.within(rows, F.col("client"), mistaken).isEmpty()
    assert clients.outside(rows, F.col("client"), mistaken).count() == 2000


def test_rows_are_not_shuffled(spark):
    rows, clients = _rows(spark), KeySet(spark.createDataFrame([("c1",), ("c2",)], "k string"), 1)
    mistaken, threshold = clients.mistaken(rows.select("client")), "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        for found in (clients.within(rows, F.col("client"), mistaken), clients.outside(rows, F.col("client"), mistaken)):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning" not in plan and "NestedLoop" not in plan
    finally:
        spark.conf.set(threshold, before)
