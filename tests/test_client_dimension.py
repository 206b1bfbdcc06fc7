"""The history of the merged client dimension."""

import pytest

from dimforge.functions.translate import CodeBook
from dimforge.plans import client_dimension, client_views
from dimforge.sources.staging import Staging
from tests.compare import spark_rows


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_history_matches_sql_and_ends_in_the_golden_record(spark, data_dir, matches_sql, tables):
    history = client_dimension.client_dimension_history(spark, f"{data_dir}/{tables}")
    matches_sql(history, client_dimension.CLIENT_DIMENSION_HISTORY_SQL, f"{data_dir}/{tables}")
    golden = client_views.client_golden_record(spark, f"{data_dir}/{tables}")
    assert spark_rows(history.where("is_current").select(golden.columns)) == spark_rows(golden)
    assert history.count() > golden.count()


def test_busy_clients_have_the_same_history(spark, small_dir, monkeypatch):
    ordinary = spark_rows(client_dimension.client_dimension_history(spark, small_dir))
    monkeypatch.setattr(client_dimension, "BUSY_CAPTURES", 6)
    assert spark_rows(client_dimension.client_dimension_history(spark, small_dir)) == ordinary


def test_history_needs_one_shuffle(spark, small_dir):
    staging = Staging(spark, small_dir)
    history = client_dimension.history_in_order(client_dimension.source_captures(staging), CodeBook(staging["code_book"]))
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(client_id") == 1
    assert "Exchange hashpartitioning(source_id" not in history._jdf.queryExecution().executedPlan().toString()
