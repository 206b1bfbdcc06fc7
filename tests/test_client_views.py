"""Golden record, accounts as of their time, and the masked extract."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from dimforge.plans import client, client_views
from dimforge.sources.staging import Staging


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (client_views.client_golden_record, client_views.CLIENT_GOLDEN_RECORD_SQL),
    (client_views.account_client_as_of, client_views.ACCOUNT_CLIENT_AS_OF_SQL),
])
def test_view_matches_sql(spark, data_dir, matches_sql, job, sql, tables):
    matches_sql(job(spark, f"{data_dir}/{tables}"), sql, f"{data_dir}/{tables}")


def test_latest_row_ignores_padding_and_breaks_ties_by_the_greater_row(spark):
    at = dt.datetime(2026, 12, 1)
    rows = spark.createDataFrame([("1", None, at), (" 1\t", "b", at), ("1　", "a", at), ("1", "z", dt.datetime(2026, 11, 1)),
                                  (" ", "c", at), (None, "d", at)], "investorid string, v string, ods_load_ts timestamp")
    assert [tuple(row) for row in client_views.latest_row(rows).collect()] == [("1", "b", at)]


def test_masked_extract_hides_and_still_joins(spark, data_dir):
    tables = f"{data_dir}/odd"
    masked = client_views.client_masked_extract(spark, tables, secret="made up for this test", target="masked_a")
    assert masked.columns == client_views.MASKED_EXTRACT_COLUMNS
    clear = client.client_master(spark, tables, target="clear_clients")
    assert masked.count() == clear.count()
    for token, value in [("client_token", "client_id"), ("document_token", "id_no")]:
        def sizes(rows, column):
            return sorted(tuple(row) for row in rows.groupBy(F.col(column).isNull(), column).count()
                          .select(F.col("count"), F.col(column).isNull()).collect())
        assert sizes(masked, token) == sizes(clear, value)
    tokens = {row[0] for row in masked.select("client_token").collect()}
    assert all(re.fullmatch("[0-9a-f]{64}", token) for token in tokens)
    again = client_views.client_masked_extract(spark, tables, secret="made up for this test", target="masked_b")
    other = client_views.client_masked_extract(spark, tables, target="masked_c")
    assert {row[0] for row in again.select("client_token").collect()} == tokens
    assert not {row[0] for row in other.select("client_token").collect()} & tokens


def test_the_secret_stays_out_of_the_plan(spark, small_dir):
    rows = Staging(spark, small_dir)["department"].select(client_views.keyed_tokens("made-up-secret")("departmentid"))
    assert "made-up-secret" not in rows._jdf.queryExecution().toString()
