"""Removal of former clients from the staging store; the people in these tables are made up for the tests."""

import datetime as dt
import glob

import pytest

from dimforge.plans import purge
from dimforge.session import fresh_name, fresh_path
from dimforge.sources import catalog
from dimforge.sources.staging import staging_schema
from tests.compare import spark_rows

EARLY, LATE = dt.datetime(2026, 11, 1), dt.datetime(2026, 12, 1)
ROWS = {
    # Client 1 closed in time, 2 reopened, 3 closed too late, 4 has no readable date, 5 closed in the back office.
    "ctp_investor": [
        {"investorid": " 1", "canceldate": "20190101", "identifiedcardno": "A"},
        {"investorid": "2", "canceldate": "20190101", "ods_load_ts": EARLY}, {"investorid": "2", "canceldate": ""},
        {"investorid": "3", "canceldate": "20200101", "identifiedcardno": "C"}, {"investorid": "4", "canceldate": "2019"},
        {"investorid": "5", "identifiedcardno": "C"}, {"investorid": " ", "identifiedcardno": "A "}],
    # Document C belongs to a client who stays as well.
    "cap_investor": [
        {"investorid": "5\t", "canceldate": " 20191231 "}, {"identifiedcardno": "A"}, {"identifiedcardno": "C"}, {},
        {"investorid": "6", "canceldate": "20190101"}],
    "investor_property": [{"investorid": "1"}, {"investorid": "1"}, {"investorid": "3"}],
    "trading_account": [{"accountid": "5　"}, {"accountid": ""}, {}],
}
LEFT = {"ctp_investor": (3, 4), "cap_investor": (2, 3), "investor_property": (2, 1), "trading_account": (1, 2)}


@pytest.fixture
def store(spark):
    folder = fresh_path(spark, "made-up-people")
    for table in purge.STORED_TABLES:
        schema = staging_schema(table)
        rows = [tuple(({"ods_load_ts": LATE} | row).get(name) for name in schema.names) for row in ROWS.get(table, [])]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")
    store = purge.StagingStore(spark, fresh_name("store"))
    store.take_in(folder)
    return store


def _contents(store):
    return {table: spark_rows(store.spark.table(f"{store.prefix}_{table}")) for table in purge.STORED_TABLES}


def test_only_data_of_closed_clients_goes_and_leaves_storage(spark, store):
    before = _contents(store)
    log = store.remove_closed_clients("20200101")
    assert {row[0]: row[1:] for row in log.collect()} == {
        table: LEFT.get(table, (0, 0)) for table in purge.STORED_TABLES}
    after = _contents(store)
    assert all(row in before[table] for table in after for row in after[table])
    root = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert all(len(glob.glob(f"{root}/{store.prefix}_{table}_rows/run=*")) <= 1 for table in after)
    assert {row.rows_removed for row in store.remove_closed_clients("20200101").collect()} == {0}
    assert _contents(store) == after


def test_a_stopped_run_changes_nothing(store, monkeypatch):
    before, load, calls = _contents(store), catalog.load, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 4:
            raise KeyboardInterrupt
        load(*args)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(catalog, "load", stop)
        store.remove_closed_clients("20200101")
    assert _contents(store) == before
    assert {row.table_name: row.rows_removed for row in store.remove_closed_clients("20200101").collect()}[
        "ctp_investor"] == 3
