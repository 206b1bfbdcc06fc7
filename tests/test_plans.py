"""Plan shapes: no Python on executors, no Cartesian products, pruned and filtered scans."""

import pytest

from dimforge.functions.translate import CodeBook
from dimforge.plans import audits, client, fields, history, reports
from dimforge.sources.staging import Staging


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [fields.translate_codes, fields.translate_codes_sql, fields.merge_then_translate, audits.client_fanout_report,
        audits.duplicate_key_report, audits.source_disagreement_report, reports.clients_per_branch,
        reports.client_audit_sample, history.client_latest_capture, history.client_snapshot_diff]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_cartesian(spark, small_dir, job):
    plan = physical(job(spark, small_dir))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in plan


@pytest.mark.parametrize("max_map_entries", [0, 64])
def test_client_master_shuffles_each_input_once(spark, small_dir, max_map_entries):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        staging = Staging(spark, small_dir)
        book = CodeBook(staging["code_book"], max_map_entries=max_map_entries)
        plan = physical(client.client_master_rows(staging, book))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # six staging inputs on the client key, plus the code book's de-duplication
    assert len(keyed) == 7
    assert plan.count("SortMergeJoin") == 5
    lines = plan.splitlines()
    built = [line for line in lines if "BroadcastExchange" in line and "ReusedExchange" not in line]
    reused = [line for line in lines if "ReusedExchange" in line]
    # one join for each translated field whose domain has more entries than a map may hold
    joined = sum(book.domains.get((client.CODE_SYSTEM, client.DOMAIN_PREFIX + domain), 0) > max_map_entries
                 for _, _, domain in client._code_fields())
    assert len(built) == 1 and len(reused) == joined - 1
    assert joined == 1 or not max_map_entries


def test_scans_read_only_the_columns_used(spark, small_dir):
    staging = Staging(spark, small_dir)
    plan = physical(client.client_master_rows(staging, CodeBook(staging["code_book"])))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    ex = [s for s in scans if "investor_ex.parquet" in s][0]
    assert "ReadSchema: struct<investorid:string,idcardaddress:string>" in ex
    accounts = [s for s in scans if "trading_account.parquet" in s][0]
    assert "brokerid" not in accounts.split("ReadSchema")[1] and "ods_load_ts" not in accounts.split("ReadSchema")[1]


def test_code_book_filters_reach_the_scan(spark, small_dir):
    plan = physical(fields.translate_codes_sql(spark, small_dir))
    assert "PushedFilters: [IsNotNull(system), IsNotNull(domain), EqualTo(system,SQ63)" in plan


def test_salted_assembly_still_shuffles_each_input_once(spark, small_dir):
    from dimforge.operators.assemble import assemble

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        master, sides = client.client_sources(Staging(spark, small_dir))
        plan = physical(assemble(master, "investorid", sides, hot_key_rows=2, salt_buckets=4))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    keyed = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(keyed) == 6
    assert all("m__salt" in line or "__salt" in line for line in keyed)
    assert plan.count("SortMergeJoin") == 5
