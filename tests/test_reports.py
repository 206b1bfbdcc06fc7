"""Client master reports against their DuckDB forms, and the audit sample's properties."""

import pytest
from pyspark.sql import functions as F

from dimforge.plans import reports

JOBS = [
    (reports.clients_per_branch, reports.CLIENTS_PER_BRANCH_SQL),
    (reports.clients_per_province, reports.CLIENTS_PER_PROVINCE_SQL),
    (reports.new_clients_by_month, reports.NEW_CLIENTS_BY_MONTH_SQL),
    (reports.top_branches_by_clients, reports.TOP_BRANCHES_BY_CLIENTS_SQL),
    (reports.frozen_clients_by_branch, reports.FROZEN_CLIENTS_BY_BRANCH_SQL),
    (reports.client_master_profile, reports.CLIENT_MASTER_PROFILE_SQL),
    (reports.branch_client_join, reports.BRANCH_CLIENT_JOIN_SQL),
    (reports.clients_by_branch_level, reports.CLIENTS_BY_BRANCH_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_dir, matches_sql, job, sql, tables):
    tables_dir = f"{data_dir}/{tables}"
    matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_sample_sizes_and_rows(spark, data_dir, tables):
    tables_dir = f"{data_dir}/{tables}"
    rows = reports.client_rows(spark, tables_dir).where(F.col("client_id").isNotNull())
    exact = {(r.branch_id, r.client_id): r["count"] for r in rows.groupBy("branch_id", "client_id").count().collect()}
    per_branch = {}
    for b, _ in exact:
        per_branch[b] = per_branch.get(b, 0) + 1
    sample = reports.client_audit_sample(spark, tables_dir).collect()
    got = {}
    for r in sample:
        assert exact[(r.branch_id, r.client_id)] == r.rows
        got[r.branch_id] = got.get(r.branch_id, 0) + 1
    assert len({(r.branch_id, r.client_id) for r in sample}) == len(sample)
    want = {b: max(1, int(n / 100 + 0.5)) for b, n in per_branch.items()}
    assert got == want
    other = reports.client_audit_sample(spark, tables_dir, seed=99).collect()
    assert len(other) == len(sample)
