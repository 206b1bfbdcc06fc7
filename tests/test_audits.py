"""Audit jobs against their DuckDB forms, on clean and on odd tables."""

import math
from collections import Counter

import pytest

from dimforge.functions.text import PROFILE_WHITESPACE
from dimforge.plans import audits
from dimforge.session import fresh_path
from dimforge.sources.staging import MissingColumnsError, read_staging
from tests.compare import spark_rows

JOBS = [
    (audits.duplicate_key_report, audits.DUPLICATE_KEY_REPORT_SQL),
    (audits.key_whitespace_audit, audits.KEY_WHITESPACE_AUDIT_SQL),
    (audits.staging_null_profile, audits.STAGING_NULL_PROFILE_SQL),
    (audits.staging_exact_repeats, audits.STAGING_EXACT_REPEATS_SQL),
    (audits.clients_without_status, audits.CLIENTS_WITHOUT_STATUS_SQL),
    (audits.override_only_clients, audits.OVERRIDE_ONLY_CLIENTS_SQL),
    (audits.side_table_orphans, audits.SIDE_TABLE_ORPHANS_SQL),
    (audits.null_key_quarantine, audits.NULL_KEY_QUARANTINE_SQL),
    (audits.master_row_validation, audits.MASTER_ROW_VALIDATION_SQL),
    (audits.client_fanout_report, audits.CLIENT_FANOUT_REPORT_SQL),
    (audits.multi_currency_clients, audits.MULTI_CURRENCY_CLIENTS_SQL),
    (audits.account_currency_profile, audits.ACCOUNT_CURRENCY_PROFILE_SQL),
    (audits.untranslated_code_report, audits.UNTRANSLATED_CODE_REPORT_SQL),
    (audits.code_book_chains, audits.CODE_BOOK_CHAINS_SQL),
    (audits.source_disagreement_report, audits.SOURCE_DISAGREEMENT_REPORT_SQL),
    (audits.null_key_recovery, audits.NULL_KEY_RECOVERY_SQL),
    (audits.shared_contact_clients, audits.SHARED_CONTACT_CLIENTS_SQL),
    (audits.shared_id_document_clients, audits.SHARED_ID_DOCUMENT_CLIENTS_SQL),
    (audits.client_id_spellings, audits.CLIENT_ID_SPELLINGS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, data_dir, matches_sql, job, sql, tables):
    tables_dir = f"{data_dir}/{tables}"
    matches_sql(job(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("job,table,passed,bad", [
    (audits.null_key_quarantine, "cap_investor", "usable_overrides", "unusable_overrides"),
    (audits.master_row_validation, "ctp_investor", "valid_master_rows", "invalid_master_rows"),
])
def test_quarantined_and_passed_rows_are_the_whole_table(spark, data_dir, job, table, passed, bad):
    rows = job(spark, f"{data_dir}/odd")
    both = spark.table(passed).union(spark.table(bad).drop("reason"))
    assert spark_rows(both) == spark_rows(read_staging(spark, f"{data_dir}/odd", table))
    assert spark_rows(spark.table(f"{bad}_counts")) == spark_rows(rows.groupBy("reason").count())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_missing_field_patterns_match_brute_force(spark, data_dir, tables):
    rows = read_staging(spark, f"{data_dir}/{tables}", "ctp_investor").drop("ods_load_ts").collect()
    lacking = Counter(frozenset(field for field, value in row.asDict().items() if not (value or "").strip(PROFILE_WHITESPACE))
                      for row in rows)

    def support(fields):
        return sum(n for missing, n in lacking.items() if fields <= missing)

    single = {field: support({field}) for field in rows[0].asDict()}
    level = {frozenset([field]) for field, n in single.items() if 20 * n >= len(rows)}
    want = {}
    while level:
        level = {small | {field} for small in level for field in single if field not in small and 20 * single[field] >= len(rows)}
        level = {fields for fields in level if 20 * support(fields) >= len(rows)}
        want |= {",".join(sorted(fields)): (support(fields), len(rows) * math.prod(single[f] / len(rows) for f in fields))
                 for fields in level}
    found = {row.fields: (row.rows, row.expected_rows) for row in
             audits.missing_field_patterns(spark, f"{data_dir}/{tables}").collect()}
    assert want and found.keys() == want.keys()
    assert all(found[key][0] == n and found[key][1] == pytest.approx(expected) for key, (n, expected) in want.items())


@pytest.mark.parametrize("job, table, column", [
    (audits.null_key_quarantine, "cap_investor", "investorid"), (audits.master_row_validation, "ctp_investor", "opendate"),
])
def test_a_missing_column_stops_the_quarantine(spark, small_dir, job, table, column):
    folder = fresh_path(spark, "without-a-column")
    spark.read.parquet(f"{small_dir}/{table}.parquet").drop(column).write.parquet(f"{folder}/{table}.parquet")
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, folder)
