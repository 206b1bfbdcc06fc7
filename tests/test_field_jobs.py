"""Field and join jobs against their DuckDB forms, on clean and on odd tables."""

import pytest

from dimforge.plans import fields, joins

JOBS = [
    (fields.trim_columns, fields.TRIM_COLUMNS_SQL),
    (fields.code_length_report, fields.CODE_LENGTH_SQL),
    (fields.code_prefixes, fields.CODE_PREFIX_SQL),
    (fields.parent_codes, fields.PARENT_CODE_SQL),
    (fields.constant_columns, fields.CONSTANT_COLUMNS_SQL),
    (fields.stamp_business_date, fields.STAMP_BUSINESS_DATE_SQL),
    (fields.project_rename, fields.PROJECT_RENAME_SQL),
    (fields.id_kinds, fields.CASE_WHEN_SQL),
    (fields.first_non_null_values, fields.FIRST_NON_NULL_SQL),
    (fields.default_fill, fields.DEFAULT_FILL_SQL),
    (fields.conditional_field, fields.CONDITIONAL_FIELD_SQL),
    (fields.priority_merge, fields.PRIORITY_MERGE_SQL),
    (fields.translate_codes, fields.TRANSLATE_CODES_SQL),
    (fields.translate_codes_sql, fields.TRANSLATE_CODES_SQL_SQL),
    (fields.merge_then_translate, fields.MERGE_THEN_TRANSLATE_SQL),
    (joins.join_optional, joins.JOIN_OPTIONAL_SQL),
    (joins.join_required, joins.JOIN_REQUIRED_SQL),
    (joins.join_cleaned_side, joins.JOIN_CLEANED_SIDE_SQL),
    (joins.assemble_entity, joins.ASSEMBLE_ENTITY_SQL),
    (joins.filter_with_default, joins.FILTER_WITH_DEFAULT_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, matches_sql, job, sql, tables):
    tables_dir = f"{data_dir}/{tables}"
    matches_sql(job(spark, tables_dir), sql, tables_dir)
