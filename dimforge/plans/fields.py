"""Field-level jobs over the staging tables.

Each job applies one building block of the dimension loads to a whole staging
table: stripping, code lengths and prefixes, parent codes, constants, business
dates, renaming, classification, priority merges, defaults, conditional fields
and code translation.  They are the checks a data team runs when a staging
feed changes, and each is one projection (plus, for the merges, the raw-key
join of the master with its override source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.hierarchy import parent_code
from dimforge.functions.text import classify, code_length, code_prefix, equals_then, first_non_null, pick, strip
from dimforge.functions.translate import CodeBook
from dimforge.operators.assemble import Side, assemble
from dimforge.plans.branch import BRANCH_SOURCE, BRANCH_TYPE, business_date
from dimforge.plans.client import (CODE_SYSTEM, DEFAULT_ASSET_MANAGE_TYPE, DEFAULT_CLIENT_MODE,
                                   DEFAULT_GROUP_ID, DEFAULT_OPEN_DATE, DOMAIN_PREFIX,
                                   ORGANISATION_ID_TYPE)
from dimforge.sources.staging import Staging, read_staging


def master_with_override(staging: Staging) -> DataFrame:
    """Each master row paired with every override row of equal raw id, or with none."""
    return assemble(staging["ctp_investor"], "investorid",
                    [Side("c", staging["cap_investor"], "investorid")])


def trim_columns(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Master names, mobiles and provinces with U+0020 stripped at both ends."""
    m = read_staging(spark, staging_dir, "ctp_investor")
    return m.select("investorid", strip("investorname").alias("investorname"),
                    strip("mobile").alias("mobile"), strip("province").alias("province"))


TRIM_COLUMNS_SQL = """
SELECT investorid, trim(investorname, ' ') AS investorname, trim(mobile, ' ') AS mobile,
       trim(province, ' ') AS province
FROM ctp_investor
"""


def code_length_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Characters of every stripped branch code."""
    d = read_staging(spark, staging_dir, "department")
    return d.select("departmentid", code_length("departmentid").alias("code_length"))


CODE_LENGTH_SQL = """
SELECT departmentid, CAST(length(trim(departmentid, ' ')) AS INTEGER) AS code_length FROM department
"""


def code_prefixes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The 2-, 4- and 6-character prefixes of every stripped branch code."""
    d = read_staging(spark, staging_dir, "department")
    return d.select("departmentid", *[code_prefix("departmentid", n).alias(f"prefix{n}")
                                      for n in (2, 4, 6)])


CODE_PREFIX_SQL = """
SELECT departmentid, substring(trim(departmentid, ' '), 1, 2) AS prefix2,
       substring(trim(departmentid, ' '), 1, 4) AS prefix4,
       substring(trim(departmentid, ' '), 1, 6) AS prefix6
FROM department
"""


def parent_codes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every department code with its derived parent code."""
    d = read_staging(spark, staging_dir, "department")
    return d.select("departmentid", parent_code("departmentid").alias("up_branch_no"))


PARENT_CODE_SQL = """
SELECT departmentid,
       CASE WHEN trim(departmentid, ' ') = 'FU' THEN '00'
            WHEN length(trim(departmentid, ' ')) = 2 THEN 'FU'
            WHEN length(trim(departmentid, ' ')) = 4 THEN substring(trim(departmentid, ' '), 1, 2)
            WHEN length(trim(departmentid, ' ')) = 6 THEN substring(trim(departmentid, ' '), 1, 4)
            ELSE substring(trim(departmentid, ' '), 1, 6) END AS up_branch_no
FROM department
"""


def constant_columns(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every department row tagged with the branch type and source codes."""
    d = read_staging(spark, staging_dir, "department")
    return d.select("departmentid", F.lit(BRANCH_TYPE).alias("branch_type"),
                    F.lit(BRANCH_SOURCE).alias("data_source"))


CONSTANT_COLUMNS_SQL = "SELECT departmentid, '0' AS branch_type, '00' AS data_source FROM department"


def stamp_business_date(spark: SparkSession, staging_dir: str, ds_date: str | None = "20261231") -> DataFrame:
    """Every department row stamped with the run's business date (NULL when absent)."""
    d = read_staging(spark, staging_dir, "department")
    return d.select("departmentid", business_date(ds_date).alias("ds_date"))


STAMP_BUSINESS_DATE_SQL = "SELECT departmentid, '20261231' AS ds_date FROM department"


def project_rename(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Master columns under warehouse names; one column may feed two outputs."""
    m = read_staging(spark, staging_dir, "ctp_investor")
    return m.select(F.col("investorid").alias("client_id"), F.col("investorid").alias("client_no"),
                    F.col("departmentid").alias("branch_id"),
                    F.col("investorname").alias("client_name"),
                    F.col("opendate").alias("open_date"))


PROJECT_RENAME_SQL = """
SELECT investorid AS client_id, investorid AS client_no, departmentid AS branch_id,
       investorname AS client_name, opendate AS open_date
FROM ctp_investor
"""

# Identity document types and the client kind each one stands for.
ID_KINDS = [("0", "org"), ("1", "person")]


def id_kinds(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Clients classified by stripped document type; NULL and others give 'other'."""
    m = read_staging(spark, staging_dir, "ctp_investor")
    return m.select("investorid", classify(strip("identifiedcardtype"), ID_KINDS, "other").alias("id_kind"))


CASE_WHEN_SQL = """
SELECT investorid,
       CASE WHEN trim(identifiedcardtype, ' ') = '0' THEN 'org'
            WHEN trim(identifiedcardtype, ' ') = '1' THEN 'person'
            ELSE 'other' END AS id_kind
FROM ctp_investor
"""


def first_non_null_values(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Unstripped first non-NULL nationality and sex over override and master."""
    j = master_with_override(Staging(spark, staging_dir))
    return j.select(strip("m_investorid").alias("client_id"),
                    first_non_null("c_nationality", "m_national", "m_country").alias("nationality_raw"),
                    first_non_null("c_sex", "m_sex").alias("sex_raw"))


_PAIRS_SQL = "FROM ctp_investor m LEFT JOIN cap_investor c ON c.investorid = m.investorid"

FIRST_NON_NULL_SQL = f"""
SELECT trim(m.investorid, ' ') AS client_id,
       coalesce(c.nationality, m.national, m.country) AS nationality_raw,
       coalesce(c.sex, m.sex) AS sex_raw
{_PAIRS_SQL}
"""


def default_fill(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Opening date, group and client mode, with constants when every source is NULL."""
    j = master_with_override(Staging(spark, staging_dir))
    return j.select(strip("m_investorid").alias("client_id"),
                    pick("c_opendate", "m_opendate", default=DEFAULT_OPEN_DATE).alias("open_date"),
                    pick("m_investorgroupid", default=DEFAULT_GROUP_ID).alias("group_id"),
                    pick("c_clientmode", "m_clientmode", default=DEFAULT_CLIENT_MODE).alias("clientmode"))


DEFAULT_FILL_SQL = f"""
SELECT trim(m.investorid, ' ') AS client_id,
       coalesce(trim(c.opendate, ' '), trim(m.opendate, ' '), '20010101') AS open_date,
       coalesce(trim(m.investorgroupid, ' '), '0') AS group_id,
       coalesce(trim(c.clientmode, ' '), trim(m.clientmode, ' '), '0') AS clientmode
{_PAIRS_SQL}
"""


def conditional_field(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Organisation code: the document number for organisations, else ''."""
    j = master_with_override(Staging(spark, staging_dir))
    return j.select(strip("m_investorid").alias("client_id"),
                    equals_then(pick("c_identifiedcardtype", "m_identifiedcardtype"),
                                ORGANISATION_ID_TYPE,
                                pick("c_identifiedcardno", "m_identifiedcardno")).alias("org_code"))


CONDITIONAL_FIELD_SQL = f"""
SELECT trim(m.investorid, ' ') AS client_id,
       CASE WHEN coalesce(trim(c.identifiedcardtype, ' '), trim(m.identifiedcardtype, ' ')) = '0'
            THEN coalesce(trim(c.identifiedcardno, ' '), trim(m.identifiedcardno, ' '))
            ELSE '' END AS org_code
{_PAIRS_SQL}
"""


def priority_merge(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Name, mobile and email: first non-NULL stripped value, override first."""
    j = master_with_override(Staging(spark, staging_dir))
    return j.select(strip("m_investorid").alias("client_id"),
                    pick("c_investorname", "m_investorname").alias("client_name"),
                    pick("c_mobile", "m_mobile").alias("mobile"),
                    pick("c_email", "m_email").alias("email"))


PRIORITY_MERGE_SQL = f"""
SELECT trim(m.investorid, ' ') AS client_id,
       coalesce(trim(c.investorname, ' '), trim(m.investorname, ' ')) AS client_name,
       coalesce(trim(c.mobile, ' '), trim(m.mobile, ' ')) AS mobile,
       coalesce(trim(c.email, ' '), trim(m.email, ' ')) AS email
{_PAIRS_SQL}
"""


def translate_codes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Province names and warehouse document types of every master row."""
    staging = Staging(spark, staging_dir)
    book = CodeBook(staging["code_book"])
    m = staging["ctp_investor"].select("investorid", "province", "identifiedcardtype")
    out = book.translate(m, [
        ("province_name", F.col("province"), CODE_SYSTEM, DOMAIN_PREFIX + "province_cn"),
        ("id_type", F.col("identifiedcardtype"), CODE_SYSTEM, DOMAIN_PREFIX + "id_type"),
    ])
    return out.select("investorid", "province", "province_name", "id_type")


TRANSLATE_CODES_SQL = """
WITH book AS (SELECT DISTINCT system, domain, code, value FROM code_book)
SELECT m.investorid, m.province, coalesce(p.value, m.province) AS province_name,
       coalesce(t.value, m.identifiedcardtype) AS id_type
FROM ctp_investor m
LEFT JOIN book p ON p.system = 'SQ63' AND p.domain = 'ct_ck.province_cn' AND p.code = m.province
LEFT JOIN book t ON t.system = 'SQ63' AND t.domain = 'ct_ck.id_type' AND t.code = m.identifiedcardtype
"""

# SQL text run by the SQL form of translation; the function is registered by name.
CITY_NAMES_QUERY = """
SELECT investorid, city, translate_code('SQ63', 'ct_ck.city_cn', city) AS city_name
FROM ctp_investor
"""


def translate_codes_sql(spark: SparkSession, staging_dir: str) -> DataFrame:
    """City names through the translation function called by name from SQL text."""
    staging = Staging(spark, staging_dir)
    CodeBook(staging["code_book"]).register_sql_function(spark, "translate_code")
    staging.register_views(["ctp_investor"])
    return spark.sql(CITY_NAMES_QUERY)


TRANSLATE_CODES_SQL_SQL = """
WITH book AS (SELECT DISTINCT system, domain, code, value FROM code_book)
SELECT m.investorid, m.city, coalesce(b.value, m.city) AS city_name
FROM ctp_investor m
LEFT JOIN book b ON b.system = 'SQ63' AND b.domain = 'ct_ck.city_cn' AND b.code = m.city
"""


def merge_then_translate(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Unstripped merge (default first), then one translation, for three code fields."""
    staging = Staging(spark, staging_dir)
    book = CodeBook(staging["code_book"])
    j = master_with_override(staging).select(
        strip("m_investorid").alias("client_id"),
        first_non_null("c_assetmgrclienttype", "m_assetmgrclienttype",
                       default=DEFAULT_ASSET_MANAGE_TYPE).alias("raw_assetmanagetype"),
        first_non_null("c_isactive", "m_isactive").alias("raw_isactive"),
        first_non_null("c_province", "m_province").alias("raw_addr_province"))
    out = book.translate(j, [
        ("assetmanagetype", F.col("raw_assetmanagetype"), CODE_SYSTEM, DOMAIN_PREFIX + "assetmanagetype"),
        ("isactive", F.col("raw_isactive"), CODE_SYSTEM, DOMAIN_PREFIX + "isactive"),
        ("addr_province", F.col("raw_addr_province"), CODE_SYSTEM, DOMAIN_PREFIX + "province_cn"),
    ])
    return out.select("client_id", "assetmanagetype", "isactive", "addr_province")


MERGE_THEN_TRANSLATE_SQL = f"""
WITH book AS (SELECT DISTINCT system, domain, code, value FROM code_book),
p AS (SELECT trim(m.investorid, ' ') AS client_id,
             coalesce(c.assetmgrclienttype, m.assetmgrclienttype, '1') AS a,
             coalesce(c.isactive, m.isactive) AS i,
             coalesce(c.province, m.province) AS p
      {_PAIRS_SQL})
SELECT client_id, coalesce(b1.value, a) AS assetmanagetype, coalesce(b2.value, i) AS isactive,
       coalesce(b3.value, p) AS addr_province
FROM p
LEFT JOIN book b1 ON b1.system = 'SQ63' AND b1.domain = 'ct_ck.assetmanagetype' AND b1.code = a
LEFT JOIN book b2 ON b2.system = 'SQ63' AND b2.domain = 'ct_ck.isactive' AND b2.code = i
LEFT JOIN book b3 ON b3.system = 'SQ63' AND b3.domain = 'ct_ck.province_cn' AND b3.code = p
"""
