"""Audit jobs run before and after the dimension loads.

They explain, in numbers, what the client master will do with the staging
data: which keys repeat and multiply rows, which keys carry stray white space
and miss the raw-key joins, which masters are dropped for lack of status,
which override or side rows never reach the master, how currencies and codes
pass through, and where the back-office copy disagrees with the master.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import PROFILE_WHITESPACE, bare, is_eight_digit_date, strip
from dimforge.functions.translate import CodeBook
from dimforge.operators.assemble import Side, assemble
from dimforge.operators.quality import (OTHER_WHITESPACE, column_profile, count_if, exact_repeats, flag_exists,
                                        key_whitespace, repeated_keys, sorted_distinct, union_all)
from dimforge.plans.branch import ensure_target
from dimforge.plans.client import CLIENT_MASTER_SQL, CODE_SYSTEM, DOMAIN_PREFIX, client_master_rows, client_sources
from dimforge.plans.fields import master_with_override
from dimforge.session import fresh_path, work_root
from dimforge.sources import catalog
from dimforge.sources.staging import (CLIENT_TABLES, KEY_COLUMNS, SHARED_CLIENT_COLUMNS, STAGING_COLUMNS,
                                      Staging, require_columns)

AUDITED_TABLES = CLIENT_TABLES + ["department"]


def duplicate_key_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Stripped keys held by two or more rows in each staging table."""
    staging = Staging(spark, staging_dir)
    return union_all([
        repeated_keys(staging[t], strip(KEY_COLUMNS[t])).select(F.lit(t).alias("table_name"), "*")
        for t in AUDITED_TABLES
    ])


def _union_sql(template: str) -> str:
    return "\nUNION ALL\n".join(template.format(table=t, key=KEY_COLUMNS[t]) for t in AUDITED_TABLES)


DUPLICATE_KEY_REPORT_SQL = _union_sql("""
SELECT '{table}' AS table_name, trim({key}, ' ') AS key, count(*) AS rows,
       count(DISTINCT x) AS distinct_rows
FROM (SELECT {key}, x FROM {table} x) WHERE trim({key}, ' ') IS NOT NULL
GROUP BY trim({key}, ' ') HAVING count(*) >= 2""")


def key_whitespace_audit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per staging table: NULL, space-padded, otherwise padded and blank keys."""
    staging = Staging(spark, staging_dir)
    return union_all([
        key_whitespace(staging[t], KEY_COLUMNS[t]).select(F.lit(t).alias("table_name"), "*")
        for t in AUDITED_TABLES
    ])


def staging_null_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """NULL, blank, padded and distinct counts of every string staging column."""
    staging = Staging(spark, staging_dir)
    frames = []
    for t in AUDITED_TABLES:
        df = staging[t]
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        frames.append(column_profile(df, cols).select(F.lit(t).alias("table_name"), "*"))
    return union_all(frames)


def staging_exact_repeats(spark: SparkSession, staging_dir: str,
                          dedup_root: str | None = None) -> DataFrame:
    """Whole rows stored more than once in the client staging tables.

    The deduplicated tables (one copy of every row) are written next to the
    report, under ``dedup_root`` or a fresh folder of the work root.
    """
    staging = Staging(spark, staging_dir)
    root = dedup_root or fresh_path(spark, "dedup")
    frames = []
    for t in ["ctp_investor", "cap_investor"]:
        staging[t].distinct().write.mode("errorifexists").parquet(f"{root}/{t}.parquet")
        frames.append(exact_repeats(staging[t]).select(
            F.lit(t).alias("table_name"), "ods_load_ts", "investorid", "copies"))
    return union_all(frames)


STAGING_EXACT_REPEATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, ods_load_ts, investorid, copies
FROM (SELECT x, any_value(ods_load_ts) AS ods_load_ts, any_value(investorid) AS investorid,
             count(*) AS copies
      FROM (SELECT x.*, x FROM {t} x) GROUP BY x HAVING count(*) >= 2)""" for t in ["ctp_investor", "cap_investor"])


def clients_without_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Master rows that the client master drops: no status row has their raw id."""
    staging = Staging(spark, staging_dir)
    m, s, c = staging["ctp_investor"], staging["investor_property"], staging["cap_investor"]
    dropped = m.join(s.select("investorid").distinct(), "investorid", "left_anti") \
               .select("investorid", F.col("ods_load_ts").alias("m_load_ts"))
    dropped = flag_exists(dropped, strip("investorid"), s, strip("investorid"), "status_under_stripped_id")
    dropped = flag_exists(dropped, F.col("investorid"), c.where(F.col("freezestatus").isNotNull()),
                          F.col("investorid"), "cap_has_status")
    return dropped


CLIENTS_WITHOUT_STATUS_SQL = """
SELECT m.investorid, m.ods_load_ts AS m_load_ts,
       EXISTS (SELECT 1 FROM investor_property s WHERE trim(s.investorid, ' ') = trim(m.investorid, ' '))
         AS status_under_stripped_id,
       EXISTS (SELECT 1 FROM cap_investor c WHERE c.investorid = m.investorid AND c.freezestatus IS NOT NULL)
         AS cap_has_status
FROM ctp_investor m
WHERE NOT EXISTS (SELECT 1 FROM investor_property s WHERE s.investorid = m.investorid)
"""


def override_only_clients(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Override ids the master lacks, so the client master never emits them."""
    staging = Staging(spark, staging_dir)
    m, c = staging["ctp_investor"], staging["cap_investor"]
    only = (c.where(F.col("investorid").isNotNull())
              .groupBy("investorid").agg(F.count(F.lit(1)).alias("cap_rows"))
              .join(m.select("investorid").distinct(), "investorid", "left_anti"))
    return flag_exists(only, strip("investorid"), m, strip("investorid"), "in_master_stripped")


OVERRIDE_ONLY_CLIENTS_SQL = """
SELECT c.investorid, count(*) AS cap_rows,
       EXISTS (SELECT 1 FROM ctp_investor m WHERE trim(m.investorid, ' ') = trim(c.investorid, ' '))
         AS in_master_stripped
FROM cap_investor c
WHERE c.investorid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ctp_investor m WHERE m.investorid = c.investorid)
GROUP BY c.investorid
"""

SIDE_TABLES = ["investor_ex", "investor_edu", "trading_account"]


def side_table_orphans(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Side rows whose stripped key matches no raw master id."""
    staging = Staging(spark, staging_dir)
    master_ids = staging["ctp_investor"].select(F.col("investorid").alias("key")).distinct()
    return union_all([
        staging[t].select(strip(KEY_COLUMNS[t]).alias("key")).where(F.col("key").isNotNull())
                  .groupBy("key").agg(F.count(F.lit(1)).alias("rows"))
                  .join(master_ids, "key", "left_anti")
                  .select(F.lit(t).alias("table_name"), "key", "rows")
        for t in SIDE_TABLES
    ])


SIDE_TABLE_ORPHANS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, trim({KEY_COLUMNS[t]}, ' ') AS key, count(*) AS rows
FROM {t}
WHERE trim({KEY_COLUMNS[t]}, ' ') IS NOT NULL
  AND trim({KEY_COLUMNS[t]}, ' ') NOT IN (SELECT investorid FROM ctp_investor)
GROUP BY 2""" for t in SIDE_TABLES)


def divert(checked: DataFrame, passed: str, quarantine: str) -> DataFrame:
    """Write the rows without a ``reason`` to table ``passed``, the others to ``quarantine``.

    Both tables are replaced, so a rerun repeats nothing.  A third table,
    ``<quarantine>_counts``, tells how many rows have each reason.  Returns the
    quarantined rows.
    """
    spark = checked.sparkSession
    reason = F.col("reason")

    def replace(table: str, rows: DataFrame) -> DataFrame:
        ensure_target(spark, table, rows.schema)
        catalog.replace_atomically(rows, table, f"{work_root(spark)}/versions/{table}")
        return spark.table(table)

    replace(passed, checked.where(reason.isNull()).drop("reason"))
    bad = replace(quarantine, checked.where(reason.isNotNull()))
    replace(f"{quarantine}_counts", bad.groupBy("reason").agg(F.count("*").alias("rows")))
    return bad


def check_override_keys(overrides: DataFrame) -> DataFrame:
    """Override rows with the ``reason`` why their client id can't be used, NULL if it can."""
    return overrides.withColumn("reason", F.when(F.col("investorid").isNull(), "null_key")
                                           .when(strip("investorid") == "", "blank_key"))


def null_key_quarantine(spark: SparkSession, staging_dir: str, passed: str = "usable_overrides",
                        quarantine: str = "unusable_overrides") -> DataFrame:
    """Keep override rows without a client id from later merges, which read table ``passed``."""
    require_columns(spark, staging_dir, ["cap_investor"])
    bad = divert(check_override_keys(Staging(spark, staging_dir)["cap_investor"]), passed, quarantine)
    return bad.select("investorid", "investorname", "identifiedcardno", "mobile", "ods_load_ts", "reason")


NULL_KEY_QUARANTINE_SQL = """
SELECT investorid, investorname, identifiedcardno, mobile, ods_load_ts,
       CASE WHEN investorid IS NULL THEN 'null_key' ELSE 'blank_key' END AS reason
FROM cap_investor WHERE investorid IS NULL OR trim(investorid, ' ') = ''
"""


def validate_master_rows(m: DataFrame) -> DataFrame:
    """Master rows with the first check they fail (``reason``), NULL when valid."""
    open_date = strip("opendate")
    reason = (F.when(strip("investorid") == "", "blank_id")
               .when(open_date.isNotNull() & (open_date != "") & ~is_eight_digit_date(open_date),
                     "bad_open_date"))
    return m.withColumn("reason", reason)


def master_row_validation(spark: SparkSession, staging_dir: str, passed: str = "valid_master_rows",
                          quarantine: str = "invalid_master_rows") -> DataFrame:
    """Keep unusable master captures from the client load, which reads table ``passed``."""
    require_columns(spark, staging_dir, ["ctp_investor"])
    bad = divert(validate_master_rows(Staging(spark, staging_dir)["ctp_investor"]), passed, quarantine)
    return bad.select("investorid", "opendate", "ods_load_ts", "reason")


MASTER_ROW_VALIDATION_SQL = """
SELECT * FROM (
  SELECT investorid, opendate, ods_load_ts,
         CASE WHEN trim(investorid, ' ') = '' THEN 'blank_id'
              WHEN trim(opendate, ' ') IS NOT NULL AND trim(opendate, ' ') <> ''
                   AND NOT regexp_full_match(trim(opendate, ' '), '[0-9]{8}') THEN 'bad_open_date'
         END AS reason
  FROM ctp_investor) WHERE reason IS NOT NULL
"""


def client_fanout_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Masters that yield more than one client master row, with each source's factor.

    Every source is counted per key first, so the report joins one row per
    key and source instead of the multiplied rows.
    """
    staging = Staging(spark, staging_dir)
    master, sides = client_sources(staging)
    names = {"c": "cap_rows", "s": "status_rows", "a": "address_rows", "t": "account_rows",
             "e": "education_rows"}
    out = master.groupBy("investorid").agg(F.count(F.lit(1)).alias("master_rows"))
    for side in sides:
        counts = (side.df.where(F.col(side.key).isNotNull())
                  .groupBy(F.col(side.key).alias("investorid"))
                  .agg(F.count(F.lit(1)).alias(names[side.name])))
        out = out.join(counts, "investorid", "left")
    out = out.fillna(0, subset=list(names.values()))
    total = F.col("master_rows") * F.col("status_rows")
    for n in ["cap_rows", "address_rows", "account_rows", "education_rows"]:
        total = total * F.greatest(F.lit(1).cast("bigint"), F.col(n))
    return (out.withColumn("output_rows", total)
               .where(F.col("output_rows") > 1)
               .select("investorid", "master_rows", "cap_rows", "status_rows", "address_rows",
                       "account_rows", "education_rows", "output_rows"))


CLIENT_FANOUT_REPORT_SQL = """
WITH mm AS (SELECT investorid, count(*) AS n FROM ctp_investor GROUP BY 1),
cc AS (SELECT investorid, count(*) AS n FROM cap_investor GROUP BY 1),
ss AS (SELECT investorid, count(*) AS n FROM investor_property GROUP BY 1),
aa AS (SELECT trim(investorid, ' ') AS investorid, count(*) AS n FROM investor_ex GROUP BY 1),
tt AS (SELECT trim(accountid, ' ') AS investorid, count(*) AS n FROM trading_account
       WHERE coalesce(trim(currencyid, ' '), 'CNY') = 'CNY' GROUP BY 1),
ee AS (SELECT trim(investorid, ' ') AS investorid, count(*) AS n FROM investor_edu GROUP BY 1),
j AS (SELECT mm.investorid, mm.n AS master_rows, coalesce(cc.n, 0) AS cap_rows,
             coalesce(ss.n, 0) AS status_rows, coalesce(aa.n, 0) AS address_rows,
             coalesce(tt.n, 0) AS account_rows, coalesce(ee.n, 0) AS education_rows
      FROM mm LEFT JOIN cc USING (investorid) LEFT JOIN ss USING (investorid)
      LEFT JOIN aa USING (investorid) LEFT JOIN tt USING (investorid) LEFT JOIN ee USING (investorid))
SELECT *, master_rows * status_rows * greatest(1, cap_rows) * greatest(1, address_rows)
          * greatest(1, account_rows) * greatest(1, education_rows) AS output_rows
FROM j
WHERE master_rows * status_rows * greatest(1, cap_rows) * greatest(1, address_rows)
      * greatest(1, account_rows) * greatest(1, education_rows) > 1
"""

HOME_CURRENCY = "CNY"


def multi_currency_clients(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Clients with two or more accounts: their currencies and home-currency accounts."""
    t = Staging(spark, staging_dir)["trading_account"]
    cur = F.coalesce(strip("currencyid"), F.lit(HOME_CURRENCY))
    return (t.select(strip("accountid").alias("client_id"), cur.alias("currency"))
              .where(F.col("client_id") != "")
              .groupBy("client_id")
              .agg(F.count(F.lit(1)).alias("accounts"),
                   sorted_distinct(F.col("currency")).alias("currencies"),
                   count_if(F.col("currency") == HOME_CURRENCY).alias("cny_accounts"))
              .where(F.col("accounts") >= 2))


MULTI_CURRENCY_CLIENTS_SQL = """
SELECT client_id, count(*) AS accounts, list_sort(list_distinct(list(currency))) AS currencies,
       count(*) FILTER (WHERE currency = 'CNY') AS cny_accounts
FROM (SELECT trim(accountid, ' ') AS client_id, coalesce(trim(currencyid, ' '), 'CNY') AS currency
      FROM trading_account)
WHERE client_id <> ''
GROUP BY client_id HAVING count(*) >= 2
"""


def account_currency_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every stored currency value: accounts, whether the client master keeps it, its code."""
    staging = Staging(spark, staging_dir)
    book = CodeBook(staging["code_book"])
    counted = (staging["trading_account"].groupBy("currencyid")
               .agg(F.count(F.lit(1)).alias("accounts"))
               .withColumn("kept", F.coalesce(strip("currencyid"), F.lit(HOME_CURRENCY)) == HOME_CURRENCY))
    out = book.translate(counted, [("money_code", F.col("currencyid"), CODE_SYSTEM,
                                    DOMAIN_PREFIX + "money_type")])
    return out.select("currencyid", "accounts", "kept", "money_code")


ACCOUNT_CURRENCY_PROFILE_SQL = """
WITH book AS (SELECT DISTINCT system, domain, code, value FROM code_book)
SELECT t.currencyid, count(*) AS accounts,
       coalesce(trim(t.currencyid, ' '), 'CNY') = 'CNY' AS kept,
       coalesce(any_value(b.value), t.currencyid) AS money_code
FROM trading_account t
LEFT JOIN book b ON b.system = 'SQ63' AND b.domain = 'ct_ck.money_type' AND b.code = t.currencyid
GROUP BY t.currencyid
"""

# Translated client fields checked for codes the book does not know, with the
# master and override columns they merge.
UNTRANSLATED_DOMAINS = [
    ("isactive", "isactive"),
    ("id_type", "identifiedcardtype"),
    ("province_cn", "province"),
    ("city_cn", "city"),
]


def untranslated_code_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Merged codes that pass through untranslated, per domain, with their frequency."""
    staging = Staging(spark, staging_dir)
    book = CodeBook(staging["code_book"])
    pairs = master_with_override(staging)
    codes = pairs.select(F.explode(F.array(*[
        F.struct(F.lit(domain).alias("domain"), F.coalesce(f"c_{col}", f"m_{col}").alias("code"))
        for domain, col in UNTRANSLATED_DOMAINS])).alias("p")).select("p.domain", "p.code")
    counted = (codes.where(F.col("code").isNotNull())
               .groupBy("domain", "code").agg(F.count(F.lit(1)).alias("occurrences")))
    known = book.clean.where(F.col("system") == CODE_SYSTEM).select(
        F.col("domain").alias("book_domain"), F.col("code").alias("book_code"))
    known = F.broadcast(known) if book.broadcastable else known
    return counted.join(
        known,
        (F.concat(F.lit(DOMAIN_PREFIX), F.col("domain")) == F.col("book_domain"))
        & (F.col("code") == F.col("book_code")),
        "left_anti")


UNTRANSLATED_CODE_REPORT_SQL = """
WITH p AS (SELECT coalesce(c.isactive, m.isactive) AS isactive,
                  coalesce(c.identifiedcardtype, m.identifiedcardtype) AS id_type,
                  coalesce(c.province, m.province) AS province_cn,
                  coalesce(c.city, m.city) AS city_cn
           FROM ctp_investor m LEFT JOIN cap_investor c ON c.investorid = m.investorid),
u AS (SELECT 'isactive' AS domain, isactive AS code FROM p
      UNION ALL SELECT 'id_type', id_type FROM p
      UNION ALL SELECT 'province_cn', province_cn FROM p
      UNION ALL SELECT 'city_cn', city_cn FROM p)
SELECT domain, code, count(*) AS occurrences FROM u
WHERE code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM code_book b WHERE b.system = 'SQ63'
                  AND b.domain = 'ct_ck.' || u.domain AND b.code = u.code)
GROUP BY domain, code
"""


def code_book_chains(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Book entries whose value is itself a code of the same system and domain."""
    book = CodeBook(Staging(spark, staging_dir)["code_book"])
    first = book.clean.alias("e1")
    second = book.clean.select(F.col("system").alias("s2"), F.col("domain").alias("d2"),
                               F.col("code").alias("c2"), F.col("value").alias("second_value"))
    return (first.join(second, (F.col("system") == F.col("s2")) & (F.col("domain") == F.col("d2"))
                       & (F.col("value") == F.col("c2")))
                 .select("system", "domain", "code", "value", "second_value"))


CODE_BOOK_CHAINS_SQL = """
WITH b AS (SELECT DISTINCT system, domain, code, value FROM code_book)
SELECT b1.system, b1.domain, b1.code, b1.value, b2.value AS second_value
FROM b b1 JOIN b b2 ON b1.system = b2.system AND b1.domain = b2.domain AND b1.value = b2.code
"""


def source_disagreement_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per shared field: how often the override copy disagrees with the master.

    One aggregate over all matching pairs computes every field's counts in a
    single pass; the one-row result is then turned into one row per field.
    """
    staging = Staging(spark, staging_dir)
    pairs = assemble(staging["ctp_investor"], "investorid",
                     [Side("c", staging["cap_investor"], "investorid", required=True)])
    fields = [c for c in SHARED_CLIENT_COLUMNS if c != "investorid"]
    aggs = [F.count(F.lit(1)).alias("pairs")]
    for f in fields:
        m, c = strip(f"m_{f}"), strip(f"c_{f}")
        aggs += [count_if(m.isNotNull() & c.isNotNull()).alias(f"{f}__both"),
                 count_if(m.isNotNull() & c.isNotNull() & (m != c)).alias(f"{f}__differ"),
                 count_if((c == "") & m.isNotNull()).alias(f"{f}__blank")]
    wide = pairs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col("pairs").alias("pairs"),
                 F.col(f"{f}__both").alias("both_set"), F.col(f"{f}__differ").alias("differ"),
                 F.col(f"{f}__blank").alias("cap_blank"))
        for f in fields]))
    return wide.select(rows.alias("r")).select("r.*")


SOURCE_DISAGREEMENT_REPORT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{f}' AS column_name, count(*) AS pairs,
       count(*) FILTER (WHERE trim(m.{f}, ' ') IS NOT NULL AND trim(c.{f}, ' ') IS NOT NULL) AS both_set,
       count(*) FILTER (WHERE trim(m.{f}, ' ') <> trim(c.{f}, ' ')) AS differ,
       count(*) FILTER (WHERE trim(c.{f}, ' ') = '' AND m.{f} IS NOT NULL) AS cap_blank
FROM ctp_investor m JOIN cap_investor c ON c.investorid = m.investorid"""
    for f in SHARED_CLIENT_COLUMNS if f != "investorid")


def null_key_recovery(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Recover override rows without id through their identity document number.

    Master ids are first reduced to distinct ``(document, id)`` pairs and
    counted per document, so each override row joins one summary row.
    """
    staging = Staging(spark, staging_dir)
    m, c = staging["ctp_investor"], staging["cap_investor"]
    candidates = (m.select(strip("identifiedcardno").alias("identifiedcardno"), strip("investorid").alias("k"))
                   .where(F.col("identifiedcardno").isNotNull() & (F.col("k") != ""))
                   .distinct()
                   .groupBy("identifiedcardno")
                   .agg(F.count(F.lit(1)).alias("candidates"), F.min("k").alias("only_id")))
    lost = (c.where(F.col("investorid").isNull())
             .select(F.col("ods_load_ts").alias("c_load_ts"), strip("identifiedcardno").alias("identifiedcardno"))
             .where(F.col("identifiedcardno") != ""))
    return (lost.join(candidates, "identifiedcardno", "left")
                .select("c_load_ts", "identifiedcardno",
                        F.coalesce(F.col("candidates"), F.lit(0).cast("bigint")).alias("candidates"),
                        F.when(F.col("candidates") == 1, F.col("only_id")).alias("recovered_id")))


NULL_KEY_RECOVERY_SQL = """
WITH cand AS (SELECT n, count(*) AS candidates, min(k) AS only_id
              FROM (SELECT DISTINCT trim(identifiedcardno, ' ') AS n, trim(investorid, ' ') AS k
                    FROM ctp_investor
                    WHERE trim(identifiedcardno, ' ') IS NOT NULL AND trim(investorid, ' ') <> '')
              GROUP BY n)
SELECT c.ods_load_ts AS c_load_ts, trim(c.identifiedcardno, ' ') AS identifiedcardno,
       coalesce(cand.candidates, 0) AS candidates,
       CASE WHEN cand.candidates = 1 THEN cand.only_id END AS recovered_id
FROM cap_investor c LEFT JOIN cand ON cand.n = trim(c.identifiedcardno, ' ')
WHERE c.investorid IS NULL AND trim(c.identifiedcardno, ' ') <> ''
"""


def _client_links(spark: SparkSession, staging_dir: str, value_cols: list[tuple[str, str]]) -> DataFrame:
    staging = Staging(spark, staging_dir)
    frames = [staging[t].select(strip("investorid").alias("client_id"),
                                *[strip(src).alias(out) for src, out in value_cols])
              for t in ["ctp_investor", "cap_investor"]]
    return union_all(frames).where(F.col("client_id") != "").distinct()


def shared_contact_clients(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Mobile numbers used by two or more different client ids."""
    links = _client_links(spark, staging_dir, [("mobile", "mobile")]).where(F.col("mobile") != "")
    return (links.groupBy("mobile")
                 .agg(F.count(F.lit(1)).alias("clients"), F.array_sort(F.collect_list("client_id")).alias("client_ids"))
                 .where(F.col("clients") >= 2))


SHARED_CONTACT_CLIENTS_SQL = """
SELECT mobile, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM (SELECT DISTINCT trim(investorid, ' ') AS client_id, trim(mobile, ' ') AS mobile FROM ctp_investor
      UNION SELECT DISTINCT trim(investorid, ' '), trim(mobile, ' ') FROM cap_investor)
WHERE client_id <> '' AND mobile <> ''
GROUP BY mobile HAVING count(*) >= 2
"""


def shared_id_document_clients(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Identity documents registered under two or more different client ids."""
    links = _client_links(spark, staging_dir, [("identifiedcardtype", "id_type"),
                                               ("identifiedcardno", "id_no")]).where(F.col("id_no") != "")
    return (links.groupBy("id_type", "id_no")
                 .agg(F.count(F.lit(1)).alias("clients"), F.array_sort(F.collect_list("client_id")).alias("client_ids"))
                 .where(F.col("clients") >= 2))


SHARED_ID_DOCUMENT_CLIENTS_SQL = """
SELECT id_type, id_no, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM (SELECT DISTINCT trim(investorid, ' ') AS client_id, trim(identifiedcardtype, ' ') AS id_type,
             trim(identifiedcardno, ' ') AS id_no FROM ctp_investor
      UNION SELECT DISTINCT trim(investorid, ' '), trim(identifiedcardtype, ' '),
             trim(identifiedcardno, ' ') FROM cap_investor)
WHERE client_id <> '' AND id_no <> ''
GROUP BY id_type, id_no HAVING count(*) >= 2
"""


def key_padding_sql() -> str:
    other = f"[{OTHER_WHITESPACE}]"
    allws = f"[ {OTHER_WHITESPACE}]"
    return "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {k} IS NULL) AS null_keys,
       count(*) FILTER (WHERE trim({k}, ' ') <> {k}) AS space_padded,
       count(*) FILTER (WHERE regexp_matches({k}, '^{other}|{other}$')) AS other_padded,
       count(*) FILTER (WHERE regexp_full_match({k}, '{allws}*')) AS blank_keys
FROM {t}""" for t, k in ((t, KEY_COLUMNS[t]) for t in AUDITED_TABLES))


# DuckDB form of the key padding audit (the character classes list the Unicode
# white space characters other than U+0020).
KEY_WHITESPACE_AUDIT_SQL = key_padding_sql()


def _profile_sql() -> str:
    ws = PROFILE_WHITESPACE
    parts = []
    for t in AUDITED_TABLES:
        for col in STAGING_COLUMNS[t]:
            if col == "ods_load_ts":
                continue
            blank = f"length(trim({col}, '{ws}')) = 0"
            parts.append(f"""
SELECT '{t}' AS table_name, '{col}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {col} IS NULL) AS nulls,
       count(*) FILTER (WHERE {blank}) AS blanks,
       count(*) FILTER (WHERE NOT {blank} AND trim({col}, '{ws}') <> {col}) AS padded,
       count(DISTINCT {col}) AS distinct_values
FROM {t}""")
    return "\nUNION ALL\n".join(parts)


# DuckDB form of the column profile (blank and padding white space: space, tab,
# no-break space, ideographic space).
STAGING_NULL_PROFILE_SQL = _profile_sql()


def client_id_spellings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Client ids that the master stores under several raw spellings.

    The client master strips the id for ``client_id`` but joins on the raw id,
    so each spelling (``'0001'``, ``'0001 '``, ...) yields its own rows with the
    same ``client_id`` and only the spellings its sources share get their data.
    Per such client: the spellings sorted by code point, master rows, and
    client master rows.
    """
    staging = Staging(spark, staging_dir)
    m = staging["ctp_investor"].select(strip("investorid").alias("client_id"), F.col("investorid").alias("raw_id"))
    spellings = (m.where(F.col("client_id") != "")
                  .groupBy("client_id", "raw_id").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("client_id")
                  .agg(F.count(F.lit(1)).alias("spelling_count"),
                       F.array_sort(F.collect_list("raw_id")).alias("spellings"),
                       F.sum("n").cast("bigint").alias("master_rows"))
                  .where(F.col("spelling_count") >= 2))
    book = CodeBook(staging["code_book"])
    emitted = (client_master_rows(staging, book, ["client_id"]).groupBy("client_id")
               .agg(F.count(F.lit(1)).alias("client_master_rows")))
    return (spellings.join(emitted, "client_id", "left")
                     .select("client_id", "spellings", "master_rows",
                             F.coalesce("client_master_rows", F.lit(0).cast("bigint")).alias("client_master_rows")))


# DuckDB form of the spelling report, over the DuckDB form of the client master.
CLIENT_ID_SPELLINGS_SQL = ("WITH cm AS (" + CLIENT_MASTER_SQL + """),
s AS (SELECT trim(investorid, ' ') AS client_id, list_sort(list(DISTINCT investorid)) AS spellings,
             count(*) AS master_rows
      FROM ctp_investor WHERE trim(investorid, ' ') <> '' GROUP BY 1 HAVING count(DISTINCT investorid) >= 2)
SELECT s.client_id, s.spellings, s.master_rows,
       (SELECT count(*) FROM cm WHERE cm.client_id = s.client_id) AS client_master_rows
FROM s
""")


def missing_field_patterns(spark: SparkSession, staging_dir: str, min_percent: int = 5) -> DataFrame:
    """Sets of master fields that at least ``min_percent`` of the rows lack together.

    ``expected_rows`` is how many rows would lack all of them by chance; sets far
    above it have a common cause.  Frequent sets are grown from a tree of the
    rows' patterns, so no set without support is ever counted.
    """
    require_columns(spark, staging_dir, ["ctp_investor"])
    fields = [column for column in STAGING_COLUMNS["ctp_investor"] if column != "ods_load_ts"]
    rows = Staging(spark, staging_dir)["ctp_investor"].select(F.array_compact(F.array(*[
        F.when(bare(field).isNull(), F.lit(field)) for field in fields])).alias("missing"))
    n_rows, *n_missing = rows.agg(F.count("*"), *[
        F.count_if(F.array_contains("missing", field)) for field in fields]).first()
    # A little below the limit, as the limit is exact only in whole numbers.
    grown = FPGrowth(itemsCol="missing", minSupport=0.999 * min_percent / 100).fit(rows).freqItemsets
    shares = F.create_map(*[F.lit(part) for field, n in zip(fields, n_missing) for part in (field, n / max(n_rows, 1))])
    return (grown.where((F.size("items") > 1) & (100 * F.col("freq") >= min_percent * n_rows))
            .select(F.array_join(F.sort_array("items"), ",").alias("fields"), F.col("freq").alias("rows"),
                    F.aggregate(F.sort_array("items"), F.lit(float(n_rows)), lambda total, field: total * shares[field])
                    .alias("expected_rows")))
