"""Join jobs: how each client source attaches to the master.

* the override source on the raw id, keeping unmatched masters;
* the status source on the raw id, dropping masters without status;
* a cleaned side table (stripped key and value) on its stripped id;
* all of them together, as the client master assembles its rows;
* home-currency accounts, filtered before any join.

All joins are equi-joins on the master's raw id, so the master is shuffled
once and each side once; NULL ids never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.assemble import Side, assemble, cleaned_side, home_currency_accounts
from dimforge.plans.client import client_joined
from dimforge.sources.staging import Staging


def join_optional(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Master rows with their override rows (left join on the raw id)."""
    staging = Staging(spark, staging_dir)
    j = assemble(staging["ctp_investor"], "investorid", [Side("c", staging["cap_investor"], "investorid")])
    return j.select(F.col("m_investorid").alias("investorid"), F.col("m_ods_load_ts").alias("m_load_ts"),
                    F.col("c_ods_load_ts").alias("c_load_ts"), F.col("c_investorname"))


JOIN_OPTIONAL_SQL = """
SELECT m.investorid, m.ods_load_ts AS m_load_ts, c.ods_load_ts AS c_load_ts,
       c.investorname AS c_investorname
FROM ctp_investor m LEFT JOIN cap_investor c ON c.investorid = m.investorid
"""


def join_required(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Master rows with their status rows (inner join on the raw id)."""
    staging = Staging(spark, staging_dir)
    j = assemble(staging["ctp_investor"], "investorid",
                 [Side("s", staging["investor_property"], "investorid", required=True)])
    return j.select(F.col("m_investorid").alias("investorid"), F.col("m_ods_load_ts").alias("m_load_ts"),
                    F.col("s_ods_load_ts").alias("s_load_ts"), F.col("s_freezestatus").alias("freezestatus"))


JOIN_REQUIRED_SQL = """
SELECT m.investorid, m.ods_load_ts AS m_load_ts, s.ods_load_ts AS s_load_ts, s.freezestatus
FROM ctp_investor m JOIN investor_property s ON s.investorid = m.investorid
"""


def join_cleaned_side(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Master rows with addresses whose stripped id equals the raw master id."""
    staging = Staging(spark, staging_dir)
    a = cleaned_side(staging["investor_ex"], "investorid", ["idcardaddress"])
    j = assemble(staging["ctp_investor"], "investorid", [Side("a", a, "investorid")])
    return j.select(F.col("m_investorid").alias("investorid"), F.col("m_ods_load_ts").alias("m_load_ts"),
                    F.col("a_idcardaddress").alias("idcardaddress"))


JOIN_CLEANED_SIDE_SQL = """
SELECT m.investorid, m.ods_load_ts AS m_load_ts, a.idcardaddress
FROM ctp_investor m
LEFT JOIN (SELECT trim(investorid, ' ') AS investorid, trim(idcardaddress, ' ') AS idcardaddress
           FROM investor_ex) a ON a.investorid = m.investorid
"""


def assemble_entity(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every join match of the six client sources, as the client master sees them."""
    j = client_joined(Staging(spark, staging_dir))
    return j.select(F.col("m_investorid").alias("investorid"), F.col("m_ods_load_ts").alias("m_load_ts"),
                    F.col("c_ods_load_ts").alias("c_load_ts"), F.col("s_ods_load_ts").alias("s_load_ts"),
                    F.col("t_ods_load_ts").alias("t_load_ts"),
                    F.col("a_idcardaddress").alias("idcardaddress"), F.col("e_education").alias("education"))


ASSEMBLE_ENTITY_SQL = """
SELECT m.investorid, m.ods_load_ts AS m_load_ts, c.ods_load_ts AS c_load_ts,
       s.ods_load_ts AS s_load_ts, t.ods_load_ts AS t_load_ts, a.idcardaddress, e.education
FROM ctp_investor m
LEFT JOIN cap_investor c ON c.investorid = m.investorid
JOIN investor_property s ON s.investorid = m.investorid
LEFT JOIN (SELECT trim(investorid, ' ') AS investorid, trim(idcardaddress, ' ') AS idcardaddress
           FROM investor_ex) a ON a.investorid = m.investorid
LEFT JOIN (SELECT * FROM (SELECT trim(accountid, ' ') AS investorid, ods_load_ts,
                                 coalesce(trim(currencyid, ' '), 'CNY') AS currencyid
                          FROM trading_account) WHERE currencyid = 'CNY') t
       ON t.investorid = m.investorid
LEFT JOIN (SELECT trim(investorid, ' ') AS investorid, trim(education, ' ') AS education
           FROM investor_edu) e ON e.investorid = m.investorid
"""


def filter_with_default(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Accounts kept by the client master: home currency, a NULL currency counting as home."""
    t = home_currency_accounts(Staging(spark, staging_dir)["trading_account"])
    return t.select("investorid", "password", "currencyid")


FILTER_WITH_DEFAULT_SQL = """
SELECT * FROM (SELECT trim(accountid, ' ') AS investorid, trim(password, ' ') AS password,
                      coalesce(trim(currencyid, ' '), 'CNY') AS currencyid
               FROM trading_account)
WHERE currencyid = 'CNY'
"""
