"""The client master: six staging sources merged into one row per join match.

Sources, all joined on the master's raw client id:

* ``m`` ctp_investor (trading system) decides which clients exist;
* ``c`` cap_investor (back office, optional) overrides the master field by field;
* ``s`` investor_property (status, required): masters without it vanish;
* ``a`` investor_ex addresses, ``t`` home-currency trading accounts and ``e``
  investor_edu education (optional), each with its key stripped first.

Fields are merged with ``pick`` (first non-NULL stripped value in source order,
blanks counting as values) and ten code fields are merged unstripped and then
translated once through the code book.  Repeated keys multiply rows; nothing
is deduplicated, because the warehouse load keeps every join match.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import equals_then, first_non_null, pick, strip
from dimforge.functions.translate import CodeBook
from dimforge.operators.assemble import Side, assemble, cleaned_side, home_currency_accounts
from dimforge.operators.membership import KeySet
from dimforge.plans.branch import business_date, ensure_target
from dimforge.session import ensure_checkpoint_dir, work_root, written
from dimforge.sources import catalog
from dimforge.sources.staging import CLIENT_TABLES, KEY_COLUMNS, Staging, require_columns

CLIENT_COLUMNS = [
    "client_id", "brokers_id", "branch_id", "client_name", "client_fname", "client_type",
    "id_type", "id_no", "gender", "profession_code", "nationality", "zipcode", "mobile",
    "home_tel", "email", "fax", "open_date", "close_date", "id_begin_date", "id_address",
    "risk_level", "data_source", "frozen_status", "standard_status", "frozen_date",
    "active_date", "isactive", "password", "pro_code", "city_code", "area_code", "group_id",
    "client_region", "classify", "appropriate_type", "contract_no", "education_code",
    "commmodelid", "margin_commmodelid", "linkman", "assetmanagetype", "clientmode",
    "card_address", "client_birthday", "extra_code", "org_code", "profession_id",
    "addr_province", "addr_city", "license_no",
]
CLIENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CLIENT_COLUMNS])

# Source system of every translated code, and the prefix of its domain names.
CODE_SYSTEM = "SQ63"
DOMAIN_PREFIX = "ct_ck."
# Source system tag stamped on every client row.
CLIENT_SOURCE = "CTP20"
# Defaults used when every source of a field is NULL.
DEFAULT_OPEN_DATE = "20010101"
DEFAULT_GROUP_ID = "0"
DEFAULT_CLIENT_MODE = "0"
DEFAULT_ASSET_MANAGE_TYPE = "1"
# Identity document type of organisations.
ORGANISATION_ID_TYPE = "0"


def _both(name: str) -> tuple[str, str]:
    """Override column first, then master column, for a shared field."""
    return (f"c_{name}", f"m_{name}")


def client_sources(staging: Staging) -> tuple[DataFrame, list[Side]]:
    """The master and its five sides, each side prepared as the merge reads it."""
    sides = [
        Side("c", staging["cap_investor"], "investorid"),
        Side("s", staging["investor_property"], "investorid", required=True),
        Side("a", cleaned_side(staging["investor_ex"], "investorid", ["idcardaddress"]), "investorid"),
        Side("t", home_currency_accounts(staging["trading_account"]), "investorid"),
        Side("e", cleaned_side(staging["investor_edu"], "investorid", ["education"]), "investorid"),
    ]
    return staging["ctp_investor"], sides


def client_joined(staging: Staging) -> DataFrame:
    """All join matches of the six sources, columns prefixed by source."""
    master, sides = client_sources(staging)
    return assemble(master, "investorid", sides)


def _plain_fields() -> dict[str, Column]:
    return {
        "client_id": pick("m_investorid"),
        "brokers_id": pick("m_brokerid"),
        "branch_id": pick(*_both("departmentid")),
        "client_name": pick(*_both("investorname")),
        "client_fname": pick(*_both("investorfullname")),
        "id_no": pick(*_both("identifiedcardno")),
        "zipcode": pick(*_both("zipcode")),
        "mobile": pick(*_both("mobile")),
        "home_tel": pick(*_both("telephone")),
        "email": pick(*_both("email")),
        "fax": pick(*_both("fax")),
        "open_date": pick(*_both("opendate"), default=DEFAULT_OPEN_DATE),
        "close_date": pick(*_both("canceldate")),
        "id_begin_date": pick(*_both("idcardvaliditystart")),
        "id_address": pick("c_idcardaddress", "a_idcardaddress"),
        "data_source": F.lit(CLIENT_SOURCE),
        "frozen_status": pick("c_freezestatus", "s_freezestatus"),
        "standard_status": pick("c_standardstatus", "s_standardstatus"),
        "frozen_date": pick("c_freezedate", "s_freezedate"),
        "active_date": pick("c_activedate", "s_activedate"),
        "password": pick("t_password"),
        "pro_code": pick(*_both("province")),
        "city_code": pick(*_both("city")),
        "area_code": pick("c_phoneareacode", "m_region"),
        "group_id": pick("m_investorgroupid", default=DEFAULT_GROUP_ID),
        "client_region": pick(*_both("clientregion")),
        "classify": pick(*_both("classify")),
        "appropriate_type": pick(*_both("appropriatype")),
        "contract_no": pick(*_both("contractcode")),
        "education_code": pick("e_education"),
        "commmodelid": pick("m_commmodelid"),
        "margin_commmodelid": pick("m_marginmodelid"),
        "linkman": pick(*_both("linkman")),
        "clientmode": pick(*_both("clientmode"), default=DEFAULT_CLIENT_MODE),
        "card_address": pick("c_idcardaddress", "a_idcardaddress"),
        "client_birthday": pick(*_both("birthday")),
        "extra_code": pick(*_both("institutionextracode")),
        "org_code": equals_then(pick(*_both("identifiedcardtype")), ORGANISATION_ID_TYPE,
                                pick(*_both("identifiedcardno"))),
        "profession_id": pick("c_occupation"),
        "license_no": pick(*_both("licenseno")),
    }


def _code_fields() -> list[tuple[str, Column, str]]:
    """(output, unstripped merged code, domain) of every translated field.

    Some domains are absent from a given book; their calls stay so that a
    fuller book takes effect without a code change.
    """
    return [
        ("client_type", first_non_null(*_both("investortype")), "client_type"),
        ("id_type", first_non_null(*_both("identifiedcardtype")), "id_type"),
        ("gender", first_non_null(*_both("sex")), "gender"),
        ("profession_code", first_non_null("c_occupation"), "profession"),
        ("nationality", first_non_null("c_nationality", "m_national", "m_country"), "nationality"),
        ("risk_level", first_non_null(*_both("risklevel")), "risk_level"),
        ("isactive", first_non_null(*_both("isactive")), "isactive"),
        ("assetmanagetype", first_non_null(*_both("assetmgrclienttype"),
                                           default=DEFAULT_ASSET_MANAGE_TYPE), "assetmanagetype"),
        ("addr_province", first_non_null(*_both("province")), "province_cn"),
        ("addr_city", first_non_null(*_both("city")), "city_cn"),
    ]


TRANSLATED_COLUMNS = ("client_type", "id_type", "gender", "profession_code", "nationality", "risk_level", "isactive",
                      "assetmanagetype", "addr_province", "addr_city")


def merged_rows(joined: DataFrame, book: CodeBook, columns: Sequence[str] = CLIENT_COLUMNS,
                carried: Sequence[str] = ()) -> DataFrame:
    """The client master's ``columns`` from rows that hold all sources, whose names are prefixed by source.

    Only the codes among them are looked up.  The ``carried`` columns of
    ``joined`` follow as they are.
    """
    plain = {name: expr for name, expr in _plain_fields().items() if name in columns}
    codes = [field for field in _code_fields() if field[0] in columns]
    merged = joined.select(
        *[expr.alias(name) for name, expr in plain.items()],
        *[expr.alias(f"raw_{name}") for name, expr, _ in codes],
        *carried,
    )
    translated = book.translate(merged, [
        (name, F.col(f"raw_{name}"), CODE_SYSTEM, DOMAIN_PREFIX + domain)
        for name, _, domain in codes
    ])
    return translated.select(*columns, *carried)


def client_master_rows(staging: Staging, book: CodeBook, columns: Sequence[str] = CLIENT_COLUMNS) -> DataFrame:
    """The client master's ``columns``, by default all 50, one row per join match."""
    return merged_rows(client_joined(staging), book, columns)


def client_master_with_date(staging: Staging, book: CodeBook, ds_date: str | None) -> DataFrame:
    return client_master_rows(staging, book).withColumn("ds_date", business_date(ds_date))


def client_master(spark: SparkSession, staging_dir: str, target: str = "client_master") -> DataFrame:
    """Full refresh of the client target; returns the target's rows afterwards.

    Password and identity numbers reach the target unmasked, as the warehouse
    expects; a target without those columns drops them when conforming.
    """
    require_columns(spark, staging_dir, CLIENT_TABLES + ["code_book"])
    staging = Staging(spark, staging_dir)
    book = CodeBook(staging["code_book"])
    ensure_target(spark, target, CLIENT_SCHEMA)
    catalog.load(client_master_rows(staging, book), target, "overwrite")
    return spark.table(target)


def client_master_daily_load(spark: SparkSession, staging_dir: str,
                             dates: tuple[str, ...] = ("20261230", "20261231", "20261230"),
                             target: str = "client_master_daily") -> DataFrame:
    """Load the client master into ``ds_date`` partitions, one date at a time.

    A reload of a date replaces only that date's partition.  The rows are
    computed once and written with ``checkpoint()`` to the shared checkpoint
    folder; every load then reads those files instead of joining the six
    sources again.
    """
    require_columns(spark, staging_dir, CLIENT_TABLES + ["code_book"])
    staging = Staging(spark, staging_dir)
    book = CodeBook(staging["code_book"])
    schema = T.StructType(CLIENT_SCHEMA.fields + [T.StructField("ds_date", T.StringType(), True)])
    ensure_target(spark, target, schema, partition_by=["ds_date"])
    ensure_checkpoint_dir(spark)
    rows = client_master_rows(staging, book).checkpoint()
    for d in dates:
        catalog.load_partition(rows, target, "ds_date", d)
    return spark.table(target).select(*CLIENT_COLUMNS, "ds_date")


def client_master_replace(spark: SparkSession, staging_dir: str, target: str,
                          prepared: DataFrame | None = None) -> DataFrame:
    """Replace the client target atomically (write a new version, then switch).

    A run stopped part way leaves the target as it was; running again ends as
    one clean run, with no partial or repeated rows.  If the stopped run had
    written its ``prepared`` client rows, the next one needs no join for them.
    """
    require_columns(spark, staging_dir, CLIENT_TABLES + ["code_book"])
    ensure_target(spark, target, CLIENT_SCHEMA)
    if prepared is None:
        staging = Staging(spark, staging_dir)
        prepared = client_master_rows(staging, CodeBook(staging["code_book"]))
    catalog.replace_atomically(prepared, target, f"{work_root(spark)}/versions/{target}")
    return spark.table(target)


# DuckDB form of the client master, written from the field rules; used by the
# tests to check the Spark job.
CLIENT_MASTER_SQL = """
WITH book AS (SELECT DISTINCT system, domain, code, value FROM code_book),
a AS (SELECT trim(investorid, ' ') AS investorid, trim(idcardaddress, ' ') AS idcardaddress
      FROM investor_ex),
e AS (SELECT trim(investorid, ' ') AS investorid, trim(education, ' ') AS education
      FROM investor_edu),
t AS (SELECT * FROM (SELECT trim(accountid, ' ') AS investorid, trim(password, ' ') AS password,
                            coalesce(trim(currencyid, ' '), 'CNY') AS currencyid
                     FROM trading_account) WHERE currencyid = 'CNY'),
j AS (
  SELECT m.investorid AS m_investorid, m.brokerid AS m_brokerid,
         m.departmentid AS m_departmentid, c.departmentid AS c_departmentid,
         m.investorname AS m_investorname, c.investorname AS c_investorname,
         m.investorfullname AS m_investorfullname, c.investorfullname AS c_investorfullname,
         m.investortype AS m_investortype, c.investortype AS c_investortype,
         m.identifiedcardtype AS m_identifiedcardtype, c.identifiedcardtype AS c_identifiedcardtype,
         m.identifiedcardno AS m_identifiedcardno, c.identifiedcardno AS c_identifiedcardno,
         m.sex AS m_sex, c.sex AS c_sex, c.occupation AS c_occupation,
         c.nationality AS c_nationality, m.national AS m_national, m.country AS m_country,
         m.zipcode AS m_zipcode, c.zipcode AS c_zipcode, m.mobile AS m_mobile, c.mobile AS c_mobile,
         m.telephone AS m_telephone, c.telephone AS c_telephone, m.email AS m_email, c.email AS c_email,
         m.fax AS m_fax, c.fax AS c_fax, m.opendate AS m_opendate, c.opendate AS c_opendate,
         m.canceldate AS m_canceldate, c.canceldate AS c_canceldate,
         m.idcardvaliditystart AS m_idcardvaliditystart, c.idcardvaliditystart AS c_idcardvaliditystart,
         c.idcardaddress AS c_idcardaddress, a.idcardaddress AS a_idcardaddress,
         m.risklevel AS m_risklevel, c.risklevel AS c_risklevel,
         c.freezestatus AS c_freezestatus, s.freezestatus AS s_freezestatus,
         c.standardstatus AS c_standardstatus, s.standardstatus AS s_standardstatus,
         c.freezedate AS c_freezedate, s.freezedate AS s_freezedate,
         c.activedate AS c_activedate, s.activedate AS s_activedate,
         m.isactive AS m_isactive, c.isactive AS c_isactive, t.password AS t_password,
         m.province AS m_province, c.province AS c_province, m.city AS m_city, c.city AS c_city,
         c.phoneareacode AS c_phoneareacode, m.region AS m_region,
         m.investorgroupid AS m_investorgroupid,
         m.clientregion AS m_clientregion, c.clientregion AS c_clientregion,
         m.classify AS m_classify, c.classify AS c_classify,
         m.appropriatype AS m_appropriatype, c.appropriatype AS c_appropriatype,
         m.contractcode AS m_contractcode, c.contractcode AS c_contractcode,
         e.education AS e_education, m.commmodelid AS m_commmodelid,
         m.marginmodelid AS m_marginmodelid, m.linkman AS m_linkman, c.linkman AS c_linkman,
         m.assetmgrclienttype AS m_assetmgrclienttype, c.assetmgrclienttype AS c_assetmgrclienttype,
         m.clientmode AS m_clientmode, c.clientmode AS c_clientmode,
         m.birthday AS m_birthday, c.birthday AS c_birthday,
         m.institutionextracode AS m_institutionextracode,
         c.institutionextracode AS c_institutionextracode,
         m.licenseno AS m_licenseno, c.licenseno AS c_licenseno
  FROM ctp_investor m
  LEFT JOIN cap_investor c ON c.investorid = m.investorid
  JOIN investor_property s ON s.investorid = m.investorid
  LEFT JOIN a ON a.investorid = m.investorid
  LEFT JOIN t ON t.investorid = m.investorid
  LEFT JOIN e ON e.investorid = m.investorid
),
r AS (
  SELECT *,
    coalesce(c_investortype, m_investortype) AS k_client_type,
    coalesce(c_identifiedcardtype, m_identifiedcardtype) AS k_id_type,
    coalesce(c_sex, m_sex) AS k_gender,
    c_occupation AS k_profession,
    coalesce(c_nationality, m_national, m_country) AS k_nationality,
    coalesce(c_risklevel, m_risklevel) AS k_risk_level,
    coalesce(c_isactive, m_isactive) AS k_isactive,
    coalesce(c_assetmgrclienttype, m_assetmgrclienttype, '1') AS k_assetmanagetype,
    coalesce(c_province, m_province) AS k_province,
    coalesce(c_city, m_city) AS k_city
  FROM j
)
SELECT
  trim(m_investorid, ' ') AS client_id,
  trim(m_brokerid, ' ') AS brokers_id,
  coalesce(trim(c_departmentid, ' '), trim(m_departmentid, ' ')) AS branch_id,
  coalesce(trim(c_investorname, ' '), trim(m_investorname, ' ')) AS client_name,
  coalesce(trim(c_investorfullname, ' '), trim(m_investorfullname, ' ')) AS client_fname,
  coalesce(b1.value, k_client_type) AS client_type,
  coalesce(b2.value, k_id_type) AS id_type,
  coalesce(trim(c_identifiedcardno, ' '), trim(m_identifiedcardno, ' ')) AS id_no,
  coalesce(b3.value, k_gender) AS gender,
  coalesce(b4.value, k_profession) AS profession_code,
  coalesce(b5.value, k_nationality) AS nationality,
  coalesce(trim(c_zipcode, ' '), trim(m_zipcode, ' ')) AS zipcode,
  coalesce(trim(c_mobile, ' '), trim(m_mobile, ' ')) AS mobile,
  coalesce(trim(c_telephone, ' '), trim(m_telephone, ' ')) AS home_tel,
  coalesce(trim(c_email, ' '), trim(m_email, ' ')) AS email,
  coalesce(trim(c_fax, ' '), trim(m_fax, ' ')) AS fax,
  coalesce(trim(c_opendate, ' '), trim(m_opendate, ' '), '20010101') AS open_date,
  coalesce(trim(c_canceldate, ' '), trim(m_canceldate, ' ')) AS close_date,
  coalesce(trim(c_idcardvaliditystart, ' '), trim(m_idcardvaliditystart, ' ')) AS id_begin_date,
  coalesce(trim(c_idcardaddress, ' '), trim(a_idcardaddress, ' ')) AS id_address,
  coalesce(b6.value, k_risk_level) AS risk_level,
  'CTP20' AS data_source,
  coalesce(trim(c_freezestatus, ' '), trim(s_freezestatus, ' ')) AS frozen_status,
  coalesce(trim(c_standardstatus, ' '), trim(s_standardstatus, ' ')) AS standard_status,
  coalesce(trim(c_freezedate, ' '), trim(s_freezedate, ' ')) AS frozen_date,
  coalesce(trim(c_activedate, ' '), trim(s_activedate, ' ')) AS active_date,
  coalesce(b7.value, k_isactive) AS isactive,
  trim(t_password, ' ') AS password,
  coalesce(trim(c_province, ' '), trim(m_province, ' ')) AS pro_code,
  coalesce(trim(c_city, ' '), trim(m_city, ' ')) AS city_code,
  coalesce(trim(c_phoneareacode, ' '), trim(m_region, ' ')) AS area_code,
  coalesce(trim(m_investorgroupid, ' '), '0') AS group_id,
  coalesce(trim(c_clientregion, ' '), trim(m_clientregion, ' ')) AS client_region,
  coalesce(trim(c_classify, ' '), trim(m_classify, ' ')) AS classify,
  coalesce(trim(c_appropriatype, ' '), trim(m_appropriatype, ' ')) AS appropriate_type,
  coalesce(trim(c_contractcode, ' '), trim(m_contractcode, ' ')) AS contract_no,
  trim(e_education, ' ') AS education_code,
  trim(m_commmodelid, ' ') AS commmodelid,
  trim(m_marginmodelid, ' ') AS margin_commmodelid,
  coalesce(trim(c_linkman, ' '), trim(m_linkman, ' ')) AS linkman,
  coalesce(b8.value, k_assetmanagetype) AS assetmanagetype,
  coalesce(trim(c_clientmode, ' '), trim(m_clientmode, ' '), '0') AS clientmode,
  coalesce(trim(c_idcardaddress, ' '), trim(a_idcardaddress, ' ')) AS card_address,
  coalesce(trim(c_birthday, ' '), trim(m_birthday, ' ')) AS client_birthday,
  coalesce(trim(c_institutionextracode, ' '), trim(m_institutionextracode, ' ')) AS extra_code,
  CASE WHEN coalesce(trim(c_identifiedcardtype, ' '), trim(m_identifiedcardtype, ' ')) = '0'
       THEN coalesce(trim(c_identifiedcardno, ' '), trim(m_identifiedcardno, ' '))
       ELSE '' END AS org_code,
  trim(c_occupation, ' ') AS profession_id,
  coalesce(b9.value, k_province) AS addr_province,
  coalesce(b10.value, k_city) AS addr_city,
  coalesce(trim(c_licenseno, ' '), trim(m_licenseno, ' ')) AS license_no
FROM r
LEFT JOIN book b1 ON b1.system = 'SQ63' AND b1.domain = 'ct_ck.client_type' AND b1.code = k_client_type
LEFT JOIN book b2 ON b2.system = 'SQ63' AND b2.domain = 'ct_ck.id_type' AND b2.code = k_id_type
LEFT JOIN book b3 ON b3.system = 'SQ63' AND b3.domain = 'ct_ck.gender' AND b3.code = k_gender
LEFT JOIN book b4 ON b4.system = 'SQ63' AND b4.domain = 'ct_ck.profession' AND b4.code = k_profession
LEFT JOIN book b5 ON b5.system = 'SQ63' AND b5.domain = 'ct_ck.nationality' AND b5.code = k_nationality
LEFT JOIN book b6 ON b6.system = 'SQ63' AND b6.domain = 'ct_ck.risk_level' AND b6.code = k_risk_level
LEFT JOIN book b7 ON b7.system = 'SQ63' AND b7.domain = 'ct_ck.isactive' AND b7.code = k_isactive
LEFT JOIN book b8 ON b8.system = 'SQ63' AND b8.domain = 'ct_ck.assetmanagetype'
                 AND b8.code = k_assetmanagetype
LEFT JOIN book b9 ON b9.system = 'SQ63' AND b9.domain = 'ct_ck.province_cn' AND b9.code = k_province
LEFT JOIN book b10 ON b10.system = 'SQ63' AND b10.domain = 'ct_ck.city_cn' AND b10.code = k_city
"""

# DuckDB form of the partitioned daily loads: one copy of the client rows per date.
CLIENT_MASTER_DAILY_LOAD_SQL = ("WITH cm AS (" + CLIENT_MASTER_SQL + ")\n"
                                "SELECT *, '20261230' AS ds_date FROM cm UNION ALL "
                                "SELECT *, '20261231' AS ds_date FROM cm")


# Staging sources with a capture time, and how each names the client it belongs to.
TIMED_SOURCES = [("ctp_investor", "investorid"), ("cap_investor", "investorid"),
                 ("investor_property", "investorid"), ("trading_account", "accountid")]


class _SinceStaging(Staging):
    """Staging tables as they stood before ``cutoff`` (untimed tables stay whole)."""

    def __init__(self, base: Staging, cutoff):
        super().__init__(base.spark, base.staging_dir)
        self._base, self._cutoff = base, cutoff

    def __getitem__(self, name: str) -> DataFrame:
        df = self._base[name]
        if "ods_load_ts" in df.columns:
            df = df.where(F.col("ods_load_ts") < F.lit(self._cutoff))
        return df


class _KeyedStaging(Staging):
    """Staging tables cut down to some stripped client ids before they are joined.

    The master has only rows of these clients.  The other tables may have a few
    more, which find no master row.
    """

    def __init__(self, base: Staging, clients: KeySet, mistaken: DataFrame):
        super().__init__(base.spark, base.staging_dir)
        self._base, self._clients, self._mistaken = base, clients, mistaken

    def __getitem__(self, name: str) -> DataFrame:
        rows, key = self._base[name], strip(KEY_COLUMNS[name])
        return (self._clients.within(rows, key, self._mistaken) if name == "ctp_investor"
                else self._clients.likely(rows, key))


def changed_clients(staging: Staging, cutoff) -> DataFrame:
    """Stripped client ids with a capture at or after ``cutoff`` in any timed source."""
    frames = [staging[t].where(F.col("ods_load_ts") >= F.lit(cutoff))
                        .select(strip(k).alias("changed_id"))
              for t, k in TIMED_SOURCES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.where(F.col("changed_id").isNotNull()).distinct()


def client_master_merge_changed(staging: Staging, book: CodeBook, target: str, cutoff) -> None:
    """Recompute the rows of clients captured since ``cutoff`` and swap them into ``target``.

    Every source is cut down to the changed clients before it is shuffled for
    the joins; the target's other rows are kept as they are, without a shuffle.
    The merged contents replace the target in one catalog switch.
    """
    spark = staging.spark
    changed = KeySet(written(changed_clients(staging, cutoff), "changed-clients"))
    current = spark.table(target)
    mistaken = changed.mistaken(current.select("client_id").union(staging["ctp_investor"].select(strip("investorid"))))
    recomputed = client_master_rows(_KeyedStaging(staging, changed, mistaken), book)
    kept = changed.outside(current, F.col("client_id"), mistaken)
    catalog.replace_atomically(kept.unionByName(recomputed), target, f"{work_root(spark)}/versions/{target}")


def client_master_incremental(spark: SparkSession, staging_dir: str, cutoff=None,
                              target: str = "client_master_incremental") -> DataFrame:
    """Client target built from captures before ``cutoff``, then brought up to date.

    The first load stands for yesterday's target; the incremental merge then
    recomputes only clients with later captures.  Afterwards the target equals
    a full rebuild from all captures.
    """
    cutoff = cutoff or dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
    require_columns(spark, staging_dir, CLIENT_TABLES + ["code_book"])
    staging = Staging(spark, staging_dir)
    book = CodeBook(staging["code_book"])
    ensure_target(spark, target, CLIENT_SCHEMA)
    catalog.replace_atomically(client_master_rows(_SinceStaging(staging, cutoff), book), target,
                               f"{work_root(spark)}/versions/{target}")
    client_master_merge_changed(staging, book, target, cutoff)
    return spark.table(target)
