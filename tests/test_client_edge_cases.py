"""Client master edge cases on small hand-made staging rows.

Unless a case says otherwise the master and the status table hold one row
each for client "1" and the other tables are empty.  Passwords are made up
for the test.
"""

import pytest
from pyspark.sql import functions as F

from dimforge.functions.translate import CodeBook
from dimforge.plans import client
from dimforge.sources.staging import STAGING_COLUMNS, Staging, staging_schema

BOOK = [
    ("SQ63", "ct_ck.id_type", "A", "a"), ("SQ63", "ct_ck.id_type", "N", "y"), ("SQ63", "ct_ck.id_type", "O", "N"),
    ("SQ63", "ct_ck.isactive", "1", "0"), ("SQ63", "ct_ck.isactive", "0", "3"),
    ("SQ63", "ct_ck.assetmanagetype", "1", "2"), ("SQ63", "ct_ck.assetmanagetype", "2", "3"),
    ("SQ63", "ct_ck.province_cn", "156110000", "北京市"), ("SQ63", "ct_ck.province_cn", "156440000", "广东省"),
    ("SQ63", "ct_ck.city_cn", "156440300", "深圳市"), ("SQ63", "ct_ck.city_cn", "156110108", "海淀区"),
]


def frame(spark, name, rows, default_key="1"):
    cols = STAGING_COLUMNS[name]
    key = "accountid" if name == "trading_account" else "investorid" if "investorid" in cols else None
    data = []
    for r in rows:
        full = {c: None for c in cols}
        if key and key not in r:
            full[key] = default_key
        full.update(r)
        data.append(tuple(full[c] for c in cols))
    return spark.createDataFrame(data, staging_schema(name))


def run(spark, **tables):
    frames = {}
    for name in STAGING_COLUMNS:
        if name == "code_book":
            frames[name] = spark.createDataFrame(BOOK, "system string, domain string, code string, value string")
        elif name == "department":
            continue
        else:
            default = [{}] if name in ("ctp_investor", "investor_property") else []
            frames[name] = frame(spark, name, tables.get(name, default))
    staging = Staging.from_frames(spark, frames)
    return [r.asDict() for r in client.client_master_rows(staging, CodeBook(frames["code_book"])).collect()]


def test_override_wins_field_by_field(spark):
    rows = run(spark, ctp_investor=[{"investorname": "old", "mobile": " 555 "}],
               cap_investor=[{"investorname": " new "}])
    assert [(r["client_name"], r["mobile"]) for r in rows] == [("new", "555")]


def test_blank_beats_value_and_default(spark):
    rows = run(spark, ctp_investor=[{"investorname": "old"}], cap_investor=[{"investorname": "  ", "opendate": ""}])
    assert [(r["client_name"], r["open_date"]) for r in rows] == [("", "")]


def test_defaults(spark):
    (r,) = run(spark)
    assert (r["open_date"], r["group_id"], r["clientmode"], r["assetmanagetype"], r["org_code"],
            r["isactive"], r["data_source"]) == ("20010101", "0", "0", "2", "", None, "CTP20")


def test_padded_code_is_not_translated(spark):
    (r,) = run(spark, ctp_investor=[{"province": " 156440000", "city": "156440300"}])
    assert (r["pro_code"], r["addr_province"], r["addr_city"]) == ("156440000", " 156440000", "深圳市")


def test_padded_side_key_matches(spark):
    (r,) = run(spark, investor_ex=[{"investorid": " 1 ", "idcardaddress": " here "}])
    assert (r["id_address"], r["card_address"]) == ("here", "here")


def test_padded_master_key_misses_trimmed_sides(spark):
    rows = run(spark, ctp_investor=[{"investorid": "1 "}], investor_property=[{"investorid": "1 "}],
               investor_ex=[{"investorid": "1 ", "idcardaddress": "here"}])
    assert [(r["client_id"], r["id_address"]) for r in rows] == [("1", None)]


def test_no_status_row_drops_the_client(spark):
    assert run(spark, cap_investor=[{"freezestatus": "1"}], investor_property=[]) == []


def test_accounts_multiply_rows(spark):
    rows = run(spark, trading_account=[{"password": "fake-a", "currencyid": " CNY "}, {"password": "fake-b"},
                                       {"password": "fake-c", "currencyid": "USD"},
                                       {"password": "fake-d", "currencyid": ""}])
    assert sorted(r["password"] for r in rows) == ["fake-a", "fake-b"]


def test_filtered_out_account_keeps_the_client(spark):
    rows = run(spark, trading_account=[{"password": "fake-c", "currencyid": "USD"}])
    assert [(r["client_id"], r["password"]) for r in rows] == [("1", None)]


def test_null_and_override_only_keys(spark):
    rows = run(spark, ctp_investor=[{"investorname": "kept"}, {"investorid": None}],
               investor_property=[{}, {"investorid": None}],
               cap_investor=[{"investorid": None, "investorname": "dirty"}, {"investorid": "2"}])
    assert [(r["client_id"], r["client_name"]) for r in rows] == [("1", "kept")]


def test_organisation_code_trims_its_type_but_id_type_does_not(spark):
    (r,) = run(spark, ctp_investor=[{"identifiedcardtype": " 0", "identifiedcardno": " X1 "}])
    assert (r["org_code"], r["id_type"]) == ("X1", " 0")


def test_organisation_without_a_number(spark):
    (r,) = run(spark, ctp_investor=[{"identifiedcardtype": "0"}])
    assert r["org_code"] is None


def test_third_fallback_and_differently_named_sources(spark):
    (r,) = run(spark, ctp_investor=[{"country": "CHN", "region": "020"}], cap_investor=[{"occupation": " 7 "}])
    assert (r["nationality"], r["area_code"], r["profession_code"], r["profession_id"]) == ("CHN", "020", " 7 ", "7")


def test_translation_is_applied_once(spark):
    (r,) = run(spark, ctp_investor=[{"identifiedcardtype": "O"}])
    assert r["id_type"] == "N"


@pytest.mark.parametrize("ws", ["\t", " ", "　"])
def test_other_white_space_is_data(spark, ws):
    (r,) = run(spark, ctp_investor=[{"investorname": f"{ws}n{ws}"}])
    assert r["client_name"] == f"{ws}n{ws}"


def test_rows_per_master_follow_the_match_product(spark):
    rows = run(spark, cap_investor=[{}, {}], investor_property=[{}, {}, {}],
               investor_ex=[{"idcardaddress": "a"}, {"idcardaddress": "b"}],
               trading_account=[{"password": "fake-x"}], investor_edu=[])
    assert len(rows) == 3 * 2 * 2 * 1 * 1


def test_null_code_book_field_is_rejected(spark):
    from dimforge.functions.translate import CodeBookError
    bad = spark.createDataFrame([("SQ63", "d", "a", None)], "system string, domain string, code string, value string")
    with pytest.raises(CodeBookError):
        CodeBook(bad)
    clash = spark.createDataFrame([("SQ63", "d", "a", "x"), ("SQ63", "d", "a", "y"), ("SQ63", "d", "a", "x")],
                                  "system string, domain string, code string, value string")
    with pytest.raises(CodeBookError):
        CodeBook(clash)
    CodeBook(clash.where(F.col("value") == "x"))
