"""Links between people against brute force, held-out judgements and SQL."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dimforge.functions.text import PROFILE_WHITESPACE
from dimforge.operators.components import connected_components
from dimforge.operators.linkage import candidates, learn_agreement, match_weight, shared_values, sharing_with_others
from dimforge.plans import linkage
from dimforge.sources.staging import Staging


def _people(staging, table, fields):
    return [{name: (value.strip(PROFILE_WHITESPACE) or None) if isinstance(value, str) else value
             for name, value in row.asDict().items()} | {"raw_id": row.investorid}
            for row in staging[table].select("investorid", *fields).collect()]


def _values(person):
    for kind, fields in linkage.IDENTIFYING.items():
        if all(person.get(field) for field in fields):
            yield kind, tuple(person[field] for field in fields)


def _weight(record, person, weights):
    total = weights[""][0]
    for field in linkage.PERSON_FIELDS:
        if record[field] is not None and person[field] is not None:
            total += weights[field][record[field] == person[field]]
    return round(total, 6)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_the_best_holder_of_each_value_is_found(spark, data_dir, tables):
    staging = Staging(spark, f"{data_dir}/{tables}")
    weights = learn_agreement(staging["reviewed_pair"], linkage.agreements("master_", "override_"),
                              F.col("same_person") == "1")
    addresses, holders = defaultdict(set), defaultdict(list)
    for row in _people(staging, "investor_ex", ["idcardaddress"]):
        addresses[row["investorid"]].add(row["idcardaddress"])
    for person in _people(staging, "ctp_investor", linkage.PERSON_FIELDS[:-1]):
        for address in addresses.get(person["investorid"], {None}) if person["investorid"] else ():
            for value in _values(person | {"idcardaddress": address}):
                holders[value].append(person | {"idcardaddress": address})
    found = defaultdict(dict)
    for row in linkage.client_identity_linkage(spark, f"{data_dir}/{tables}").collect():
        assert row.linked == (row.match_probability >= 0.5)
        found[row.c_investorid, row.c_load_ts][row.client_id] = round(row.match_weight, 6)
    expected = set()
    for record in _people(staging, "cap_investor", [*linkage.PERSON_FIELDS, "ods_load_ts"]):
        rows = found[record["raw_id"], record["ods_load_ts"]]
        for value in _values(record):
            others = [person for person in holders.get(value, ()) if person["investorid"] != record["investorid"]]
            if others:
                best = max(_weight(record, person, weights) for person in others)
                # Records captured at the same time under the same id, or under none, share their rows.
                assert best <= max(rows.get(person["investorid"], -1000) for person in others)
                expected |= {(record["raw_id"], record["ods_load_ts"], person["investorid"]) for person in others}
    assert expected and {(*record, client) for record, rows in found.items() for client in rows} <= expected


@pytest.mark.parametrize("n_people", [3, 500])
def test_the_match_among_many_holders_is_found(spark, n_people):
    """Made-up people who all share a mobile; one in the middle also has the record's name and address."""
    match = n_people // 2
    columns = {field: F.lit(None).cast("string") for field in linkage.PERSON_FIELDS}
    same_name = F.col("id") % 2 == match % 2
    people = spark.range(n_people).select(F.format_string("%05d", "id").alias("client_id"), *[
        column.alias(field) for field, column in (columns | {
            "mobile": F.lit("1"), "birthday": F.lit("19870101"), "investorname": F.when(same_name, "Ann").otherwise("Bo"),
            "idcardaddress": F.when(F.col("id") == match, "Main Road").otherwise("Side Road")}).items()])
    record = spark.range(1).select(*[column.alias(field) for field, column in (columns | {
        "mobile": F.lit("1"), "investorname": F.lit("Ann"), "birthday": F.lit("19870101"),
        "idcardaddress": F.lit("Main Road")}).items()])
    rows = candidates(record, people, "client_id", {"mobile": ["mobile"]}, linkage.PERSON_FIELDS).collect()
    assert f"{match:05d}" in {row.person.client_id for row in rows}
    assert len(rows) < 60 and {row.holders for row in rows if row.kind == "mobile"} == {n_people}


def test_those_who_share_no_value_with_others_are_left_out(spark):
    """Made-up people: a and b share a phone, c has one of its own, and d's is on a record without an id."""
    people = spark.createDataFrame([("a", "1"), ("b", "1"), ("c", "3"), ("d", "4"), ("e", None)], "id string, phone string")
    records = spark.createDataFrame([("a", "1"), ("c", "3"), (None, "4"), ("f", "5")], "own string, phone string")
    kept = sharing_with_others(records, people, F.col("own"), "id", {"phone": ["phone"]})
    assert [sorted(map(str, (row[0] for row in rows.collect()))) for rows in kept] == [["None", "a"], ["a", "b", "d"]]


def test_holders_of_a_common_value_are_spread(spark):
    people = spark.range(30_000).select(F.lit("mobile").alias("kind"), F.format_string("%05d", "id").alias("client_id"),
                                        F.when(F.col("id") % 3 == 0, "shared").otherwise(F.col("id").cast("string")).alias("value"))
    links = linkage.ties(people)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    largest = links.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert largest < 5000, "a third of all would be 10,000"
    roots = connected_components(links).groupBy("root").count().collect()
    assert [tuple(row) for row in roots] == [("00000", 9999)]


def test_a_value_that_many_share_is_one_row(spark):
    people = spark.range(5000).select(F.format_string("%05d", "id").alias("client_id"), F.lit("x").alias("mobile"))
    rows = shared_values(people, "client_id", {"mobile": ["mobile"]}).collect()
    assert [(row.holders, row.first.client_id, row["last"].client_id) for row in rows] == [(5000, "00000", "04999")]


def test_held_out_judgements(spark, medium_dir):
    compared, same = linkage.agreements("master_", "override_"), F.col("same_person") == "1"
    pairs = Staging(spark, medium_dir)["reviewed_pair"].withColumn("part", F.abs(F.xxhash64("master_investorname")) % 2)
    weights = learn_agreement(pairs.where("part = 0"), compared, same)
    right = pairs.where("part = 1").select(((match_weight(compared, weights) >= 0) == same).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.93


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_groups_match_sql(spark, data_dir, matches_sql, tables):
    matches_sql(linkage.linked_client_groups(spark, f"{data_dir}/{tables}"), linkage.LINKED_CLIENT_GROUPS_SQL,
                f"{data_dir}/{tables}")
