"""Linking people: override records to master clients, and clients to each other.

``client_identity_linkage`` looks for override records that describe a master
client under another id or none.  ``linked_client_groups`` groups master and
override clients who share a phone or an identity document.
``similar_client_names`` finds names that are nearly the same as another.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.functions.text import PROFILE_WHITESPACE, bare
from dimforge.operators.components import connected_components
from dimforge.operators.linkage import candidates, learn_agreement, match_weight, sharing_with_others, with_values
from dimforge.operators.quality import union_all
from dimforge.operators.similar import similar_pairs
from dimforge.session import written
from dimforge.sources.staging import Staging

PERSON_FIELDS = ["investorname", "identifiedcardno", "mobile", "telephone", "email", "birthday", "idcardaddress"]
# Parts that the holders of a common value are dealt out to.
TIE_BUCKETS = 256
# Values, alone or together, that point to a person.
IDENTIFYING = {
    "document": ["identifiedcardno"],
    "name_birthday": ["investorname", "birthday"],
    "name_mobile": ["investorname", "mobile"],
    "name_telephone": ["investorname", "telephone"],
    "name_email": ["investorname", "email"],
    "name_address": ["investorname", "idcardaddress"],
    "mobile_birthday": ["mobile", "birthday"],
}


def master_people(staging: Staging) -> DataFrame:
    """Every client of the master with each set of personal values that it was captured with."""
    addresses = staging["investor_ex"].select(bare("investorid").alias("client_id"),
                                              bare("idcardaddress").alias("idcardaddress")).distinct()
    people = staging["ctp_investor"].select(bare("investorid").alias("client_id"),
                                            *[bare(field).alias(field) for field in PERSON_FIELDS[:-1]])
    return people.where("client_id IS NOT NULL").distinct().join(addresses, "client_id", "left")


def agreements(left: str, right: str) -> dict[str, Column]:
    """Per field whether two people agree, from their columns' prefixes; NULL where one lacks it."""
    return {field: bare(left + field) == bare(right + field) for field in PERSON_FIELDS}


def client_identity_linkage(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Override records that share identifying values with a master client of another id.

    Of the clients who share a value with a record, the one that matches it best
    gets a row, so a value shared by many is one row and not one per client.
    ``clients`` says how many master clients hold the value.  The match probability
    is learned from the pairs that a reviewer has judged; ``linked`` marks pairs
    that are more likely the same person than not.
    """
    staging = Staging(spark, staging_dir)
    weights = learn_agreement(staging["reviewed_pair"], agreements("master_", "override_"), F.col("same_person") == "1")

    records = staging["cap_investor"].select("investorid", "ods_load_ts",
                                             *[bare(field).alias(field) for field in PERSON_FIELDS]).distinct()
    records, people = sharing_with_others(written(records, "override-records"),
                                          written(master_people(staging), "master-people"),
                                          bare("investorid"), "client_id", IDENTIFYING)
    own_id = F.coalesce(bare("investorid"), F.lit(""))
    pairs = (candidates(records, people, "client_id", IDENTIFYING, PERSON_FIELDS)
             .where(F.col("person.client_id") != own_id))

    compared = agreements("", "person.")
    match = [match_weight(compared, weights).alias("match_weight"),
             *[agrees.alias(f"same_{field}") for field, agrees in compared.items()]]
    # A person found through several fields matches in each kind of value that these make up.
    matched = F.array_compact(F.array(*[F.when(reduce(and_, [compared[field] for field in fields]), F.lit(kind))
                                        for kind, fields in IDENTIFYING.items()]))
    by_value = (pairs.select(*records.columns, "kind", "holders", "person.client_id", F.struct(*match).alias("match"),
                             F.explode(matched).alias("through"))
                .groupBy(*records.columns, "through")
                .agg(F.max(F.struct("match", "client_id")).alias("best"),
                     F.max(F.when(F.col("kind") == F.col("through"), F.col("holders"))).alias("holders")))
    best = by_value.select("investorid", "ods_load_ts", "best.client_id", F.struct(
        "best.match.match_weight", (-F.col("holders")).alias("fewest"),
        *[f"best.match.same_{field}" for field in compared]).alias("match"))
    best = best.groupBy("investorid", "ods_load_ts", "client_id").agg(F.max("match").alias("match"))
    return best.select(F.col("investorid").alias("c_investorid"), F.col("ods_load_ts").alias("c_load_ts"), "client_id",
                       (-F.col("match.fewest")).alias("clients"), *[f"match.same_{field}" for field in compared],
                       "match.match_weight",
                       (1 / (1 + F.pow(F.lit(2.0), -F.col("match.match_weight")))).alias("match_probability"),
                       (F.col("match.match_weight") >= 0).alias("linked"))


def similar_client_names(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Client names that differ from another in at most one of ten characters.

    Each comes with its number of clients, the number of names like it, and the
    one of them that most clients have, which is likely the right spelling.
    """
    staging = Staging(spark, staging_dir)
    named = union_all([staging[table].select(bare("investorname").alias("name"), bare("investorid").alias("client_id"))
                       for table in ["ctp_investor", "cap_investor"]]).where("name IS NOT NULL")
    pairs = similar_pairs(named, "name")
    both = written(pairs.union(pairs.select("b", "a")).toDF("name", "other"), "similar-names")
    clients = (named.join(both.select("name").distinct(), "name").groupBy("name")
               .agg(F.count_distinct("client_id").alias("clients")))
    like = both.join(clients.toDF("other", "other_clients"), "other").groupBy("name").agg(
        F.count("*").alias("similar_names"), F.min(F.struct(-F.col("other_clients"), "other")).alias("closest"))
    return clients.join(like, "name").select("name", "clients", "similar_names", F.col("closest.other").alias("closest_name"),
                                             (-F.col("closest.col1")).alias("closest_clients"))


def ties(holders: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join everyone who holds the same value.

    The holders of a value are spread over buckets.  Each is tied to the smallest
    in its bucket, and these to the smallest of all, so no task gets all holders
    of a common value.
    """
    bucket = F.pmod(F.xxhash64("client_id"), F.lit(TIE_BUCKETS))
    in_bucket = F.min("client_id").over(Window.partitionBy("kind", "value", bucket))
    near = holders.select("kind", "value", F.col("client_id").alias("a"), in_bucket.alias("b"))
    smallest = near.select("kind", "value", F.col("b").alias("a")).distinct()
    far = smallest.select("a", F.min("a").over(Window.partitionBy("kind", "value")).alias("b"))
    return near.select("a", "b").union(far).where("a <> b")


def linked_client_groups(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Clients tied by a shared mobile or identity document number, directly or through others.

    """
    staging = Staging(spark, staging_dir)
    holders = with_values(union_all([
        staging[table].select(bare("investorid").alias("client_id"), bare("mobile").alias("mobile"),
                              bare("identifiedcardno").alias("document")).where("client_id IS NOT NULL")
        for table in ["ctp_investor", "cap_investor"]]), {"mobile": ["mobile"], "document": ["document"]})
    links = ties(holders.select("kind", "value", "client_id").distinct())
    members = connected_components(links).select(F.col("node").alias("client_id"), F.col("root").alias("group_id"))
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    everyone = members.union(sizes.select("group_id", "group_id"))
    return everyone.join(sizes, "group_id").select("client_id", "group_id", "group_size")


# DuckDB form of the groups: the smallest client is passed on along ties until nothing changes.
LINKED_CLIENT_GROUPS_SQL = """
WITH RECURSIVE held AS (
  SELECT DISTINCT client_id, unnest([['mobile', mobile], ['document', document]]) AS value
  FROM (SELECT trim(investorid, '{padding}') AS client_id, trim(mobile, '{padding}') AS mobile,
               trim(identifiedcardno, '{padding}') AS document
        FROM (SELECT investorid, mobile, identifiedcardno FROM ctp_investor
              UNION ALL SELECT investorid, mobile, identifiedcardno FROM cap_investor))
  WHERE client_id <> ''),
ties AS (
  SELECT DISTINCT x.client_id AS a, y.client_id AS b
  FROM held x JOIN held y ON x.value = y.value AND x.client_id <> y.client_id WHERE x.value[2] <> ''),
reached AS (SELECT a, b FROM ties UNION SELECT r.a, t.b FROM reached r JOIN ties t ON r.b = t.a),
grouped AS (SELECT a AS client_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT client_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
""".format(padding=PROFILE_WHITESPACE)
