"""Record linkage: who shares an identifying value, and how likely is it the same person.

Steps that know nothing of a particular table:

* ``shared_values`` reduces the people who hold a value to one row: their number
  and the first and last of them.

* ``sharing_with_others`` leaves out all whose values nobody else has, which are
  most, before whole rows are shuffled.

* ``candidates`` finds the people that a record has to be compared with.  A value
  that few people hold leads to each of them.  The holders of a common value are
  narrowed down by the record's other fields, so that the best match is among the
  candidates however many people share the value, and no record meets more than
  a bounded number of people per value.

* ``learn_agreement`` and ``match_weight`` judge a pair by the Fellegi-Sunter
  model.  Each compared field adds the log2 ratio of how often it agrees (or
  differs) in pairs of the same person and in pairs of different people.  A field
  that one side lacks adds nothing.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import written

# People who hold a value are compared one by one up to this number.
MAX_COMPARED = 20


def with_values(rows: DataFrame, kinds: dict[str, list[str]]) -> DataFrame:
    """One row per row and kind whose columns are all filled, with ``kind`` and ``value``."""
    values = F.array(*[
        F.when(F.concat(*columns).isNotNull(), F.struct(F.lit(kind).alias("kind"), F.to_json(F.array(*columns)).alias("value")))
        for kind, columns in kinds.items()])
    return rows.withColumn("v", F.explode(F.array_compact(values))).select(*rows.columns, "v.*")


def shared_values(people: DataFrame, key: str, kinds: dict[str, list[str]]) -> DataFrame:
    """Per ``kind`` and ``value``: the number of holders and of their rows, and the ``first`` and ``last`` row."""
    return with_values(people, kinds).groupBy("kind", "value").agg(
        F.count_distinct(key).alias("holders"), F.count("*").alias("n_rows"),
        F.min(_person(people, key)).alias("first"), F.max(_person(people, key)).alias("last"))


def sharing_with_others(records: DataFrame, people: DataFrame, own: Column, key: str,
                        kinds: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """The ``records`` and ``people`` without those who can't match anyone of another id.

    ``own`` is the id of the person that a record belongs to, NULL if unknown.  All
    who hold a value of ``kinds`` that a record shares with someone else stay, so
    such a value keeps its number of holders.  Only hashes of values are compared:
    equal hashes of different values keep someone in vain, but lose nobody.
    """
    fields = sorted({field for names in kinds.values() for field in names})
    held = written(with_values(
        records.select(own.alias("owner"), F.lit(True).alias("recorded"), *fields).union(
            people.select(key, F.lit(False), *fields)), kinds)
        .select(F.xxhash64("kind", "value").alias("hash"), "owner", "recorded"), "held-values")
    shared = (held.groupBy("hash").agg(
        F.bool_or("recorded").alias("in_records"), F.bool_or(~F.col("recorded")).alias("in_people"),
        (F.bool_or(F.col("owner").isNull()) | (F.min("owner") < F.max("owner"))).alias("by_several"))
        .where("in_records AND in_people AND by_several").select("hash"))
    sharers = written(held.join(written(shared, "shared-hashes"), "hash").select(F.col("owner").alias("sharer"))
                      .where("sharer IS NOT NULL").distinct(), "sharers")
    kept = records.where(own.isNull()).union(records.join(sharers, own == F.col("sharer"), "left_semi"))
    return (written(kept, "sharing-records"),
            written(people.join(sharers, F.col(key) == F.col("sharer"), "left_semi"), "sharing-people"))


def _person(people: DataFrame, key: str) -> Column:
    return F.struct(key, *[column for column in people.columns if column != key])


def candidates(records: DataFrame, people: DataFrame, key: str, kinds: dict[str, list[str]], fields: list[str]) -> DataFrame:
    """Records with the people, as structs ``person``, who may match them through a shared value of ``kinds``.

    ``holders`` is the number of people with the shared value where that value is
    one of ``kinds`` itself.  Of people who agree with the record in the same
    ``fields``, more than ``MAX_COMPARED`` can't be told apart: the first and the
    last of them stand for all.
    """
    found, level = [], {kind: sorted(names) for kind, names in kinds.items()}
    while level:
        # Read back from a table, the values don't tie the join to the aggregate's
        # partitions, so Spark can split a value that very many records have.
        shared = written(shared_values(people, key, level), "shared-values")
        met = written(with_values(records, level).join(shared, ["kind", "value"]), "records-with-shared-values")
        columns = [*records.columns, "kind", F.when(F.col("kind").isin(list(kinds)), F.col("holders")).alias("holders")]
        found.append(met.select(*columns, F.explode(F.array_distinct(F.array("first", "last"))).alias("person")))
        few = met.where(F.col("n_rows").between(3, MAX_COMPARED)).select(*columns, "value")
        holders = with_values(people, level).select("kind", "value", _person(people, key).alias("person"))
        found.append(few.join(holders, ["kind", "value"]).select(*records.columns, "kind", "holders", "person"))

        common = written(shared.where(F.col("n_rows") > MAX_COMPARED).select("kind", "value"), "common-values")
        wide = {kind: level[kind] for (kind,) in common.select("kind").distinct().collect()}
        if wide:
            records, people = (written(with_values(rows, wide).join(common, ["kind", "value"], "left_semi")
                                       .select(rows.columns).distinct(), "holders-of-common-values")
                               for rows in (records, people))
        finer = {tuple(sorted([*names, field])) for names in wide.values() for field in fields if field not in names}
        level = {"+".join(names): list(names) for names in finer}
    return reduce(DataFrame.union, found)


def learn_agreement(pairs: DataFrame, agreements: dict[str, Column], same: Column) -> dict[str, tuple[float, ...]]:
    """Weights of a model from judged ``pairs``: ``{field: (if it differs, if it agrees)}``.

    ``agreements`` says per field whether a pair agrees (NULL: can't be compared).
    The entry ``""`` holds the log2 odds of any pair to be the same person.  One
    count per field, answer and judgement reaches the driver.
    """
    answers = F.array(F.struct(F.lit("").alias("field"), F.lit(True).alias("agrees")),
                      *[F.struct(F.lit(field).alias("field"), agrees.alias("agrees"))
                        for field, agrees in agreements.items()])
    counts = {tuple(row)[:3]: row["count"] for row in
              pairs.select(same.alias("same"), F.explode(answers).alias("a")).select("a.*", "same")
                   .where("agrees IS NOT NULL AND same IS NOT NULL").groupBy("field", "agrees", "same").count().collect()}

    def count(field: str, agrees: bool, is_same: bool) -> int:
        return counts.get((field, agrees, is_same), 0) + 1

    def share(field: str, agrees: bool, is_same: bool) -> float:
        return count(field, agrees, is_same) / (count(field, True, is_same) + count(field, False, is_same))

    weights = {field: tuple(math.log2(share(field, agrees, True) / share(field, agrees, False))
                            for agrees in (False, True)) for field in agreements}
    return weights | {"": (math.log2(count("", True, True) / count("", True, False)),)}


def match_weight(agreements: dict[str, Column], weights: dict[str, tuple[float, ...]]) -> Column:
    """The log2 odds that a pair is the same person."""
    total = F.lit(weights[""][0])
    for field, agrees in agreements.items():
        differs, equal = weights[field]
        total = total + F.when(agrees, equal).when(~agrees, differs).otherwise(0.0)
    return total
