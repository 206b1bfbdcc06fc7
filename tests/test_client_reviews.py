"""Coarsened extract, similar names, frozen periods and late status rows."""

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dimforge.functions.text import PROFILE_WHITESPACE
from dimforge.operators import intervals, similar
from dimforge.operators.coarsening import least_coarsening
from dimforge.operators.similar import similar_pairs
from dimforge.plans import client_views, history, linkage, streams
from dimforge.session import fresh_name, fresh_path
from dimforge.sources.staging import Staging
from dimforge.streaming import arrivals


def _coarse(column, value, taken):
    if not taken or value is None:
        return value
    if column == "branch_id":
        return value[:(6, 4, 2)[taken - 1]] if taken < 4 else None
    return value[:3] + "0" if column == "birth_year" and taken == 1 else None


def _least_coarsening(rows, least, share):
    """Every choice of steps by brute force: the best one and the rows that it releases."""
    columns = ["branch_id", "birth_year", "addr_province", "gender"]
    passed = []
    for node in itertools.product(range(5), range(3), range(2), range(2)):
        people, keys = defaultdict(set), []
        for row in rows:
            keys.append(tuple(_coarse(column, row[column], taken) for column, taken in zip(columns, node)))
            people[keys[-1]].add(row["client_token"])
        small = [len(people[key] - {None}) < least for key in keys]
        if sum(small) <= share * len(rows):
            passed.append((sum(node), node, sorted((str(row["client_token"]), *map(str, key))
                                                   for row, key, few in zip(rows, keys, small) if not few)))
    return min(passed) if passed else None


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_released_extract_is_the_least_coarsening(spark, data_dir, tables):
    released = client_views.masked_extract_risk(spark, f"{data_dir}/{tables}", target=fresh_name("release"))
    extract = spark.table("client_masked_extract").collect()
    _, _, want = _least_coarsening(extract, 10, 0.05)
    assert want and released.columns == client_views.RELEASED_COLUMNS
    assert sorted((str(row.client_token), *map(str, (row.branch_id, row.birth_year, row.addr_province, row.gender)))
                  for row in released.collect()) == want


def test_coarsening_counts_people_once(spark):
    pick = random.Random(6)
    schema = "client_token string, branch_id string, birth_year string, addr_province string, gender string"
    for least, share in [(3, 0.1), (6, 0.3), (4, 0.0), (40, 0.05)]:
        rows = [(pick.choice([None, *"abcdefghijkl"]), pick.choice([None, "01020304", "01020305", "0103", "02"]),
                 pick.choice([None, "1987", "1985", "1990"]), pick.choice("xy"), pick.choice("mf")) for _ in range(60)]
        table = spark.createDataFrame(rows, schema)
        chosen = least_coarsening(table, "client_token", client_views.COARSENING, least, share)
        want = _least_coarsening(table.collect(), least, share)
        assert (chosen and chosen[0]) == (want and want[1])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _similar(names):
    return {(a, b) for a, b in itertools.combinations(sorted(names), 2)
            if (edits := max(len(a), len(b)) // 10) and abs(len(a) - len(b)) <= edits and _edits(a, b) <= edits}


def test_similar_names_match_brute_force(spark, data_dir):
    staging, clients = Staging(spark, f"{data_dir}/odd"), defaultdict(set)
    for table in ("ctp_investor", "cap_investor"):
        for row in staging[table].select("investorname", "investorid").collect():
            clients[(row[0] or "").strip(PROFILE_WHITESPACE)].add((row[1] or "").strip(PROFILE_WHITESPACE))
    like = defaultdict(list)
    for a, b in _similar(clients):
        like[a].append(b)
        like[b].append(a)
    size = {name: len(ids - {""}) for name, ids in clients.items()}
    want = {(name, size[name], len(others), *min((-size[other], other) for other in others)[::-1])
            for name, others in like.items()}
    found = linkage.similar_client_names(spark, f"{data_dir}/odd").collect()
    assert want and {(*row[:4], -row.closest_clients) for row in found} == want


def test_similar_strings_of_all_lengths(spark):
    pick, names = random.Random(7), set()
    for length in [*range(8, 32), 60, 150]:
        name = "".join(pick.choices("ab公司有限", k=length))
        for _ in range(8):
            names.add(name)
            at = pick.randrange(len(name))
            name = name[:at] + pick.choice(["", "x", "公", "司a"]) + name[at + pick.randint(0, 1):]
    want = _similar(names)
    table = spark.createDataFrame([(name,) for name in [*names, "a", ""]], "name string")
    found = [tuple(row) for row in similar_pairs(table, "name").collect()]
    assert len(want) > 100 and sorted(found) == sorted(want)


def test_strings_one_edit_apart_are_joined_without_comparing(spark, monkeypatch):
    """Many names end alike; only those long enough for two edits are compared one by one."""
    compared, original = [], similar._some_edits_apart
    monkeypatch.setattr(similar, "_some_edits_apart", lambda strings, *rest: compared.append(strings) or original(strings, *rest))
    names = [f"{number:04d} Trading Co" for number in range(0, 3000, 7)] + ["x" * 18, "x" * 20]
    found = similar_pairs(spark.createDataFrame([(name,) for name in names], "name string"), "name").collect()
    assert {tuple(row) for row in found} == _similar(names)
    assert {row.name for row in compared[0].collect()} == {"x" * 18, "x" * 20}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_frozen_periods_match_sql(spark, data_dir, matches_sql, tables):
    matches_sql(history.frozen_period_overlap(spark, f"{data_dir}/{tables}"), history.FROZEN_PERIOD_OVERLAP_SQL,
                f"{data_dir}/{tables}")


def test_overlaps_match_a_nested_loop(spark):
    pick, start = random.Random(8), dt.datetime(2026, 12, 1)

    def spans():
        rows = []
        for key in "abcdef":
            hours = sorted(pick.choices(range(120), k=2 * pick.randint(0, 8)))
            ends = [start + dt.timedelta(hours=hour) for hour in hours]
            rows += [(key, a, b) for a, b in zip(ends[::2], ends[1::2])]
            if pick.random() < 0.5:
                rows.append((key, start + dt.timedelta(hours=120), None))
        return rows

    left, right = spans(), spans()
    late = dt.datetime(2027, 1, 1)
    want = sorted((k, a, c) for k, a, b in left for other, c, d in right
                  if k == other and max(a, c) < min(b or late, d or late))
    tables = [spark.createDataFrame(rows, "k string, start timestamp, end timestamp") for rows in (left, right)]
    found = intervals.overlaps(*tables, "k").select("k", "left.start", "right.start").collect()
    assert want and sorted(map(tuple, found)) == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_missing_status_matches_sql(spark, data_dir, matches_sql, tables):
    matches_sql(streams.status_arrival_stream(spark, f"{data_dir}/{tables}"), streams.STATUS_ARRIVAL_SQL,
                f"{data_dir}/{tables}")


def test_late_rows_correct_reports_across_restarts(spark, data_dir, matches_sql):
    tables, table, checkpoint = f"{data_dir}/odd", fresh_name("watch"), fresh_path(spark, "checkpoints/watch")
    landing = {name: fresh_path(spark, f"landing/{name}") for name in ("ctp_investor", "investor_property")}
    staging, seen = Staging(spark, tables), []
    # The master is ahead at first, and each run starts from the last one's checkpoint.
    for part, names in enumerate([["ctp_investor"], ["ctp_investor", "investor_property"], ["investor_property"]]):
        for name in names:
            half = F.pmod(F.xxhash64("investorid", "ods_load_ts"), F.lit(2)) == part - (name == "investor_property")
            staging[name].where(half).write.mode("append").parquet(landing[name])
        for name in set(landing) - set(names) if part == 0 else ():
            staging[name].limit(0).write.parquet(landing[name])
        arrivals.start_status_watch(spark, landing, table, checkpoint, max_files_per_trigger=1).awaitTermination()
        seen.append({row.client_id for row in arrivals.overdue_clients(spark, table).collect()})
    assert seen[0] - seen[2], "late status rows withdraw reports"
    matches_sql(arrivals.overdue_clients(spark, table), streams.STATUS_ARRIVAL_SQL, tables)
