"""Approximate jobs checked against exact counts within their stated error bounds."""

import duckdb
import pytest

from dimforge.plans import approx


def exact(tables_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ctp_investor AS SELECT * FROM read_parquet('{tables_dir}/ctp_investor.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_clients_within_five_percent(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"
    want = dict(exact(d, "SELECT trim(departmentid, ' '), count(DISTINCT nullif(trim(investorid, ' '), '')) "
                         "FROM ctp_investor GROUP BY 1"))
    got = {r.branch_id: r.approx_clients for r in approx.approx_distinct_clients_by_branch(spark, d).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"
    n = exact(d, "SELECT count(*) FROM ctp_investor")[0][0]
    counts = dict(exact(d, "SELECT city, count(*) FROM ctp_investor WHERE city IS NOT NULL GROUP BY 1"))
    got = {r.city: r.approx_rows for r in approx.approx_city_heavy_hitters(spark, d).collect()}
    for city, c in counts.items():
        if c >= 0.01 * n:
            assert city in got
        if c < 0.005 * n:
            assert city not in got
    for city, est in got.items():
        assert abs(est - counts[city]) <= 0.005 * n


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quartiles_rank_error(spark, data_dir, tables):
    d = f"{data_dir}/{tables}"
    rows = exact(d, "SELECT trim(brokerid, ' '), trim(opendate, ' ') FROM ctp_investor "
                    "WHERE regexp_full_match(trim(opendate, ' '), '[0-9]{8}')")
    groups = {}
    for b, v in rows:
        groups.setdefault(b, []).append(v)
    got = {r.brokerid: r for r in approx.approx_open_date_quartiles(spark, d).collect()}
    assert set(got) == set(groups)
    for b, values in groups.items():
        values.sort()
        n = len(values)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            v = got[b][name]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (b, name, v)
