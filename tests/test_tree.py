"""Branch tree jobs against recursive DuckDB forms, plus a hand-made tree."""

import pytest

from dimforge.operators.tree import walk_up
from dimforge.plans import tree

JOBS = [
    (tree.branch_ancestors, tree.BRANCH_ANCESTORS_SQL),
    (tree.branch_cycles, tree.BRANCH_CYCLES_SQL),
    (tree.branch_orphan_parents, tree.BRANCH_ORPHAN_PARENTS_SQL),
    (tree.branch_code_levels, tree.BRANCH_CODE_LEVELS_SQL),
    (tree.branch_name_conflicts, tree.BRANCH_NAME_CONFLICTS_SQL),
    (tree.branch_subtree_client_counts, tree.BRANCH_SUBTREE_CLIENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_tree_job_matches_sql(spark, data_dir, matches_sql, job, sql, tables):
    tables_dir = f"{data_dir}/{tables}"
    matches_sql(job(spark, tables_dir), sql, tables_dir)


def test_walk_stops_at_cycles_and_unknown_parents(spark):
    edges = spark.createDataFrame(
        [("FU", "00"), ("00", "FU"), ("01", "FU"), ("0101", "01"), ("010101", "0101"),
         ("0199", "77"), ("5", "5"), ("a", "b"), ("b", "c"), ("c", "a")], "node string, parent string")
    ancestors, cycles = walk_up(edges)
    got = sorted(tuple(r) for r in ancestors.collect())
    assert ("010101", "0101", 1) in got and ("010101", "01", 2) in got
    assert ("010101", "FU", 3) in got and ("010101", "00", 4) in got
    assert not [r for r in got if r[0] == "010101" and r[2] > 4]
    assert ("0199", "77", 1) in got and not [r for r in got if r[0] == "0199" and r[2] > 1]
    assert not [r for r in got if r[0] == "5"]
    assert sorted(tuple(r) for r in cycles.collect()) == [
        ("00", 2), ("5", 1), ("FU", 2), ("a", 3), ("b", 3), ("c", 3)]
