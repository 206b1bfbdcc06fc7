
from dimforge.functions.hierarchy import parent_code
from dimforge.plans import branch


def test_parent_code_edge_cases(spark):
    cases = [
        ("FU", "00"), (" FU ", "00"), ("fu", "FU"), ("00", "FU"), ("12", "FU"),
        ("1203", "12"), (" 120304 ", "1203"), ("1203040", "120304"), ("12030405", "120304"),
        ("1203040506", "120304"), ("1", "1"), ("123", "123"), ("12345", "12345"),
        ("  ", ""), (None, None), ("\u3000FU", "\u3000FU"), ("ab\tc", "ab"), ("a\tc", "a\tc"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "departmentid string")
    got = [r[0] for r in df.select(parent_code("departmentid")).collect()]
    assert got == [p for _, p in cases]


def test_branch_rows_keep_broker_padding_and_null_date(spark):
    df = spark.createDataFrame([(" 0102 ", " name ", " 9 "), (None, None, None)],
                               "departmentid string, departmentname string, brokerid string")
    rows = branch.branch_rows(df).collect()
    assert rows[0].asDict() == {
        "branch_id": "0102", "branch_no": "0102", "branch_name": "name", "up_branch_no": "01",
        "branch_type": "0", "data_source": "00", "brokers_id": " 9 ", "ds_date": None}
    assert rows[1].branch_id is None and rows[1].up_branch_no is None
    dated = branch.branch_rows(df, "20261231")
    assert dated.count() == 2
    assert [r.ds_date for r in dated.collect()] == ["20261231", "20261231"]
    assert dict(dated.dtypes)["ds_date"] == "string"


def test_branch_dimension_matches_sql(spark, medium_dir, matches_sql):
    df = branch.branch_dimension(spark, medium_dir, target="branch_dim_test")
    matches_sql(df, branch.BRANCH_DIMENSION_SQL, medium_dir)


def test_branch_dimension_plan_has_no_exchange(spark, small_dir):
    from dimforge.sources.staging import read_staging
    plan = branch.branch_rows(read_staging(spark, small_dir, "department"))._jdf \
        .queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_daily_load_replaces_only_its_partition(spark, medium_dir, matches_sql):
    df = branch.branch_dimension_daily_load(spark, medium_dir, target="branch_daily_test")
    matches_sql(df, branch.BRANCH_DIMENSION_DAILY_LOAD_SQL, medium_dir)
