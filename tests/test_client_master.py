from dimforge.functions.translate import CodeBook
from dimforge.plans import client
from dimforge.sources.staging import Staging


def test_client_master_matches_sql(spark, medium_dir, matches_sql):
    df = client.client_master(spark, medium_dir, target="client_master_test")
    assert df.columns == client.CLIENT_COLUMNS
    matches_sql(df, client.CLIENT_MASTER_SQL, medium_dir)


def test_client_master_plan_is_jvm_only(spark, small_dir):
    staging = Staging(spark, small_dir)
    rows = client.client_master_rows(staging, CodeBook(staging["code_book"]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_daily_load_keeps_other_partitions(spark, medium_dir, matches_sql):
    df = client.client_master_daily_load(spark, medium_dir, target="client_daily_test")
    matches_sql(df, client.CLIENT_MASTER_DAILY_LOAD_SQL, medium_dir)


def test_incremental_merge_equals_full_rebuild(spark, data_dir, matches_sql):
    for tables in ["sf0.01", "odd"]:
        d = f"{data_dir}/{tables}"
        df = client.client_master_incremental(spark, d, target=f"client_incr_{tables.replace('.', '')}")
        matches_sql(df, client.CLIENT_MASTER_SQL, d)


def test_salted_hot_keys_give_the_same_rows(spark, data_dir):
    from tests.compare import spark_rows
    from dimforge.operators import assemble as asm

    for tables in ["sf0.01", "odd"]:
        staging = Staging(spark, f"{data_dir}/{tables}")
        master, sides = client.client_sources(staging)
        hot = asm.hot_keys(master, "investorid", 2)
        assert hot
        plain = asm.assemble(master, "investorid", sides, hot_key_rows=None)
        salted = asm.assemble(master, "investorid", sides, hot_key_rows=2, salt_buckets=4)
        cols = ["m_investorid", "m_ods_load_ts", "c_ods_load_ts", "s_ods_load_ts", "t_ods_load_ts",
                "a_idcardaddress", "e_education"]
        assert spark_rows(salted.select(cols)) == spark_rows(plain.select(cols))
        assert "m__salt" not in salted.columns
