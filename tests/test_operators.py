import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starload.operators.keys import assign_keys
from starload.operators.rows import first_arrivals, latest_per_key, merge_upsert, new_key_rows

SCHEMA = "k int, a string, b string"


def test_merge_upsert_overwrites_with_nulls_and_inserts_null_keys(spark):
    target = spark.createDataFrame([(1, "x", "y"), (2, "p", "q"), (None, "n", "n")], SCHEMA)
    source = spark.createDataFrame([(1, None, "z"), (3, "new", None), (None, "m", "m")], SCHEMA)
    got = sorted(map(tuple, merge_upsert(target, source, "k", ["a", "b"]).collect()), key=str)
    assert got == sorted([(1, None, "z"), (2, "p", "q"), (3, "new", None), (None, "n", "n"), (None, "m", "m")],
                         key=str)


def test_insert_only_keeps_repeats_of_new_keys_and_ignores_known(spark):
    target = spark.createDataFrame([(1, "x", "y")], SCHEMA)
    source = spark.createDataFrame([(1, "changed", "y"), (2, "a", "b"), (2, "a", "b"), (None, "n", "n")], SCHEMA)
    got = sorted(map(tuple, new_key_rows(target, source, "k").collect()), key=str)
    assert got == sorted([(2, "a", "b"), (2, "a", "b"), (None, "n", "n")], key=str)


def test_insert_only_does_not_shuffle_the_keys_of_a_large_table(spark, tmp_dir):
    spark.range(3_000_000).selectExpr("CAST(hash(id) AS INT) AS k", "'x' AS a", "'y' AS b").write.parquet(f"{tmp_dir}/loaded")
    spark.createDataFrame([(1, "new", "n")], SCHEMA).write.parquet(f"{tmp_dir}/delivery")
    loaded, delivery = spark.read.parquet(f"{tmp_dir}/loaded"), spark.read.parquet(f"{tmp_dir}/delivery")
    plan = new_key_rows(loaded, delivery, "k")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [k" in plan and "LeftSemi, BuildRight" in plan


def test_first_arrivals_is_a_run_by_run_insert_only_load(spark):
    rows = [(1, "a", 1), (1, "b", 2), (2, "c", 2), (2, "c", 2), (None, "n", 1), (None, "m", 3), (3, "d", 3)]
    lines = spark.createDataFrame(rows, "k int, v string, run int")
    got = sorted(map(tuple, first_arrivals(lines, "k", "run").collect()), key=str)
    # Brute force: apply the runs one after another.
    table = []
    for run in (1, 2, 3):
        known = {r[0] for r in table if r[0] is not None}
        table += [r for r in rows if r[2] == run and (r[0] is None or r[0] not in known)]
    assert got == sorted(table, key=str)


def test_latest_per_key_breaks_ties_nulls_last(spark):
    df = spark.createDataFrame([(1, None, "z"), (1, "b", "a"), (1, "b", None), (None, "q", "q"), (None, "p", "x")],
                               SCHEMA)
    got = sorted(map(tuple, latest_per_key(df, ["k"], [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()])
                     .collect()), key=str)
    assert got == sorted([(1, "b", "a"), (None, "p", "x")], key=str)


def test_assign_keys_equals_a_global_row_number(spark):
    rnd = random.Random(7)
    rows = []
    for run in range(3):
        keys = rnd.sample(range(-200_000, 300_000), 400)
        rows += [(run, k) for k in keys] + [(run, None)]
    df = spark.createDataFrame(rows, "run int, k int")
    got = assign_keys(df, "sk", "k", 11, run_col="run")
    expected = df.withColumn("sk", F.row_number().over(Window.orderBy("run", F.col("k").asc_nulls_last())) + 10)
    assert got.exceptAll(expected).count() == 0
    assert got.count() == len(rows)


def test_warehouse_increments_add_up(spark, tmp_dir):
    from starload.sources.warehouse import Warehouse

    wh = Warehouse(spark, tmp_dir, {"bronze": {"t": spark.createDataFrame([], "k int").schema}})
    for i in range(4):
        wh.stage("bronze", f"r{i}", {"t": (spark.createDataFrame([(i,), (i,)], "k int"), "increment")})
    wh.stage("bronze", "r2", {"t": (spark.createDataFrame([(22,)], "k int"), "increment")})  # a repeated run
    assert sorted(r.k for r in wh.read("bronze", "t").collect()) == [0, 0, 1, 1, 3, 3, 22]
    assert sorted(r.k for r in wh.read("bronze", "t", before="r2").collect()) == [0, 0, 1, 1]


def test_a_commit_is_kept_without_a_spark_job(spark, tmp_dir):
    from starload.sources.warehouse import Warehouse

    wh = Warehouse(spark, f"{tmp_dir}/wh", {})
    row = {"check": "fk_resolves", "table_name": "dim_störe", "violations": 2, "passed": False}
    spark.sparkContext.setJobGroup("commit", "commit")
    wh.keep_report("silver", "r1", [row])
    wh.publish("gold", "r1")
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("commit")) == []
    spark.sparkContext.setJobGroup("other", "other")
    with open(f"{tmp_dir}/wh/_commits/_000000003-cut.json", "w") as file:
        file.write('{"seq": 3, "run_')  # a commit that was cut off while it was written
    later = Warehouse(spark, f"{tmp_dir}/wh", {})
    assert later.commits == wh.commits and later.reports() == [("r1", "silver", [row])]
