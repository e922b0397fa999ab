"""Scratch folders and written staging tables under the session's checkpoint folder."""

from roadhealth.workspace import checkpoint_root, materialize, new_run_folder


def test_run_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_returns_the_same_rows_from_a_written_table(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    out = materialize(df.where("k > 0"), "test")
    rows = sorted((tuple(r) for r in out.collect()), key=str)
    assert rows == sorted([(1, "a"), (2, None), (2, None)], key=str)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "LocalTableScan" not in plan
