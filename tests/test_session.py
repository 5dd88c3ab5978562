from hirelens.session import checkpoint_root, scratch_path
from hirelens.sources.tables import read_table


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_tables_are_read_without_a_shuffle_unless_asked(spark, small_dir):
    plan = read_table(spark, small_dir, "listings")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert read_table(spark, small_dir, "job_searches", partitions=3).count() == 12
