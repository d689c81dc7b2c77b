from salesflow.session import checkpoint_root, checkpointed, fresh_folder


def test_checkpoint_root_uses_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_checkpointed_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    frozen = checkpointed(df)
    assert sorted(r.v for r in frozen.collect()) == list(range(0, 20, 2))
    assert "Range" not in frozen._jdf.queryExecution().optimizedPlan().toString()
