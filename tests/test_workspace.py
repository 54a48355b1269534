"""The shared workspace follows the session's checkpoint folder."""

from churnflow.sources.workspace import new_folder, shared_root, unique_name


def test_workspace_folders_are_fresh_and_under_the_root(spark):
    root = shared_root(spark)
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert unique_name("a-b c") != unique_name("a-b c") and "-" not in unique_name("a-b c")


def test_configured_checkpoint_folder_is_used(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert shared_root(spark) == configured.rstrip("/")
    else:
        assert shared_root(spark).startswith(spark.sparkContext.getCheckpointDir().rsplit("/", 1)[0])
