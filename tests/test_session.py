"""The work folder comes from the session's checkpoint setting."""

from kegline.session import new_path, work_dir


def test_work_dir_follows_the_checkpoint_setting(spark):
    folder = work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and folder == configured.rstrip("/")


def test_new_paths_are_fresh_and_under_the_work_dir(spark):
    a, b = new_path(spark, "silver"), new_path(spark, "silver")
    assert a != b
    assert a.startswith(work_dir(spark) + "/kegline/silver-")
