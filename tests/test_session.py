import os

from mercato.session import DEFAULT_CONF, path_exists, scratch_dir


def test_scratch_folders_are_new_and_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b
    assert a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
    assert not path_exists(spark, a)


def test_path_exists(spark, tmp_out):
    assert path_exists(spark, tmp_out)
    assert not path_exists(spark, os.path.join(tmp_out, "missing"))


def test_session_defaults(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == DEFAULT_CONF["spark.sql.session.timeZone"]
