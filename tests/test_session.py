"""Shared work folders come from the session's checkpoint setting."""

from ratecraft.session import CHECKPOINT_CONF, ensure_checkpoint_dir, new_run_dir


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    assert base == spark.conf.get(CHECKPOINT_CONF).rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(base)
