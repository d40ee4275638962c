"""The shared working folder comes from the session."""

from __future__ import annotations

from sitepulse.session import run_folder, shared_folder


def test_shared_folder_is_the_sessions_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark) == configured.rstrip("/")


def test_run_folders_are_new_for_each_run(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(shared_folder(spark) + "/job/")
