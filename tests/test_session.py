"""Shared folders come from the session's settings."""

from __future__ import annotations

from pitchtrace import session


def test_shared_folder_outlives_the_session(spark):
    folder = session.shared_dir(spark)
    of_this_session = spark.sparkContext.getCheckpointDir()
    assert f"{folder}/" in of_this_session and not of_this_session.endswith(folder)


def test_two_staged_results_live_side_by_side(spark):
    one, two = (session.stage(spark.range(n)) for n in (3, 5))
    assert (one.count(), two.count()) == (3, 5)


def test_output_folder_follows_the_setting(spark):
    base = spark.conf.get(session.OUTPUT_DIR_CONF)
    assert session.output_dir(spark, "job") == f"{base.rstrip('/')}/job"
