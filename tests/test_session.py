"""The working folder comes from the session's checkpoint setting."""

import threading

import pytest

from reviewprep.session import set_job_conf, checkpoint_root, new_work_dir, run_together


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/x-")


def test_jobs_run_together_end_before_an_error_is_raised(spark):
    done = []

    def fail():
        raise ValueError("made up for this test")

    with pytest.raises(ValueError):
        run_together(spark, fail, *[lambda i=i: done.append(spark.range(i).count()) for i in range(5)])
    assert sorted(done) == list(range(5))


def test_a_long_job_does_not_hold_up_the_others(spark):
    both = threading.Barrier(2)  # passed only if the third job starts while the first still runs
    run_together(spark, lambda: both.wait(20), lambda: None, lambda: both.wait(20), at_once=2)


def test_a_popular_product_is_dealt_over_several_tasks(spark):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        set_job_conf(spark)
        assert spark.conf.get(key) == "32m"
        spark.conf.set(key, "1m")
        set_job_conf(spark)
        assert spark.conf.get(key) == "1m"  # a session's own setting stays
    finally:
        spark.conf.unset(key)
        if before is not None:
            spark.conf.set(key, before)
