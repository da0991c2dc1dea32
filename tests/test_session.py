"""Test that scratch space and checkpoints use storage shared by all executors."""

import os
from types import SimpleNamespace

import pytest

from barolake.session import (
    cached,
    checkpoint,
    map_concurrently,
    make_scratch_path,
    get_shared_dir,
)


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))


def test_scratch_paths_are_unique_and_under_configured_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert make_scratch_path(cluster_session, "x").startswith("hdfs:///shared/x-")
    assert make_scratch_path(cluster_session, "x") != make_scratch_path(
        cluster_session, "x"
    )


def test_only_local_session_falls_back_to_temp_dir():
    assert os.path.isdir(get_shared_dir(make_fake_session("local[2]", {})))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))


def test_checkpoints_are_written_to_shared_dir(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cached_coalesces_small_result_then_unpersists_and_restores_conf(spark):
    conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    original_value = spark.conf.get(conf_key)
    with cached(spark.range(100).selectExpr("id DIV 100").distinct()) as cached_df:
        assert cached_df.count() == cached_df.rdd.getNumPartitions() == 1
    assert spark.conf.get(conf_key) == original_value and not cached_df.is_cached


def test_concurrent_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])
