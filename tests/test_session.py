import threading

import pytest

from spokehouse.session import (
    SHUFFLE_PARTITIONS,
    concurrently,
    local_shuffle_partitions,
)
from spokehouse.sources import scratch


def test_local_shuffle_partitions_respects_explicit_setting_and_restores_default(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, 77)
    with local_shuffle_partitions(session):
        assert session.conf.get(SHUFFLE_PARTITIONS) == "77"

    session.conf.unset(SHUFFLE_PARTITIONS)
    with local_shuffle_partitions(session):
        assert (
            int(session.conf.get(SHUFFLE_PARTITIONS))
            == spark.sparkContext.defaultParallelism
        )
    assert session.conf.get(SHUFFLE_PARTITIONS, None) is None


def test_concurrently_waits_for_other_jobs_before_raising(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError):
        concurrently(
            spark,
            [
                fail,
                lambda: failure_event.wait() and results.append(spark.range(3).count()),
            ],
        )
    assert results == [3]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(spark)
