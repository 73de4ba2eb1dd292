from __future__ import annotations

from types import SimpleNamespace

import pytest

from starloom.concurrency import run_concurrently
from starloom.session import (
    CHECKPOINT_DIR_CONF,
    build_session,
    new_scratch_path,
    shared_folder,
)
from tests.support import settings


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_path_uses_configured_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app"
    )
    cluster_session = SimpleNamespace(
        sparkContext=spark_context, conf={CHECKPOINT_DIR_CONF: "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "snapshot").startswith(
        "hdfs:///shared/starloom/snapshot-"
    )


def test_explicit_conf_overrides_default(spark):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
