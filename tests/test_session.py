"""Tests for shared scratch storage and concurrent job execution."""

from types import SimpleNamespace

import pytest

from starlift import session
from tests.support import settings


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = session.get_checkpoint_folder(spark)
    assert checkpoint_dir == spark.conf.get(session.CHECKPOINT_SETTING, checkpoint_dir)
    assert session.create_scratch_folder(spark, "trial").startswith(
        f"{checkpoint_dir.rstrip('/')}/trial-"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staged_data_is_deleted_on_context_exit(spark):
    with session.staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
    with settings(spark, {"spark.sql.files.ignoreMissingFiles": True}):
        assert staged_df.count() == 0


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert session.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
