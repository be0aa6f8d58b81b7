"""Tests for scratch storage and parallel execution of Spark actions."""

from __future__ import annotations

import threading
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tallyhouse.parallel import run_in_parallel
from tallyhouse.scratch import (
    checkpoint_with_count,
    materialize,
    scratch_scope,
    get_scratch_root,
)
from tests.support import local_path


def folder_of(rows) -> Path:
    return local_path(rows.inputFiles()[0]).parent


def test_intermediate_results_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert folder_of(materialize(spark.range(3))).parent == checkpoint_dir
    assert checkpoint_with_count(spark.range(3))[1] == 3
    assert local_path(spark.sparkContext.getCheckpointDir()).parent == checkpoint_dir


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse_dir(
    spark, tmp_path
):
    context = Mock(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        sparkContext=context, conf=conf, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(get_scratch_root(session)).parent == tmp_path


def test_scratch_scope_cleans_up_only_its_own_tables_on_failure(spark):
    unscoped_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        scoped_dfs = [
            materialize(spark.range(3)),
            *run_in_parallel(spark, lambda: materialize(spark.range(3))),
        ]
        folders = list(map(folder_of, scoped_dfs))
        raise ZeroDivisionError
    assert not any(folder.exists() for folder in folders)
    assert unscoped_df.count() == 3


def test_run_in_parallel_runs_concurrently_and_preserves_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_and_return(value: str) -> str:
        barrier.wait()
        return value

    assert run_in_parallel(
        spark, lambda: wait_and_return("a"), lambda: wait_and_return("b")
    ) == ["a", "b"]


def test_run_in_parallel_raises_after_remaining_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
