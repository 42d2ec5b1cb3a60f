"""Tests for scratch storage and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from pricetide.runtime import filesystem, scratch
from pricetide.runtime.session import run_concurrently


def test_scratch_tables_are_written_to_session_shared_folder(spark):
    (file,) = scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
    assert not any(filesystem.exists(spark, file) for file in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_run_concurrently_raises_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
