"""Test concurrent step execution."""

import os
import time
from threading import Barrier

import pytest

from weekledger.concurrency import run_concurrently
from weekledger.sources.folders import exists
from weekledger.sources.scratch import create_scratch_folder, scratch_scope


def test_steps_run_concurrently_and_return_results_in_order(spark):
    barrier = Barrier(2, timeout=30)

    def make_step(name: str):
        return lambda: (barrier.wait(), name)[1]

    assert run_concurrently(spark, make_step("one"), make_step("other")) == [
        "one",
        "other",
    ]


def test_exception_propagates_after_other_steps_finish(spark, tmp_path):
    def slow_step() -> None:
        time.sleep(0.2)
        (tmp_path / "finished").touch()

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert os.listdir(tmp_path) == ["finished"]


def test_steps_inherit_caller_scratch_scope(spark):
    with scratch_scope(spark):
        (folder,) = run_concurrently(spark, lambda: create_scratch_folder(spark))
        assert exists(spark, folder)
    assert not exists(spark, folder)
