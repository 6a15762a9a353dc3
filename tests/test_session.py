"""Tests for session settings, the shared scratch directory and concurrent jobs."""

from contextlib import ExitStack
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ratemart.session import (
    ROWS_PER_TASK,
    bounded_tasks,
    materialize,
    run_concurrently,
    session_settings,
    shared_folder,
)
from ratemart.sources.storage import passing_scratch


def test_session_settings_are_restored_after_failure(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "x.y": "1"}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("x.y", None),
    ) == ("8", None)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    def make_stub_session(settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        shared_folder(make_stub_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session({}))


def test_scratch_context_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    scoped_files = []
    with passing_scratch(spark):
        run_concurrently(spark, lambda: scoped_files.append(create_scratch_file()))
        assert scoped_files[0].exists()
    assert [
        path.exists() for path in (existing_file, *scoped_files, create_scratch_file())
    ] == [True, False, True]


def test_concurrent_jobs_all_finish_before_error_is_raised(spark):
    start_barrier, counts = Barrier(2, timeout=30), []

    def raise_error():
        start_barrier.wait()
        raise ConnectionError

    def count_rows():
        start_barrier.wait()
        counts.append(spark.range(3).count())

    with pytest.raises(ConnectionError):
        run_concurrently(spark, raise_error, count_rows)
    assert counts == [3]


def test_task_limits_only_tighten_and_persist_until_last_context_exits(spark):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

    def get_settings():
        return [
            spark.conf.get(key)
            for key in (
                split_size_key,
                advisory_size_key,
                "spark.sql.shuffle.partitions",
            )
        ]

    with session_settings(
        spark, {split_size_key: "1GB", advisory_size_key: "8k"}
    ), ExitStack() as first, ExitStack() as second:
        first.enter_context(bounded_tasks(spark, 99 * ROWS_PER_TASK + 1))
        second.enter_context(bounded_tasks(spark))
        first.close()
        assert get_settings() == [str(16 * 2**20), "8k", "100"]
        second.close()
        assert get_settings() == ["1GB", "8k", "8"]


@pytest.mark.parametrize("own, applied", [("0", "16"), ("4", "4")])
def test_bounded_tasks_sets_concurrent_writers_unless_already_configured(
    spark, own, applied
):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    with session_settings(spark, {key: own}):
        with bounded_tasks(spark, open_files=16):
            assert spark.conf.get(key) == applied
        assert spark.conf.get(key) == own
