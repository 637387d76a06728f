"""Tests for locking and lease expiry with concurrent, stalled and crashed runs."""

import os
import time
from pathlib import Path

import pytest

from staymart.session import map_concurrently
from staymart.sources.locks import LEASE_SETTING, FolderLock, LockLostError
from staymart.sources.warehouse import Warehouse


def test_concurrent_commits_do_not_lose_updates(spark, warehouse):
    def commit(run_id: int) -> None:
        with handles[run_id].transaction():
            handles[run_id].set_note(f"run.{run_id}", {})

    handles = [Warehouse(spark, warehouse.root) for _ in range(8)]
    map_concurrently(spark, commit, range(8))
    assert Warehouse(spark, warehouse.root).note_names() == [
        f"run.{run_id}" for run_id in range(8)
    ]


def test_lock_holder_reads_latest_committed_state(spark, warehouse):
    def increment_counter(_) -> None:
        with Warehouse(spark, warehouse.root).locked(
            "counter"
        ) as handle, handle.transaction():
            handle.set_note(
                "counter", {"runs": (handle.note("counter") or {"runs": 0})["runs"] + 1}
            )

    map_concurrently(spark, increment_counter, range(8))
    assert Warehouse(spark, warehouse.root).note("counter") == {"runs": 8}


def test_orphaned_lock_file_blocks_only_until_lease_expires(spark, tmp_path):
    (tmp_path / "dead.2").touch()
    with FolderLock(spark, str(tmp_path)):
        assert time.time() - os.path.getmtime(tmp_path / "dead.2") > 1.9
    assert [lock_file.name for lock_file in tmp_path.iterdir()] == ["dead.2"]


def test_lock_holder_renews_lease(spark, tmp_path, settings):
    settings({LEASE_SETTING: "3"})
    with FolderLock(spark, str(tmp_path)):
        [lock_file] = Path(tmp_path).iterdir()
        initial_mtime = lock_file.stat().st_mtime
        deadline = time.time() + 30
        while lock_file.stat().st_mtime == initial_mtime:
            assert time.time() < deadline
            time.sleep(0.05)


def test_stalled_run_cannot_commit_after_lease_expires(
    spark, warehouse, settings, monkeypatch
):
    monkeypatch.setattr(FolderLock, "_keep_renewing", lambda lock: None)
    settings({LEASE_SETTING: "1"})
    with pytest.raises(LockLostError), warehouse.locked(
        "hourly"
    ), warehouse.transaction():
        warehouse.set_note("late", {})
        time.sleep(1)
    assert Warehouse(spark, warehouse.root).note_names() == []
