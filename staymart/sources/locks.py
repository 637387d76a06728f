"""A lease-based distributed lock for threads, processes and machines, backed only by a shared folder.

A run writes its own lock file to the lock folder and then lists the folder. It acquires the lock if there is no other
unexpired lock file; otherwise it deletes its file and retries with backoff. Of any two competing runs, at least one
sees the other, so this needs only strongly consistent listings and not atomic create, which object stores lack.

The holder renews its lease periodically. A crashed run's lock file is ignored once its lease expires.
"""

import random
import time
from threading import Event, Thread
from uuid import uuid4

from pyspark.sql import SparkSession

from staymart.sources.files import SharedPath

LEASE_SETTING = "spark.staymart.leaseSeconds"
DEFAULT_LEASE_SECONDS = 120

_INITIAL_BACKOFF_SECONDS = 0.05
_MAX_BACKOFF_SECONDS = 1.0


class LockLostError(RuntimeError):
    """Raised when a run stalls long enough that another may have acquired its lock. It is safe to retry."""


class FolderLock:
    """A context manager that blocks until it acquires the lock in ``folder`` and releases it on exit."""

    def __init__(self, spark: SparkSession, folder: str):
        self._lease = int(spark.conf.get(LEASE_SETTING, str(DEFAULT_LEASE_SECONDS)))
        self._name = f"{uuid4().hex}.{self._lease}"
        self._folder, self._ticket = SharedPath(spark, folder), SharedPath(
            spark, f"{folder}/{self._name}"
        )
        self._released, self._renewer = Event(), Thread(
            target=self._keep_renewing, daemon=True
        )
        self._safe_until = 0.0

    def __enter__(self) -> "FolderLock":
        backoff_seconds = _INITIAL_BACKOFF_SECONDS
        while not self._try_to_take():
            time.sleep(random.uniform(0, backoff_seconds))
            backoff_seconds = min(2 * backoff_seconds, _MAX_BACKOFF_SECONDS)
        self._renewer.start()
        return self

    def __exit__(self, *_) -> None:
        self._released.set()
        self._renewer.join()
        self._ticket.remove_touched()

    def verify(self) -> None:
        """Raise ``LockLostError`` unless the lease was held continuously and at least a quarter of it remains."""
        if time.monotonic() > self._safe_until:
            raise LockLostError(self._folder.qualified())

    def _try_to_take(self) -> bool:
        self._safe_until = self._renew()
        # Both timestamps come from the file system, so clock skew between machines does not matter.
        mtimes = self._folder.modification_times()
        now = mtimes.pop(self._name)
        if any(
            now - mtime < int(name.rpartition(".")[2]) for name, mtime in mtimes.items()
        ):
            self._ticket.remove_touched()
            return False
        return True

    def _renew(self) -> float:
        start_time = time.monotonic()
        self._ticket.touch()
        return start_time + 0.75 * self._lease

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._lease / 6):
            new_deadline = self._renew()
            if time.monotonic() > self._safe_until:
                return
            self._safe_until = new_deadline
