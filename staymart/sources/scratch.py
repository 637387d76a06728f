"""Per-application scratch storage in the shared folder set by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from staymart.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Rental tables are mostly hexadecimal IDs. Spark's default codec does not compress them, while zstd halves their size.
HIGH_COMPRESSION_CODEC = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, deleted when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope.get() or _session_folder(spark, shared_folder(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit, so they do not accumulate during a long run."""
    with _temp_folder(spark, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(
    frame: DataFrame, *partition_by: str, codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. It also gives downstream steps column
    pruning and accurate size statistics for choosing a join strategy.
    """
    return _written(
        frame, scratch_folder(frame.sparkSession, "table"), *partition_by, codec=codec
    )


@contextmanager
def loop_table(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes loop state. Each call writes a new table, then deletes the previous one.

    The last table is deleted when the context exits, so the result must be saved elsewhere before then.
    """
    with ExitStack() as stack:

        def checkpoint(frame: DataFrame) -> DataFrame:
            with stack.pop_all():
                return _written(
                    frame, f"{stack.enter_context(_temp_folder(spark, 'loop'))}/table"
                )

        yield checkpoint


def _written(
    frame: DataFrame, path: str, *partition_by: str, codec: str | None = None
) -> DataFrame:
    frame.write.partitionBy(*partition_by).parquet(path, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _temp_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    return SharedPath(
        spark, _session_folder(spark, shared_folder(spark))
    ).new_passing_folder(prefix)


@cache
def _session_folder(spark: SparkSession, shared: str) -> str:
    return SharedPath(spark, shared).new_session_folder("staymart")
