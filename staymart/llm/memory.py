"""Utilities for limiting the memory usage of Python workers in long-running jobs.

Spark reuses Python workers across tasks, and their allocators retain freed memory. Unless that memory is released
explicitly, a worker carries the peak usage of earlier operators into later ones.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 8 << 20

# Signature of the per-partition function passed to ``mapInArrow``.
ArrowBatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``MAX_BATCH_BYTES``, unless the session already sets a limit.

    Each batch is copied several times off-heap during the transfer. A row larger than the limit is not split.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))


def releasing_memory(task: ArrowBatchTransform) -> ArrowBatchTransform:
    """Wrap ``task`` to release unused memory after it yields its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Return freed memory to the OS from the Arrow memory pool and the C heap, which numpy and tokenizers use."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
