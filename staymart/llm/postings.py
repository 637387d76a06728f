"""Find keys shared by multiple items, optimized for data where nearly all keys belong to a single item.

A posting is a pair of a 64-bit key and a 64-bit item. Postings are shuffled as packed binary per hash bucket,
at 16 bytes each, and only those with a shared key are expanded into rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.llm.arrays import find_run_boundaries
from staymart.llm.frames import checkpoint
from staymart.llm.memory import releasing_memory
from staymart.llm.text import (
    SLICE_BYTES,
    binary_array,
    iter_text_slices,
    to_utf8_buffer,
)

POSTINGS_PER_BUCKET = 250_000
POSTINGS_IN_MEMORY = 1_000_000

# Maps an array of payloads to their concatenated keys and the key count per payload.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def build_text_postings(
    batch: pa.RecordBatch, key_fn: KeyFunction, slice_bytes: int = SLICE_BYTES
) -> np.ndarray:
    """Build (key, item) postings from the ``payload`` text of each distinct ``item`` in a batch."""
    distinct_items, first_indices = np.unique(
        batch["item"].to_numpy(), return_index=True
    )
    slice_results = map(
        key_fn, iter_text_slices(batch["payload"].take(first_indices), slice_bytes)
    )
    keys, counts = map(np.concatenate, zip(*slice_results))
    return np.column_stack([keys.view(np.int64), np.repeat(distinct_items, counts)])


def find_shared_postings(
    df: DataFrame,
    postings_fn: Callable[[pa.RecordBatch], np.ndarray],
    expected_count: int,
) -> DataFrame:
    """Return the distinct ``key`` and ``item`` pairs whose key belongs to more than one item.

    ``postings_fn`` converts a batch of rows to postings. ``expected_count``, the estimated number of postings, sets
    the bucket count. To limit skew, a hot key sends only two postings per sorted run to its own bucket; the rest
    are already known to be shared and go to a salted bucket.
    """
    num_buckets = max(
        expected_count // POSTINGS_PER_BUCKET,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    @releasing_memory
    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(postings_fn(batch))
            if sum(map(len, buffer)) >= POSTINGS_IN_MEMORY:
                yield from _partition_postings(np.concatenate(buffer), num_buckets)
                buffer = []
        if sum(map(len, buffer)):
            yield from _partition_postings(np.concatenate(buffer), num_buckets)

    def find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        data, _ = to_utf8_buffer(bucket["postings"].combine_chunks())
        shared, _ = _preaggregate_postings(data.view(np.int64).reshape(-1, 2))
        return pa.table({"key": shared[:, 0], "item": shared[:, 1]})

    packed_postings = df.mapInArrow(pack_postings, "bucket BIGINT, postings BINARY")
    shared_postings = packed_postings.groupBy("bucket").applyInArrow(
        find_shared_in_bucket, "key BIGINT, item BIGINT"
    )
    return checkpoint(shared_postings.distinct())


def _preaggregate_postings(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings with shared keys and up to two with distinct items per key, both sorted by key."""
    postings = postings.take(np.argsort(postings[:, 0].copy()), axis=0)
    keys, items = postings.T
    is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
    group_ids = np.cumsum(is_group_start)
    item_changes = 1 + np.flatnonzero(~is_group_start[1:] & (items[1:] != items[:-1]))
    is_shared = np.zeros(group_ids[-1] + 1, bool)
    is_representative = is_group_start.copy()
    is_shared[group_ids[item_changes]] = True
    is_representative[
        item_changes[find_run_boundaries(group_ids[item_changes])[:-1]]
    ] = True
    return postings.compress(is_shared[group_ids], axis=0), postings.compress(
        is_representative, axis=0
    )


def _partition_postings(
    postings: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    shared, representatives = _preaggregate_postings(postings)
    for subset, salt in (
        (representatives, 0),
        (shared, int(postings.sum()) % num_buckets),
    ):
        bucket_ids = (((subset[:, 0] >> 33) + (1 << 30)) * num_buckets) >> 31
        bounds = find_run_boundaries(bucket_ids)
        packed_postings = binary_array(subset, 16 * bounds)
        yield pa.record_batch(
            {
                "bucket": (bucket_ids[bounds[:-1]] + salt) % num_buckets,
                "postings": packed_postings,
            }
        )
