"""Idempotent streaming operators whose results do not depend on the order in which rows arrive."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from staymart.operators.frames import aggregate, project
from staymart.sources.buckets import Layout
from staymart.sources.warehouse import Warehouse


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Stateful ``dropDuplicates`` does no partial aggregation before its shuffle, so all duplicates of a hot row
    would go to one task. To limit that skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def top_row_per_key(
    stream: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: str = "max_by",
    **extra_aggs: str,
) -> DataFrame:
    """Return the top row across all batches for each key in the current batch.

    The top row has the highest ``order_by`` value, or the lowest when ``agg_func`` is ``min_by``. This is an
    update-mode aggregation: new rows are compared with the current top row in Spark's state store, so no table
    lookup is needed, and hot keys are partially aggregated before the shuffle. ``extra_aggs`` defines additional
    aggregates per key.
    """
    value_columns = [column for column in stream.columns if column not in key]
    top_row_expr = (
        f"{agg_func}(struct({', '.join(value_columns)}), struct({', '.join(order_by)}))"
    )
    return aggregate(stream, key, best=top_row_expr, **extra_aggs).select(
        *key, "best.*", *extra_aggs
    )


@dataclass(frozen=True)
class GroupSummary:
    """An incrementally maintained table of summaries per ``group``, over rows that later records can update.

    An old value cannot be retracted from a minimum or a version history, so the current row for each key (see
    ``top_row_per_key``) is stored in a second table clustered by group. Each batch recomputes only the groups that
    gain or lose rows and reads only their buckets. A large group is distributed across tasks like any other input.
    """

    table: str
    key: tuple[str, ...]
    rank: tuple[str, ...]
    group: str
    summarise: Callable[[DataFrame], DataFrame]
    choose: str = "max_by"

    def in_force(self, stream: DataFrame) -> DataFrame:
        """Return the current row for each key, with all the ``groups`` that the key has appeared in.

        The state tracks these groups because the row may have to be deleted from a previous one.
        """
        return top_row_per_key(
            stream,
            self.key,
            self.rank,
            self.choose,
            groups=f"collect_set(struct({self.group}))",
        )

    def apply(self, warehouse: Warehouse, updates: DataFrame) -> None:
        rows_table = f"{self.table}_rows"
        non_group_keys = [column for column in self.key if column != self.group]
        stale_keys = project(updates, *non_group_keys, "inline(groups)")
        rows = warehouse.upsert(
            rows_table,
            updates.drop("groups"),
            stale_keys.columns,
            stale_keys,
            Layout((self.group,)),
        )
        affected_groups = stale_keys.select(self.group).distinct()
        if warehouse.has(self.table):
            rows = warehouse.rows_of(rows_table, affected_groups)
        warehouse.upsert(
            self.table, self.summarise(rows), [self.group], affected_groups
        )
