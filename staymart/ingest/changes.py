"""Change log of raw table updates that have not yet been applied to the marts.

A load records its changes in the same commit as its merge, and a job clears them in the commit that publishes its
marts. Pending changes therefore survive a crash or a failed quality gate in between, and accumulate across loads.
"""

from pyspark.sql import DataFrame

from staymart.operators.frames import aggregate, empty_table, signed_union
from staymart.sources.schemas import RAW_COLUMNS, SCHEMAS, SOURCES
from staymart.sources.warehouse import Warehouse


class PendingChanges:
    """Per-source change log in which merged rows have a ``_sign`` of 1 and the rows they replaced have -1.

    A record that was redelivered unchanged has a single row with a ``_sign`` of 0.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    def add(
        self, source: str, merged_rows: DataFrame, replaced_rows: DataFrame
    ) -> DataFrame:
        """Append the changes from a merge with one row per key, and return the appended rows."""
        return self._warehouse.append(
            f"changes.{source}",
            _compute_net_changes(source, signed_union(merged_rows, replaced_rows)),
        )

    def add_everything(self, source: str) -> None:
        """Mark a source as fully rewritten."""
        self._warehouse.set_note(f"changes.{source}", {"everything": True})

    def are_everything(self, source: str) -> bool:
        return self._warehouse.note(f"changes.{source}") is not None

    def exist(self, source: str) -> bool:
        return self._warehouse.has(f"changes.{source}") or self.are_everything(source)

    def delivered(self, source: str) -> DataFrame:
        """Return all rows recorded by ``add``."""
        if self._warehouse.has(f"changes.{source}"):
            return self._warehouse.read(f"changes.{source}")
        return empty_table(
            self._warehouse.spark, f"{SCHEMAS[SOURCES[source].table]}, _sign BIGINT"
        )

    def altered(self, source: str) -> DataFrame:
        """Return rows changed by any merge, even if later reverted, since another job may have read them in between."""
        return self.delivered(source).where("_sign <> 0")

    def net(self, source: str) -> DataFrame:
        """Return the net changes across all pending merges: at most one added and one removed row per key."""
        return _compute_net_changes(source, self.altered(source)).where("_sign <> 0")

    def clear(self, source: str) -> None:
        self._warehouse.drop(f"changes.{source}")
        self._warehouse.set_note(f"changes.{source}", None)


def _compute_net_changes(source: str, changes: DataFrame) -> DataFrame:
    """Sum ``_sign`` over rows that differ only in their ingestion metadata."""
    data_columns = list(RAW_COLUMNS[SOURCES[source].table])
    return aggregate(
        changes,
        data_columns,
        row_id="max(row_id)",
        loaded_at="max(loaded_at)",
        _sign="sum(_sign)",
    )
