"""Per-update deltas and value lookups for the tested columns of staging views and stored models."""

from collections.abc import Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.operators.frames import signed_union
from staymart.operators.joins import semi_join
from staymart.plans.models import Models
from staymart.plans.refresh import Refresh


class _ViewLineage(NamedTuple):
    """Lineage of a view whose tested columns each derive from one row of ``source``.

    ``cluster`` is the view column that exposes the source's clustering key.
    """

    source: str
    cluster: str | None = None


TRACKED_VIEWS = {
    "stg_leads": _ViewLineage("raw_leads", "lead_id"),
    "stg_orders": _ViewLineage("raw_orders", "order_id"),
    "stg_transactions": _ViewLineage("raw_transactions", "transaction_id"),
    "stg_messages": _ViewLineage("raw_messages", "thread_id"),
    "stg_properties": _ViewLineage("raw_properties", "property_id"),
    "stg_airbnb_data": _ViewLineage("raw_properties", "property_id"),
    "stg_airbnb_reviews": _ViewLineage("raw_property_reviews", "review_id"),
    "stg_property_calendar": _ViewLineage("raw_property_calendar"),
    "stg_property_owners": _ViewLineage("ownership", "property_id"),
    "stg_property_amenities": _ViewLineage("amenities", "property_id"),
    "stg_property_descriptions": _ViewLineage("descriptions", "property_id"),
    "stg_property_rules": _ViewLineage("rules", "property_id"),
    "stg_channel_links": _ViewLineage("channel_links", "property_id"),
    "stg_channel_status": _ViewLineage("channel_status", "property_uid"),
    "stg_channel_settings": _ViewLineage("channel_settings", "property_uid"),
    "stg_channel_scores": _ViewLineage("scores", "property_id"),
    "stg_owners": _ViewLineage("owners", "owner_id"),
    "stg_agencies": _ViewLineage("agencies", "agency_id"),
    "stg_employees": _ViewLineage("employees", "employee_id"),
    "stg_promo_codes": _ViewLineage("promo_codes", "promo_code_id"),
}


class ModelChanges:
    """Model changes for data quality tests, from a ``refresh`` that has already processed the ``changed`` sources."""

    def __init__(self, refresh: Refresh, changed: Collection[str]):
        self._refresh, self._changed = refresh, changed

    def deltas(self, views: Sequence[str]) -> dict[str, DataFrame]:
        """Return the signed delta rows of the changed stored models and of the ``views`` whose source changed.

        A view has no stored state to diff against, so it is evaluated over the inserted and the deleted raw rows.
        """
        affected_views = [
            name
            for name, lineage in TRACKED_VIEWS.items()
            if name in views and lineage.source in self._changed
        ]
        return self._refresh.deltas | {
            view: signed_union(*(models[view] for models in self._sides))
            for view in affected_views
        }

    def rows_of(self, model: str, values: DataFrame) -> DataFrame:
        """Return the model's rows that match ``values`` on its column. A lookup by clustering key scans few buckets."""
        refresh = self._refresh
        if model not in TRACKED_VIEWS:
            return refresh.warehouse.rows_of(refresh.table_of(model), values)
        source, cluster_column = TRACKED_VIEWS[model]
        if values.columns == [cluster_column]:
            return refresh.over(
                **{source: refresh.tables.cluster_rows(source, values)}
            )[model]
        return semi_join(refresh.models[model], values, values.columns)

    @cached_property
    def _sides(self) -> list[Models]:
        net_changes = {
            source: self._refresh.tables.changes.net(source) for source in self._changed
        }
        return [
            self._refresh.over(
                **{
                    source: df.where(sign_filter).drop("_sign")
                    for source, df in net_changes.items()
                }
            )
            for sign_filter in ("_sign > 0", "_sign < 0")
        ]
