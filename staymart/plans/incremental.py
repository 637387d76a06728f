"""Incremental updates of a booking fact built from append-only delivery logs. See ``refresh`` for merged tables."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from staymart.functions.sql import literal
from staymart.operators.frames import aggregate, project, union_all
from staymart.operators.joins import semi_join
from staymart.operators.ranking import first_per_key
from staymart.plans.marts.bookings import agency_labels, property_labels
from staymart.plans.models import Models
from staymart.plans.staging.leads import typed_leads
from staymart.plans.staging.messages import stg_threads
from staymart.plans.staging.orders import stg_orders
from staymart.settings import Settings
from staymart.sources.catalog import Catalog
from staymart.sources.raw import LATEST_DELIVERY_ORDER, RawTables
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import Warehouse

BOOKINGS_TABLE = "marts.fct_bookings"


def find_affected_leads(raw: RawTables, since: datetime) -> DataFrame:
    """Return the ``lead_id`` of every lead whose booking rows may be affected by deliveries at or after ``since``.

    An order affects every lead it has ever belonged to, and a message affects every lead in its thread.
    Properties and agencies are often redelivered unchanged, so they affect their leads only when
    an attribute included in the booking fact has changed.
    """
    is_new = f"loaded_at >= {literal(since)}"
    leads = raw.deliveries("raw_leads")
    lead_keys = project(
        leads, lead_id="uid", property_id="property_uid", agency_id="agency_uid"
    )
    current = Models(raw)
    previous = Models(raw.before(since))

    def find_linked_leads(table: str, group_key: str) -> DataFrame:
        df = raw.deliveries(table)
        return project(
            semi_join(_lead_links(df, group_key), df.where(is_new), [group_key]),
            lead_id="lead_uid",
        )

    def find_leads_with_changed_labels(
        labels: Callable[[DataFrame], DataFrame], model: str, key: str
    ) -> DataFrame:
        return semi_join(
            lead_keys, labels(current[model]).subtract(labels(previous[model])), [key]
        ).select("lead_id")

    affected_dfs = [
        project(leads.where(is_new), lead_id="uid"),
        find_linked_leads("raw_orders", "uid"),
        find_linked_leads("raw_messages", "thread_uid"),
        find_leads_with_changed_labels(
            property_labels, "stg_properties", "property_id"
        ),
        find_leads_with_changed_labels(agency_labels, "stg_agencies", "agency_id"),
    ]
    return union_all(affected_dfs).where("lead_id IS NOT NULL").distinct()


def build_bookings_for_leads(
    raw: RawTables, lead_ids: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Build the booking rows for the given leads, filtering the large inputs before any parsing or sorting."""
    lead_keys = project(lead_ids, uid="lead_id", lead_uid="lead_id")

    def read_related(table: str, key: str) -> DataFrame:
        # Materialize the keys first so Spark knows how small they are before deciding whether to shuffle the table.
        keys = materialize(
            semi_join(
                _lead_links(raw.deliveries(table), key), lead_keys, ["lead_uid"]
            ).select(key)
        )
        return semi_join(raw.deliveries(table), keys, [key])

    models = Models(raw, settings=settings)
    leads = semi_join(raw.deliveries("raw_leads"), lead_keys, ["uid"])
    models["typed_leads"] = typed_leads(
        first_per_key(leads, ["uid"], LATEST_DELIVERY_ORDER), settings
    )
    models["stg_orders"] = stg_orders(
        first_per_key(read_related("raw_orders", "uid"), ["uid"], LATEST_DELIVERY_ORDER)
    )
    models["stg_threads"] = stg_threads(read_related("raw_messages", "thread_uid"))
    return models.fct_bookings


def _lead_links(deliveries: DataFrame, group_key: str) -> DataFrame:
    """Return the distinct order-lead or thread-lead pairs across all deliveries."""
    return deliveries.select(group_key, "lead_uid").distinct()


def update_fct_bookings(
    warehouse: Warehouse,
    raw: RawTables,
    since: datetime,
    settings: Settings = Settings(),
) -> DataFrame:
    """Update the published booking fact from deliveries at or after ``since`` and return it.

    Only the rows of affected leads are rebuilt and upserted. The update is idempotent: an earlier
    ``since`` than necessary does more work but produces the same table.
    """
    if not warehouse.has(BOOKINGS_TABLE):
        raise ValueError(
            f"{BOOKINGS_TABLE} must be built in full before it can be updated."
        )
    if not raw.repeats_keys:
        raise ValueError(
            "This update reads every delivery. The scheduled jobs follow the changes of merged tables."
        )
    lead_ids = materialize(find_affected_leads(raw, since))
    with warehouse.transaction():
        updated = warehouse.upsert(
            BOOKINGS_TABLE,
            build_bookings_for_leads(raw, lead_ids, settings),
            ["lead_id"],
            removed=lead_ids,
        )
    Catalog(warehouse, settings.catalog_prefix).register([BOOKINGS_TABLE])
    return updated


def diff_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare two versions of a table on a unique key, returning each key with its ``change_type`` and new values."""
    value_columns = [name for name in after.columns if name not in key]
    value_struct = f"struct({', '.join(value_columns)})"
    unioned = union_all(
        [
            project(before, *key, was=value_struct),
            project(after, *key, now=value_struct),
        ]
    )
    paired = aggregate(
        unioned, key, was="any_value(was, TRUE)", now="any_value(now, TRUE)"
    )
    change_type = """CASE
        WHEN was IS NULL THEN 'inserted'
        WHEN now IS NULL THEN 'deleted'
        WHEN was = now THEN 'unchanged'
        ELSE 'updated' END"""
    return paired.selectExpr(*key, f"{change_type} AS change_type", "now.*")
