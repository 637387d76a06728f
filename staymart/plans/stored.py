"""Materialized models: the sources each depends on, and which of its rows to recompute when they change."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from staymart.operators.frames import project, union_all
from staymart.operators.joins import semi_join
from staymart.plans.marts.bookings import fct_bookings, find_stale_labels
from staymart.plans.marts.guests import build_guests_from_bookings
from staymart.plans.models import Models
from staymart.plans.refresh import PartialOverwrite, Refresh, StoredModel
from staymart.plans.staging.messages import stg_messages
from staymart.sources.buckets import BucketedRows, apply_bucket_changes
from staymart.sources.scratch import materialize

# Sources of the property dimension that reference a property directly, mapped to their property key column.
_PROPERTY_SOURCE_KEYS = {"raw_properties": "uid"} | dict.fromkeys(
    (
        "descriptions",
        "ownership",
        "channel_status",
        "channel_settings",
        "raw_property_reviews",
    ),
    "property_uid",
)


def _build_keyed_model(name: str, key: str, **source_keys: str) -> StoredModel:
    """Define a model with one row per ``key``. ``source_keys`` maps each source to the column holding that key."""

    def recompute(refresh: Refresh) -> PartialOverwrite:
        scope = _find_affected_keys(refresh, key, source_keys)
        return PartialOverwrite(
            scope,
            refresh.over(**_read_sources_in_scope(refresh, scope, source_keys))[name],
        )

    return StoredModel(name, tuple(source_keys), (key,), recompute)


def _find_affected_keys(
    refresh: Refresh, key: str, source_keys: Mapping[str, str], *extra_keys: DataFrame
) -> DataFrame:
    """Return the distinct changed keys. A reassigned record, such as a moved payment, affects its old and new key."""
    changed_keys = (
        project(refresh.tables.changes.altered(source), **{key: column})
        for source, column in source_keys.items()
    )
    return materialize(union_all([*changed_keys, *extra_keys]).distinct())


def _read_sources_in_scope(
    refresh: Refresh, scope: DataFrame, source_keys: Mapping[str, str]
) -> dict[str, DataFrame]:
    return {
        source: refresh.tables.rows_of(source, scope.toDF(column))
        for source, column in source_keys.items()
    }


def _recompute_properties(refresh: Refresh) -> PartialOverwrite:
    """Recompute affected properties.

    Changed owners are resolved through the ownership links, because the mart omits previously unknown owners.
    """
    changed_owners = project(refresh.tables.changes.altered("owners"), owner_id="uid")
    property_ids = semi_join(
        refresh.models.stg_property_owners, changed_owners, ["owner_id"]
    ).select("property_id")
    scope = _find_affected_keys(
        refresh, "property_id", _PROPERTY_SOURCE_KEYS, property_ids
    )
    sources = _read_sources_in_scope(refresh, scope, _PROPERTY_SOURCE_KEYS)
    owner_ids = project(
        refresh.over(**sources).stg_property_owners, uid="owner_id"
    ).distinct()
    return PartialOverwrite(
        scope,
        refresh.over(
            **sources, owners=refresh.tables.rows_of("owners", owner_ids)
        ).dim_properties,
    )


def _recompute_messages(refresh: Refresh) -> PartialOverwrite:
    keys = refresh.tables.changes.delivered("raw_messages").select(
        "thread_uid", "uid", "lead_uid"
    )
    messages = refresh.over(
        raw_messages=refresh.tables.rows_of("raw_messages", keys)
    ).dim_messages
    return PartialOverwrite(keys.toDF(*MESSAGES.key), messages)


def _recompute_threads(refresh: Refresh, model: str) -> PartialOverwrite:
    """Recompute affected threads in full, since one message can change the row of every lead in its thread."""
    thread_ids = (
        refresh.tables.changes.delivered("raw_messages")
        .select("thread_uid")
        .dropna()
        .distinct()
    )
    messages = refresh.tables.rows_of("raw_messages", thread_ids)
    return PartialOverwrite(
        thread_ids.toDF("thread_id"), refresh.over(raw_messages=messages)[model]
    )


def _recompute_bookings(refresh: Refresh) -> PartialOverwrite:
    """Recompute bookings for leads whose record, orders or threads changed, including leads that lost an order."""
    tables = refresh.tables
    affected_leads = [
        project(tables.changes.altered("raw_leads"), lead_id="uid"),
        project(tables.changes.altered("raw_orders"), lead_id="lead_uid"),
        refresh.delta(THREAD_SUMMARIES).select("lead_id"),
    ]
    scope = union_all(affected_leads).distinct()
    leads = materialize(tables.rows_of("raw_leads", scope.toDF("uid")))
    labels = _get_label_models(
        refresh, project(leads, property_id="property_uid", agency_id="agency_uid")
    )
    models = refresh.over(
        raw_leads=leads, raw_orders=tables.rows_of("raw_orders", scope.toDF("lead_uid"))
    )
    models["stg_threads"] = refresh.warehouse.rows_of(THREAD_SUMMARIES.table, scope)
    return PartialOverwrite(scope, _apply_labels(models.unlabelled_bookings, labels))


def _recompute_labels(refresh: Refresh) -> PartialOverwrite:
    """Relabel published bookings only, so that rows blocked by the hourly job's quality gate stay unpublished."""
    changes = refresh.tables.changes
    warehouse = refresh.warehouse
    affected_leads = (
        warehouse.rows_of(
            BOOKINGS.table, project(changes.altered(source), **{column: "uid"})
        ).select("lead_id")
        for source, column in (
            ("raw_properties", "property_id"),
            ("agencies", "agency_id"),
        )
    )
    scope = materialize(union_all(affected_leads).distinct())
    bookings = warehouse.rows_of(BOOKINGS.table, scope)
    return PartialOverwrite(
        scope, _apply_labels(bookings, _get_label_models(refresh, bookings))
    )


def _recompute_guests(refresh: Refresh) -> PartialOverwrite:
    """Recompute guests with an added, removed or updated booking, or a payment change on one of their orders."""
    warehouse = refresh.warehouse
    payment_affected_bookings = warehouse.rows_of(
        BOOKINGS.table, refresh.delta(PAYMENTS).select("order_id")
    )
    guest_ids = union_all(
        df.select("guest_id")
        for df in (refresh.delta(BOOKINGS), payment_affected_bookings)
    )
    scope = materialize(guest_ids.dropna().distinct())
    bookings = materialize(warehouse.rows_of(BOOKINGS.table, scope))
    payments = warehouse.rows_of(PAYMENTS.table, bookings.select("order_id").dropna())
    return PartialOverwrite(
        scope,
        build_guests_from_bookings(bookings, payments, refresh.models.calling_codes),
    )


def _recompute_prices(refresh: Refresh) -> PartialOverwrite:
    keys = refresh.tables.changes.altered("raw_property_calendar").select(
        "property_uid", "date"
    )
    prices = refresh.over(
        raw_property_calendar=refresh.tables.rows_of("raw_property_calendar", keys)
    ).fct_pricing
    prices = materialize(prices)
    return PartialOverwrite(prices.select(*PRICES.key), prices)


def _get_label_models(refresh: Refresh, bookings: DataFrame) -> Models:
    """Return models restricted to the properties and agencies that ``bookings`` references."""
    return refresh.over(
        raw_properties=refresh.tables.rows_of(
            "raw_properties", project(bookings, uid="property_id").distinct()
        ),
        agencies=refresh.tables.rows_of(
            "agencies", project(bookings, uid="agency_id").distinct()
        ),
    )


def _apply_labels(bookings: DataFrame, labels: Models) -> DataFrame:
    return fct_bookings(bookings, labels.stg_properties, labels.stg_agencies)


def _rebuild_labels(refresh: Refresh) -> DataFrame | BucketedRows:
    """Refresh the labels of all bookings. In a multi-bucket table, only the stale rows go through the joins."""
    table = refresh.warehouse.describe(BOOKINGS.table)
    bookings = refresh.warehouse.read(BOOKINGS.table)
    relabelled = _apply_labels(bookings, models := refresh.models)
    if table.buckets == 1 or relabelled.dtypes != bookings.dtypes:
        return relabelled
    stale_rows = materialize(
        find_stale_labels(bookings, models.stg_properties, models.stg_agencies)
    )
    return apply_bucket_changes(
        table,
        bookings,
        stale_rows,
        stale_rows.count(),
        partial(_apply_labels, labels=models),
    )


def _rebuild_messages(refresh: Refresh) -> BucketedRows:
    """Rebuild the messages mart, reusing the source's bucket assignment since both are clustered by thread."""
    raw_messages, buckets = refresh.tables.dealt("raw_messages")
    return BucketedRows(
        stg_messages(raw_messages, refresh.tables.repeats_keys, ["part", "thread_uid"]),
        buckets,
    )


def _rebuild_guests(refresh: Refresh) -> DataFrame:
    models = refresh.models
    return build_guests_from_bookings(
        models.fct_bookings, models.fct_order_transactions, models.calling_codes
    )


# The only materialized staging model, so that a changed lead's threads can be looked up without scanning messages.
THREAD_SUMMARIES = StoredModel(
    "stg_threads",
    ("raw_messages",),
    ("thread_id", "lead_id"),
    lambda refresh: _recompute_threads(refresh, "stg_threads"),
    layer="work",
    searched=("lead_id",),
)
THREADS = StoredModel(
    "dim_threads",
    ("raw_messages",),
    ("thread_id", "lead_id"),
    lambda refresh: _recompute_threads(refresh, "dim_threads"),
)
MESSAGES = StoredModel(
    "dim_messages",
    ("raw_messages",),
    ("thread_id", "message_id", "lead_id"),
    _recompute_messages,
    _rebuild_messages,
)
PAYMENTS = _build_keyed_model(
    "fct_order_transactions", "order_id", raw_transactions="order_uid"
)
BOOKINGS = StoredModel(
    "fct_bookings",
    ("raw_leads", "raw_orders", "raw_messages"),
    ("lead_id", "order_id"),
    _recompute_bookings,
    searched=("order_id", "guest_id", "property_id", "agency_id"),
)
GUESTS = StoredModel(
    "dim_guests",
    (*BOOKINGS.sources, *PAYMENTS.sources),
    (
        "guest_id",
        "guest_first_name",
        "guest_last_name",
        "guest_email",
        "guest_phone_number",
    ),
    _recompute_guests,
    _rebuild_guests,
)

# Property and agency names are denormalized onto bookings. Relabelling adds no version to the booking history,
# which is versioned by the leads' own update timestamps.
BOOKING_LABELS = BOOKINGS._replace(
    sources=("raw_properties", "agencies"),
    redo=_recompute_labels,
    build=_rebuild_labels,
    only_amends=True,
)

PRICES = StoredModel(
    "fct_pricing",
    ("raw_property_calendar",),
    ("calendar_date", "property_id", "property_calendar_id"),
    _recompute_prices,
)
PROPERTIES = StoredModel(
    "dim_properties",
    (*_PROPERTY_SOURCE_KEYS, "owners"),
    ("property_id",),
    _recompute_properties,
)
AMENITIES = _build_keyed_model(
    "dim_property_amenities",
    "property_id",
    raw_properties="uid",
    amenities="property_uid",
)
POLICIES = _build_keyed_model(
    "dim_property_policies", "property_id", rules="property_uid"
)
GUEST_REVIEWS = _build_keyed_model(
    "dim_airbnb_reviews", "review_id", raw_property_reviews="uid"
)
CHANNEL_REVIEWS = _build_keyed_model(
    "dim_booking_dot_com_reviews", "property_id", scores="property_uid"
)
AGENCIES = _build_keyed_model(
    "dim_agencies", "agency_id", agencies="uid", raw_properties="agency_uid"
)
EMPLOYEES = _build_keyed_model("dim_employees", "employee_id", employees="uid")
PROMO_CODES = _build_keyed_model("dim_promo_codes", "promo_code_id", promo_codes="uid")
