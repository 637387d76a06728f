"""Model dependency graph: every staging view and mart, built on a set of raw tables."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from staymart.plans.marts import bookings, guests, messaging, reviews
from staymart.plans.marts import properties as property_marts
from staymart.plans.staging import (
    channels,
    leads,
    messages,
    orders,
    organisation,
    properties,
)
from staymart.session import map_concurrently
from staymart.settings import Settings
from staymart.sources.calling_codes import clean_calling_codes
from staymart.sources.raw import RawTables
from staymart.sources.scratch import materialize

# Dependency chains: each model depends on the preceding one.
MODEL_CHAINS = (
    ("stg_threads", "identified_leads", "stg_leads"),
    ("stg_airbnb_reviews", "stg_airbnb_data"),
)


class Models:
    """Lazily planned model DataFrames. Planning triggers Spark jobs only for lead pricing and message ordering.

    ``models["name"] = df`` overrides a model with a stored table for any downstream models planned afterwards.
    """

    def __init__(
        self,
        raw: RawTables,
        run_at: datetime | None = None,
        settings: Settings = Settings(),
    ):
        self.raw = raw
        self.run_at = run_at or datetime.now(UTC)
        self.settings = settings

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def __setitem__(self, name: str, df: DataFrame) -> None:
        setattr(self, name, df)
        # Reuse the spans in the stored threads to avoid aggregating all messages again.
        if name == "stg_threads":
            self.thread_spans = df.drop("extracted_email")
        # The stored mart has the same rows as the staged messages, so reuse it to avoid deduplicating again.
        if name == "dim_messages":
            self.stg_messages, self.message_headers = df, messaging.message_headers(df)

    def store(
        self, names: Sequence[str], write: Callable[[str, DataFrame], DataFrame]
    ) -> None:
        """Replace the named models with the tables ``write`` returns. Writes are concurrent except within a chain."""

        def write_chain(chain: Sequence[str]) -> None:
            for name in chain:
                if name in names:
                    self[name] = write(name, self[name])

        independent_models = [
            (name,)
            for name in names
            if not any(name in chain for chain in MODEL_CHAINS)
        ]
        map_concurrently(
            self.raw.spark, write_chain, [*MODEL_CHAINS, *independent_models]
        )

    def share(self, *names: str) -> None:
        """Materialize the named models to scratch tables so downstream models do not recompute them."""
        self.store(names, lambda _, df: materialize(df))

    @cached_property
    def calling_codes(self) -> DataFrame:
        return clean_calling_codes(self.raw.table("country_codes"))

    # Bookings and payments

    @cached_property
    def typed_leads(self) -> DataFrame:
        return leads.typed_leads(self.raw.current("raw_leads"), self.settings)

    @cached_property
    def identified_leads(self) -> DataFrame:
        return leads.identified_leads(self.typed_leads, self.stg_threads, self.settings)

    @cached_property
    def stg_leads(self) -> DataFrame:
        return leads.stg_leads(self.identified_leads)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return orders.stg_orders(self.raw.current("raw_orders"))

    @cached_property
    def stg_transactions(self) -> DataFrame:
        return orders.stg_transactions(self.raw.current("raw_transactions"))

    @cached_property
    def priced_leads(self) -> DataFrame:
        """The rows and amounts of ``fct_bookings``, without the thread, property and agency joins."""
        return bookings.priced_leads(self.typed_leads, self.stg_orders)

    @cached_property
    def unlabelled_bookings(self) -> DataFrame:
        return bookings.unlabelled_bookings(self.identified_leads, self.stg_orders)

    @cached_property
    def fct_bookings(self) -> DataFrame:
        return bookings.fct_bookings(
            self.unlabelled_bookings, self.stg_properties, self.stg_agencies
        )

    @cached_property
    def fct_order_transactions(self) -> DataFrame:
        return bookings.fct_order_transactions(self.stg_transactions)

    @cached_property
    def dim_guests(self) -> DataFrame:
        return guests.dim_guests(
            self.identified_leads,
            self.stg_orders,
            self.fct_order_transactions,
            self.calling_codes,
        )

    # Messages

    @cached_property
    def stg_messages(self) -> DataFrame:
        return messages.stg_messages(
            self.raw.deliveries("raw_messages"), self.raw.repeats_keys
        )

    @cached_property
    def thread_spans(self) -> DataFrame:
        return messages.thread_spans(
            self.raw.deliveries("raw_messages"), self.raw.repeats_keys
        )

    @cached_property
    def stg_threads(self) -> DataFrame:
        return messages.stg_threads(
            self.raw.deliveries("raw_messages"), self.raw.repeats_keys
        )

    @cached_property
    def dim_messages(self) -> DataFrame:
        return self.stg_messages

    @cached_property
    def message_headers(self) -> DataFrame:
        """Message metadata without content. Materialized when deduplication is needed, so that it runs only once."""
        headers = messaging.message_headers(self.dim_messages)
        return materialize(headers) if self.raw.repeats_keys else headers

    @cached_property
    def dim_threads(self) -> DataFrame:
        return messaging.dim_threads(self.thread_spans, self.message_headers)

    @cached_property
    def staff_response_times(self) -> DataFrame:
        return messaging.staff_response_times(self.message_headers)

    # Properties

    @cached_property
    def stg_properties(self) -> DataFrame:
        return properties.stg_properties(
            self.raw.current("raw_properties"), self.run_at
        )

    @cached_property
    def stg_property_calendar(self) -> DataFrame:
        return properties.stg_property_calendar(
            self.raw.current("raw_property_calendar")
        )

    @cached_property
    def stg_property_descriptions(self) -> DataFrame:
        return properties.stg_property_descriptions(
            self.raw.current("descriptions"), self.run_at
        )

    @cached_property
    def stg_property_owners(self) -> DataFrame:
        return properties.stg_property_owners(
            self.raw.current("ownership"), self.run_at
        )

    @cached_property
    def stg_property_amenities(self) -> DataFrame:
        return properties.stg_property_amenities(
            self.raw.current("amenities"), self.run_at
        )

    @cached_property
    def stg_property_rules(self) -> DataFrame:
        return properties.stg_property_rules(self.raw.current("rules"), self.run_at)

    @cached_property
    def stg_property_fees(self) -> DataFrame:
        return properties.stg_property_fees(self.raw.current("fees"))

    @cached_property
    def listings(self) -> DataFrame:
        return property_marts.with_listing(
            self.stg_properties, self.stg_property_descriptions, self.stg_channel_status
        )

    @cached_property
    def owned_properties(self) -> DataFrame:
        return property_marts.owned_properties(
            self.stg_property_owners, self.stg_owners
        )

    @cached_property
    def dim_properties(self) -> DataFrame:
        return property_marts.dim_properties(
            self.listings,
            self.owned_properties,
            self.stg_airbnb_data,
            self.stg_channel_settings,
        )

    @cached_property
    def dim_property_amenities(self) -> DataFrame:
        return property_marts.dim_property_amenities(
            self.stg_properties, self.stg_property_amenities
        )

    @cached_property
    def dim_property_policies(self) -> DataFrame:
        return property_marts.dim_property_policies(self.stg_property_rules)

    @cached_property
    def dim_property_photos(self) -> DataFrame:
        return properties.stg_property_photos(self.raw.current("photos"))

    @cached_property
    def dim_property_rooms(self) -> DataFrame:
        return properties.stg_property_rooms(self.raw.current("rooms"))

    @cached_property
    def fct_pricing(self) -> DataFrame:
        return property_marts.fct_pricing(self.stg_property_calendar)

    # Channels and reviews

    @cached_property
    def stg_channel_links(self) -> DataFrame:
        return channels.stg_channel_links(
            self.raw.current("channel_links"), self.run_at
        )

    @cached_property
    def stg_channel_status(self) -> DataFrame:
        return channels.stg_channel_status(
            self.raw.current("channel_status"), self.run_at
        )

    @cached_property
    def stg_channel_settings(self) -> DataFrame:
        return channels.stg_channel_settings(
            self.raw.current("channel_settings"), self.run_at
        )

    @cached_property
    def stg_channel_scores(self) -> DataFrame:
        return channels.stg_channel_scores(self.raw.current("scores"), self.run_at)

    @cached_property
    def stg_airbnb_reviews(self) -> DataFrame:
        return channels.stg_airbnb_reviews(
            self.raw.current("raw_property_reviews"), self.run_at
        )

    @cached_property
    def stg_airbnb_data(self) -> DataFrame:
        return channels.stg_airbnb_data(
            self.raw.current("raw_properties"), self.stg_airbnb_reviews
        )

    @cached_property
    def dim_airbnb_reviews(self) -> DataFrame:
        return reviews.dim_airbnb_reviews(self.stg_airbnb_reviews)

    @cached_property
    def dim_booking_dot_com_reviews(self) -> DataFrame:
        return reviews.dim_booking_dot_com_reviews(self.stg_channel_scores)

    # Organisation

    @cached_property
    def stg_agencies(self) -> DataFrame:
        return organisation.stg_agencies(self.raw.current("agencies"))

    @cached_property
    def stg_employees(self) -> DataFrame:
        return organisation.stg_employees(self.raw.current("employees"))

    @cached_property
    def stg_owners(self) -> DataFrame:
        return organisation.stg_owners(self.raw.current("owners"))

    @cached_property
    def stg_promo_codes(self) -> DataFrame:
        return organisation.stg_promo_codes(self.raw.current("promo_codes"))

    @cached_property
    def dim_agencies(self) -> DataFrame:
        return property_marts.dim_agencies(self.stg_agencies, self.stg_properties)

    @cached_property
    def dim_employees(self) -> DataFrame:
        return self.stg_employees

    @cached_property
    def dim_promo_codes(self) -> DataFrame:
        return self.stg_promo_codes
