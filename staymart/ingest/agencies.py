"""Twice-monthly load of the full agency, employee and promo code lists."""

from pyspark.sql import DataFrame

from staymart.ingest.loads import Loader
from staymart.ingest.merged import MergedTables
from staymart.ingest.quarantine import IS_MISSING_UID, refused
from staymart.ingest.records import (
    Landed,
    to_raw_rows,
    filter_with_uid,
    filter_by_endpoints,
)

AGENCY_FEEDS = ("agencies", "employees", "promo_codes")


def extract_feed_records(landed: Landed, feed: str) -> DataFrame:
    """Return a feed's landed records that have a uid, as raw table rows."""
    return to_raw_rows(filter_with_uid(filter_by_endpoints(landed.records, feed)), feed)


def load_agency_records(landed: Landed, tables: MergedTables) -> DataFrame:
    """Upsert all three feeds. No cursor is used, and records missing from a feed are not deleted."""
    return tables.merge(
        **{feed: extract_feed_records(landed, feed) for feed in AGENCY_FEEDS}
    )


def refuse_agency_records(landed: Landed, tables: MergedTables) -> DataFrame:
    return refused(
        filter_by_endpoints(landed.records, *AGENCY_FEEDS), no_key=IS_MISSING_UID
    )


AGENCY_RECORDS_LOADER = Loader(
    "agency_records",
    AGENCY_FEEDS,
    AGENCY_FEEDS,
    load_agency_records,
    refuse_agency_records,
)
