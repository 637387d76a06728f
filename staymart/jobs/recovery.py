"""Crash recovery drill: inject a failure midway through a booking load and verify that it resumes cleanly.

Run it against a scratch warehouse directory on new storage to verify that commits there are atomic.
"""

from contextlib import suppress
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.ingest.bookings import BOOKINGS_LOADER
from staymart.ingest.loads import apply_loads, ledger
from staymart.ingest.merged import MergedTables
from staymart.ingest.records import read_landed
from staymart.ingest.triage import first_loads
from staymart.operators.frames import project
from staymart.operators.joins import semi_join
from staymart.sources.raw import read_table
from staymart.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a crash during a recovery drill."""


class FaultInjectingTables(MergedTables):
    """Merged tables that fail after writing a load's leads, but before its orders, transactions and cursor."""

    def merge(self, **landed: DataFrame) -> NoReturn:
        super().merge(raw_leads=landed["raw_leads"])
        raise InjectedFailure


def run_recovery_drill(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    initial_dir: str | None = None,
) -> DataFrame:
    """Apply booking loads one at a time, fail during the last non-aborted load, and resume from persisted state.

    Returns the ledger entries of the lead loads, which must match those of an uninterrupted run.
    """
    pages = read_table(spark, landing_dir, "api_pages")
    lead_pages = pages.where("endpoint = 'leads'")

    def load_bookings(tables_cls: type[MergedTables], pages_df: DataFrame) -> None:
        apply_loads(
            tables_cls(Warehouse(spark, warehouse_dir), initial_dir),
            pages_df,
            [BOOKINGS_LOADER],
            loads_per_commit=1,
        )

    valid_loads = lead_pages.select("loaded_at").subtract(
        read_landed(pages, ["leads"]).aborted
    )
    for last_loaded_at in first_loads(
        valid_loads.orderBy("loaded_at", ascending=False).limit(1), 1
    ):
        load_bookings(
            MergedTables, pages.where(f"loaded_at < {literal(last_loaded_at)}")
        )
        with suppress(InjectedFailure):
            load_bookings(FaultInjectingTables, pages)
    load_bookings(MergedTables, pages)

    return project(
        semi_join(
            ledger(Warehouse(spark, warehouse_dir), BOOKINGS_LOADER),
            lead_pages,
            ["loaded_at"],
        ),
        "loaded_at",
        "load_state",
        lead_rows="table_rows['raw_leads']",
        order_rows="table_rows['raw_orders']",
        transaction_rows="table_rows['raw_transactions']",
        cursor_after="cursor_after",
    )
