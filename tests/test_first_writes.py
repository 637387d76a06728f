"""Test that the initial load of a large table is bucketed in a single write."""

from hashlib import md5

import pytest

from staymart.ingest.bookings import BOOKINGS_LOADER
from staymart.ingest.loads import apply_loads, ledger
from staymart.ingest.merged import MergedTables
from staymart.operators.history import changed_versions
from staymart.plans.histories import extend_history
from staymart.plans.models import Models
from staymart.plans.refresh import Refresh
from staymart.plans.stored import MESSAGES
from staymart.sources.buckets import BUCKET_SETTING
from tests.support import (
    make_raw_row,
    collect_dicts,
    make_api_page,
    collect_multiset,
    write_tables,
)
from tests.test_buckets import PRICE_VERSIONING, prices


@pytest.fixture
def tables(warehouse, settings, tmp_path) -> MergedTables:
    """Build skewed synthetic messages: half in one thread, some with no thread, and a third duplicated."""
    settings({BUCKET_SETTING: "40000"})
    uids = [md5(str(i % 3_000).encode()).hexdigest() for i in range(4_000)]
    messages = [
        make_raw_row(
            uid=uid, thread_uid="busy" if uid < "8" else uid[:2] if uid < "f" else None
        )
        for uid in uids
    ]
    return MergedTables(
        warehouse, write_tables(tmp_path / "input", raw_messages=messages)
    )


def assert_written_once_into_buckets(warehouse, table_name: str) -> None:
    table = warehouse.describe(table_name)
    assert table.buckets > 1 and warehouse.superseded_folders() == []
    assert (
        warehouse.read(table_name)
        .where(f"NOT contains(_metadata.file_path, 'part=' || {table.bucket} || '/')")
        .isEmpty()
    )


def test_raw_table_is_bootstrapped_in_one_write(warehouse, tables):
    with warehouse.transaction():
        tables.take_over(["raw_messages"])
    assert_written_once_into_buckets(warehouse, "raw.raw_messages")
    assert collect_multiset(tables.current("raw_messages")) == collect_multiset(
        tables.initial.current("raw_messages")
    )
    assert (
        len(
            collect_multiset(
                tables.current("raw_messages").where("thread_uid = 'busy'"),
                "_metadata.file_path",
            )
        )
        > 1
    )


def test_history_table_is_created_in_one_write(spark, warehouse, settings):
    settings({BUCKET_SETTING: "100000"})
    snapshot_df = prices(spark, 20_000, "2026-01-01", "TRUE")
    with warehouse.transaction():
        history_df = extend_history(warehouse, "prices", snapshot_df, PRICE_VERSIONING)
    assert_written_once_into_buckets(warehouse, "history.prices")
    assert collect_multiset(history_df) == collect_multiset(
        changed_versions(snapshot_df, PRICE_VERSIONING)
    )


def test_ledger_is_initialized_without_deduplicating_initial_data_again(
    warehouse, settings, tmp_path, monkeypatch
):
    settings({BUCKET_SETTING: "20000"})
    leads = [make_raw_row(uid=f"lead {i % 3_000}") for i in range(4_000)]
    pages = [
        make_api_page(
            day,
            "leads",
            {
                "leads": [
                    {"uid": uid, "metadata": {"updatedUtcDateTime": day}}
                    for uid in uids
                ]
            },
        )
        for day, uids in {
            "2026-02-02": ["lead 1", "new"],
            "2026-02-03": ["new", "newer", "lead 2999"],
        }.items()
    ]
    tables = MergedTables(
        warehouse, write_tables(tmp_path / "input", raw_leads=leads, api_pages=pages)
    )
    monkeypatch.setattr(
        tables.initial, "current", lambda name: pytest.fail(f"{name} is ranked again")
    )
    apply_loads(tables, tables.table("api_pages"), [BOOKINGS_LOADER])
    assert warehouse.describe("raw.raw_leads").buckets > 1
    entries = collect_dicts(ledger(warehouse, BOOKINGS_LOADER), "loaded_at")
    assert [dict(entry["table_rows"])["raw_leads"] for entry in entries] == [
        3_001,
        3_002,
    ]


@pytest.mark.parametrize("is_merged", [True, False])
def test_message_mart_is_built_in_one_write(warehouse, tables, settings, is_merged):
    settings({BUCKET_SETTING: "70000"})
    raw_tables = tables if is_merged else tables.initial
    with warehouse.transaction():
        tables.take_over(["raw_messages"])
        Refresh(warehouse, Models(raw_tables), None, {}).run([[MESSAGES]])
    assert_written_once_into_buckets(warehouse, MESSAGES.table)
    assert collect_multiset(warehouse.read(MESSAGES.table)) == collect_multiset(
        Models(raw_tables).dim_messages
    )


def test_merged_messages_are_aggregated_before_shuffle(tables, capsys):
    tables.take_over(["raw_messages"])
    Models(tables).thread_spans.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
