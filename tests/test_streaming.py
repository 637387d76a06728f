"""Tests for streaming jobs with out-of-order data, multiple micro-batches, restarts and replays."""

import random

import pyarrow.parquet as pq
import pytest

from staymart.functions.numbers import as_decimal
from staymart.queries import streams_sql
from staymart.sources.buckets import BUCKET_SETTING
from staymart.streaming import jobs
from tests.support import (
    arrow_table,
    assert_matches_sql,
    at,
    multiset,
    make_raw_row,
    read_rows,
    collect_multiset,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes one file per batch, runs the job until caught up, and returns the warehouse."""

    def ingest_batches(job, *batches):
        source_dir = tmp_path / f"{job.table}.parquet"
        source_dir.mkdir(exist_ok=True)
        for rows in batches:
            pq.write_table(
                arrow_table(job.table, rows),
                source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
            )
        return job.catch_up(
            spark, str(tmp_path), str(tmp_path / "warehouse"), ONE_FILE_PER_TRIGGER
        )

    return ingest_batches


def read_job_result(job, warehouse):
    if job is not jobs.LANDED_PAGES:
        return warehouse.read(f"live.{job.name}")
    amount_expr = as_decimal("coalesce(total_amount, amount)")
    return jobs.read_live_records(warehouse).selectExpr(
        "endpoint",
        "uid",
        "loaded_at",
        "parent_uid",
        "status",
        f"{amount_expr} AS amount",
    )


@pytest.mark.parametrize("name", jobs.STREAMS)
def test_stream_matches_batch_after_reordering_restart_and_replay(
    feed, damaged, tmp_path, name
):
    job = jobs.STREAMS[name]
    rows = read_rows(damaged, job.table)
    random.Random(3).shuffle(rows)
    feed(job, rows[0::3], rows[1::3])

    # Delete the last micro-batch's commit marker so Spark treats it as incomplete and replays it.
    for marker in (tmp_path / "warehouse" / "checkpoints" / name / "commits").glob(
        "*1*"
    ):
        marker.unlink()
    warehouse = feed(job, rows[2::3] + rows[:20])
    assert_matches_sql(
        read_job_result(job, warehouse),
        getattr(streams_sql, f"STREAM_{name.upper()}"),
        damaged,
    )


@pytest.mark.parametrize("name", jobs.STREAMS)
def test_output_tables_exist_before_any_input_arrives(feed, name):
    job = jobs.STREAMS[name]
    assert read_job_result(job, feed(job)).isEmpty()


def test_payment_is_retracted_when_reassigned_or_failed(feed):
    def make_payment_batch(loaded_at, order_uid, status="SUCCESS"):
        return [
            make_raw_row(
                loaded_at,
                uid="t",
                order_uid=order_uid,
                type="SALE",
                status=status,
                amount=5.0,
            )
        ]

    def ingest_and_get_totals(rows):
        return collect_multiset(
            feed(jobs.ORDER_PAYMENTS, rows).read("live.order_payments"),
            "order_id",
            "total_paid_amount",
        )

    assert ingest_and_get_totals(make_payment_batch("2026-01-02", "first")) == multiset(
        ("first", 5)
    )
    assert ingest_and_get_totals(
        make_payment_batch("2026-01-03", "second")
    ) == multiset(("second", 5))
    assert ingest_and_get_totals(make_payment_batch("2026-01-01", "stale")) == multiset(
        ("second", 5)
    )
    assert (
        ingest_and_get_totals(make_payment_batch("2026-01-04", "second", "FAILED"))
        == multiset()
    )


def test_update_is_deduplicated_in_state_store_and_reads_only_its_bucket(
    feed, settings, tmp_path
):
    def make_payment(loaded_at, index, amount):
        uid, order_uid = f"t{index}", f"o{index}"
        return make_raw_row(
            loaded_at,
            uid=uid,
            order_uid=order_uid,
            type="SALE",
            status="SUCCESS",
            amount=amount,
        )

    settings({BUCKET_SETTING: "40000"})
    initial_warehouse = feed(
        jobs.ORDER_PAYMENTS, [make_payment("2026-01-02", i, 5.0) for i in range(12_000)]
    )
    payments = initial_warehouse.read("live.order_payments_rows")
    [(target_file,)] = (
        payments.where("order_id = 'o7'").selectExpr("input_file_name()").collect()
    )
    other_files = [
        file
        for file in tmp_path.glob("warehouse/live/*_rows/*/*/*.parquet")
        if not target_file.endswith(str(file))
    ]
    assert other_files
    for file in other_files:
        file.write_text("Deliberately damaged, so that reading this bucket fails.")

    updated_warehouse = feed(
        jobs.ORDER_PAYMENTS,
        [make_payment("2026-01-03", 7, 9.0)],
        [make_payment("2026-01-01", 7, 1.0)],
    )
    assert collect_multiset(
        updated_warehouse.read("live.order_payments"), "total_paid_amount"
    ) == {(5,): 11_999, (9,): 1}


def test_late_arriving_price_splits_history_version(feed):
    def make_price_row(loaded_at, amount):
        return make_raw_row(
            loaded_at, property_uid="p", date="2026-03-01", pricing__value=amount
        )

    feed(
        jobs.PRICING_HISTORY,
        [make_price_row("2026-01-01", 10.0), make_price_row("2026-01-03", 10.0)],
    )
    history = feed(jobs.PRICING_HISTORY, [make_price_row("2026-01-02", 20.0)]).read(
        "live.pricing_history"
    )
    assert collect_multiset(history, "price_amount", "valid_to") == multiset(
        (10, at("2026-01-02")), (20, at("2026-01-03")), (10, None)
    )
