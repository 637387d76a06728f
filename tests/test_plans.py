"""Test the physical plan properties that determine whether queries scale on a cluster."""

import re

import pytest

from staymart.ingest.bookings import BOOKINGS_LOADER
from staymart.ingest.loads import apply_loads, ledger
from staymart.ingest.merged import MergedTables
from staymart.ingest.records import to_raw_rows, filter_with_uid, read_landed
from staymart.jobs.full_build import MARTS, STAGING_VIEWS
from staymart.operators.history import Versioning, changed_versions
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key
from staymart.queries import analyses, landing, quality, reports
from staymart.queries.defaults import load_models
from staymart.sources.raw import read_table
from tests.support import collect_dicts, make_api_page, collect_multiset, write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_models_avoid_forced_broadcasts_cartesian_joins_python_udfs_and_single_partitions(
    spark, damaged, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    models = load_models(spark, damaged)
    dfs_by_name = {name: models[name] for name in (*STAGING_VIEWS, *MARTS)}
    for query in (
        analyses.overlapping_bookings,
        analyses.price_at_booking,
        landing.page_records,
    ):
        dfs_by_name[query.__name__] = query(spark, damaged)
    for name, df in dfs_by_name.items():
        assert not re.findall(
            "Broadcast|Cartesian|Python|SinglePartition", plan_of(df)
        ), name


def test_scans_use_predicate_pushdown_and_column_pruning(spark, damaged, plan_of):
    assert "EqualTo(feed,amenities)" in plan_of(
        load_models(spark, damaged).stg_property_amenities
    )
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", plan_of(reports.top_rated_properties(spark, damaged))
    )
    assert (
        read_schema
        == "struct<row_id:bigint,loaded_at:timestamp,uid:string,property_uid:string,rating:bigint>"
    )


def test_current_rows_are_partially_deduplicated_before_shuffle(
    spark, damaged, plan_of
):
    plan = plan_of(load_models(spark, damaged).raw.current("raw_leads"), "simple")
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_fee_deduplication_adds_no_shuffle(spark, damaged, plan_of):
    assert (
        plan_of(load_models(spark, damaged).stg_orders, "simple").count("Exchange") == 1
    )


def get_scanned_tables(plan: str) -> list[str]:
    """Return the sorted names of the input tables in a formatted plan, with one entry per scan."""
    return sorted(re.findall(r"Location: .*/(\w+)\.parquet\]", plan))


def test_marts_avoid_unnecessary_and_repeated_table_scans(spark, damaged, plan_of):
    required_tables = {
        "raw_leads",
        "raw_orders",
        "raw_transactions",
        "raw_messages",
        "country_codes",
    }
    assert (
        set(get_scanned_tables(plan_of(load_models(spark, damaged).dim_guests)))
        == required_tables
    )
    assert "raw_orders" not in get_scanned_tables(
        plan_of(load_models(spark, damaged).fct_bookings)
    )
    assert not {"raw_leads", "raw_transactions"} & set(
        get_scanned_tables(plan_of(quality.mart_quality_report(spark, damaged)))
    )


def test_mart_quality_report_deduplicates_messages_once(spark, damaged, plan_of):
    assert "raw_messages" not in get_scanned_tables(
        plan_of(quality.mart_quality_report(spark, damaged))
    )


def test_response_times_shuffle_message_headers_once(spark, damaged, plan_of):
    assert (
        plan_of(load_models(spark, damaged).staff_response_times, "simple").count(
            "Exchange"
        )
        == 1
    )


def test_dim_threads_reuses_materialized_staging_without_rescanning_raw_messages(
    spark, damaged, plan_of
):
    models = load_models(spark, damaged)
    expected_df = load_models(spark, damaged).dim_threads
    models.share("stg_threads", "stg_messages")
    assert get_scanned_tables(plan_of(models.dim_threads)) == []
    assert models.dim_threads.dtypes == expected_df.dtypes
    assert collect_multiset(models.dim_threads) == collect_multiset(expected_df)


def test_materialized_dim_messages_avoids_repeated_deduplication(
    spark, damaged, plan_of
):
    models = load_models(spark, damaged)
    models.share("dim_messages")
    assert get_scanned_tables(plan_of(models.stg_messages)) == []
    assert set(models.message_headers.inputFiles()) == set(
        models.dim_messages.inputFiles()
    )
    assert collect_multiset(models.stg_messages) == collect_multiset(
        load_models(spark, damaged).stg_messages
    )


def test_page_records_plan_has_no_window(spark, damaged, plan_of):
    assert "Window" not in plan_of(landing.page_records(spark, damaged))


def test_materialized_records_convert_to_raw_rows_without_reparsing_json(
    spark, damaged, plan_of
):
    records_df = (
        read_landed(read_table(spark, damaged, "api_pages"), ["orders"])
        .stored()
        .records
    )
    assert "parseJson" in plan_of(landing.page_records(spark, damaged))
    assert "parseJson" not in plan_of(
        to_raw_rows(filter_with_uid(records_df), "raw_orders")
    )


def test_history_is_filtered_to_incoming_keys_before_window(spark, plan_of):
    history_df = spark.range(100).selectExpr(
        "id", "0 AS valid_from", "nullif(id, id) AS valid_to"
    )
    changes_df = changed_versions(
        spark.range(2).selectExpr("id", "1 AS valid_from"),
        Versioning(("id",)),
        history_df,
    )
    assert re.search(
        r"(?s)Window.*LeftSemi.*Range \(0, 100", plan_of(changes_df, "simple")
    )


def test_ledger_increments_previous_row_count_without_recounting(
    spark, warehouse, tmp_path
):
    days = ["2026-02-02", "2026-02-03"]
    pages = [
        make_api_page(
            day,
            "leads",
            {"leads": [{"uid": day, "metadata": {"updatedUtcDateTime": day}}]},
        )
        for day in days
    ]
    tables = MergedTables(warehouse, write_tables(tmp_path / "input", api_pages=pages))
    apply_loads(
        tables,
        tables.table("api_pages").where(f"loaded_at < '{days[1]}'"),
        [BOOKINGS_LOADER],
    )
    # Inject a row count that recounting the table could not produce.
    fake_ledger_df = ledger(warehouse, BOOKINGS_LOADER).selectExpr(
        "* EXCEPT (table_rows)", "map('raw_leads', 500L) AS table_rows"
    )
    warehouse.replace("ledger.bookings", fake_ledger_df)
    apply_loads(tables, tables.table("api_pages"), [BOOKINGS_LOADER])
    assert collect_dicts(ledger(warehouse, BOOKINGS_LOADER), "loaded_at")[-1][
        "table_rows"
    ][0] == ("raw_leads", 501)


def test_lookup_join_splits_skewed_partition_when_table_is_too_large_to_broadcast(
    spark, plan_of, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "md5(string(id)) AS note", "IF(id % 2 = 0, 0, nullif(id, 1)) AS k"
    )
    lookup_df = first_per_key(
        spark.range(1000).selectExpr("id % 500 AS k", "id AS version"),
        ["k"],
        "version DESC",
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["k"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df, "simple")
