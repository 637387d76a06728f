"""Test that small updates to bucketed tables touch few buckets and match single-bucket results."""

import re

import pytest
from pyspark.sql import DataFrame

from staymart.operators.history import Versioning, changed_versions
from staymart.plans.histories import extend_history
from staymart.sources.buckets import BUCKET_SETTING, Layout
from staymart.sources.catalog import Catalog
from staymart.sources.warehouse import Warehouse, _merge_batch
from tests.support import at, multiset, collect_multiset

PRICE_VERSIONING = Versioning(("id",), tracked=("price",))


@pytest.fixture(autouse=True)
def small_buckets(settings):
    settings({BUCKET_SETTING: "50000"})


def notes(spark, start: int, end: int, note_expr: str = "md5(string(id))") -> DataFrame:
    return spark.range(start, end, 1, 2).selectExpr(
        "nullif(id, 0) AS id", f"{note_expr} AS note"
    )


def prices(
    spark, num_rows: int, day: str, change_condition: str = "FALSE"
) -> DataFrame:
    price_expr = f"IF({change_condition}, '{day}', md5(string(id))) AS price"
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "nullif(id, 0) AS id", price_expr, f"TIMESTAMP '{day}' AS valid_from"
    )


def get_shuffle_inputs(df: DataFrame, capsys) -> list[str]:
    """Return the first source operator below each hash shuffle in the physical plan."""
    df.explain()
    return re.findall(
        r"(?s)Exchange hashpartitioning.*?(FileScan|Range)", capsys.readouterr().out
    )


def test_small_upsert_io_does_not_scale_with_table_size(spark, warehouse):
    io_row_counts = []
    for num_rows in (6_000, 60_000):
        warehouse.replace(
            table_name := f"raw.of_{num_rows}",
            notes(spark, 0, num_rows),
            Layout(("id",)),
        )
        folders_before = set(warehouse.folders(table_name))
        result_df = warehouse.upsert(
            table_name, notes(spark, 0, 2, "'new'"), ["id"], removed=notes(spark, 2, 3)
        )
        assert collect_multiset(result_df.where("id IS NULL OR id < 3")) == multiset(
            (None, "new"), (1, "new")
        )
        assert result_df.count() == num_rows - 1
        folders_after = set(warehouse.folders(table_name))
        io_row_counts.append(
            spark.read.parquet(*folders_before - folders_after).count()
            + spark.read.parquet(*folders_after - folders_before).count()
        )
    assert io_row_counts[1] < 2 * io_row_counts[0]
    with warehouse.transaction():
        pass
    assert folders_before - folders_after <= set(
        warehouse.superseded_folders()
    ) and folders_after.isdisjoint(warehouse.superseded_folders())

    warehouse.upsert(table_name, notes(spark, 0, 0), ["id"])
    assert set(warehouse.folders(table_name)) == folders_after
    matched_df = warehouse.rows_of(
        table_name, spark.range(5, 6).selectExpr("int(id) AS id")
    )
    assert (
        collect_multiset(matched_df, "id") == multiset((5,))
        and len(matched_df.inputFiles()) == 1
    )


def test_growing_table_is_rebucketed_and_stays_queryable_in_catalog(spark, warehouse):
    catalog = Catalog(warehouse, "growing_")
    bucket_counts = []
    for start, end in ((0, 100), (50, 6_000), (5_999, 6_001), (6_001, 20_000)):
        warehouse.upsert("raw.a", notes(spark, start, end), ["id"])
        catalog.register(["raw.a"])
        assert spark.table("growing_raw.a").columns == ["id", "note"]
        assert spark.table("growing_raw.a").count() == end
        bucket_counts.append(warehouse.describe("raw.a").buckets)
    assert (
        1 == bucket_counts[0] < bucket_counts[1] == bucket_counts[2] < bucket_counts[3]
    )


def test_single_price_change_rewrites_one_bucket_without_shuffling_history(
    spark, warehouse, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    snapshots = [
        prices(spark, 6_000, "2026-01-01"),
        prices(spark, 6_000, "2026-02-01", "id = 7"),
    ]
    extend_history(warehouse, "prices", snapshots[0], PRICE_VERSIONING)
    folders_before = set(warehouse.folders("history.prices"))
    extend_history(warehouse, "prices", snapshots[1], PRICE_VERSIONING)
    assert (
        len(folders_before) > 3
        and len(folders_before - set(warehouse.folders("history.prices"))) == 1
    )

    snapshots.append(prices(spark, 6_100, "2026-03-01", "id < 50"))
    table = warehouse.describe("history.prices")
    with warehouse.live_rows("history.prices") as stored_df:
        changes_df = changed_versions(
            table.like_buckets(snapshots[2]), PRICE_VERSIONING, stored_df
        )
        assert set(get_shuffle_inputs(changes_df, capsys)) == {"Range"}
        merged_df = _merge_batch(
            table, stored_df, snapshots[2].selectExpr("*", "TRUE AS _stays"), ["id"]
        )
        assert set(get_shuffle_inputs(merged_df, capsys)) == {"Range"}

    history_df = extend_history(warehouse, "prices", snapshots[2], PRICE_VERSIONING)
    assert collect_multiset(history_df) == collect_multiset(
        changed_versions(
            snapshots[0].union(snapshots[1]).union(snapshots[2]), PRICE_VERSIONING
        )
    )

    Catalog(warehouse, "bucketed_").register(["history.prices"])
    february_df = spark.sql(
        "SELECT id, valid_to FROM bucketed_history.prices WHERE period = '2026-02'"
    )
    assert collect_multiset(february_df) == multiset((7, at("2026-02-01")))
    assert all("part=2026-02" in file for file in february_df.inputFiles())


def count_scanned_rows(df) -> int:
    """Run a filtered scan and return the number of rows the Parquet reader passed to the filter."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_on_non_clustering_column_prunes_row_groups_without_losing_rows(
    spark, warehouse, settings, monkeypatch
):
    settings({BUCKET_SETTING: "40000"})
    orders_df = spark.range(30_000).selectExpr(
        "id", "IF(id = 0, NULL, md5(string(id))) AS lead"
    )
    with warehouse.transaction():
        warehouse.replace("raw.orders", orders_df, Layout(("id",), searched=("lead",)))
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.describe("raw.orders") == warehouse.describe("raw.orders")
    reopened.upsert(
        "raw.orders", spark.sql("SELECT 8L AS id, md5('7') AS lead"), ["id"]
    )

    def look_up_orders(condition: str):
        return reopened.rows_of("raw.orders", orders_df.where(condition).select("lead"))

    assert count_scanned_rows(look_up_orders("id = 7")) < 30_000 / 5
    assert look_up_orders("FALSE").isEmpty()
    for max_pushed_values in (3, 2):
        monkeypatch.setattr(
            "staymart.sources.warehouse.MAX_PUSHED_VALUES", max_pushed_values
        )
        assert collect_multiset(look_up_orders("id IN (0, 7, 8)"), "id") == multiset(
            (0,), (7,), (8,)
        )
