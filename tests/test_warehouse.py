"""Tests for warehouse commits and upserts, catalog registration, scratch tables and source readers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from staymart.session import configure, run_concurrently
from staymart.sources.calling_codes import publish_calling_codes, read_calling_codes
from staymart.sources.catalog import Catalog
from staymart.sources.files import SharedPath
from staymart.sources.raw import read_table
from staymart.sources.scratch import materialize, scratch_scope, shared_folder
from staymart.sources.warehouse import ConcurrentModificationError, Warehouse
from tests.support import multiset, collect_multiset


def make_range_df(spark, start: int, end: int, note_expr: str = "md5(string(id))"):
    return spark.range(start, end, 1, 1).selectExpr("id", f"{note_expr} AS note")


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.spark, warehouse.root)


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    with warehouse.transaction():
        warehouse.replace("raw.a", make_range_df(spark, 0, 2))
        assert reopen_warehouse(warehouse).names() == []
        warehouse.replace("raw.b", make_range_df(spark, 0, 0))
    assert reopen_warehouse(warehouse).names() == ["raw.a", "raw.b"]
    assert reopen_warehouse(warehouse).read("raw.b").columns == ["id", "note"]


def test_failed_transaction_rolls_back(spark, warehouse):
    with warehouse.transaction():
        warehouse.replace("raw.a", make_range_df(spark, 0, 2))
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.replace("raw.a", make_range_df(spark, 0, 5))
        raise ZeroDivisionError
    assert (
        warehouse.read("raw.a").count()
        == reopen_warehouse(warehouse).read("raw.a").count()
        == 2
    )


def test_dataframes_keep_their_snapshot_after_later_commits(spark, warehouse):
    snapshots = []
    for row_count in range(1, 7):
        with warehouse.transaction():
            warehouse.replace("raw.a", make_range_df(spark, 0, row_count))
        snapshots.append(reopen_warehouse(warehouse).read("raw.a"))
    assert [snapshot.count() for snapshot in snapshots] == [1, 2, 3, 4, 5, 6]


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    with warehouse.transaction():
        old_df = warehouse.replace("raw.a", make_range_df(spark, 0, 1))
        warehouse.replace("raw.a", make_range_df(spark, 0, 2))
    (folder,) = warehouse.superseded_folders()
    assert spark.read.parquet(folder).inputFiles() == old_df.inputFiles()


def test_concurrent_writers_conflict_only_on_same_table(spark, warehouse):
    first_writer = warehouse
    second_writer = reopen_warehouse(warehouse)
    third_writer = reopen_warehouse(warehouse)
    with first_writer.transaction():
        first_writer.replace("raw.a", make_range_df(spark, 0, 1))
    with second_writer.transaction():
        second_writer.replace("raw.b", make_range_df(spark, 0, 2))
    with pytest.raises(
        ConcurrentModificationError, match="raw.a"
    ), third_writer.transaction():
        third_writer.replace("raw.a", make_range_df(spark, 0, 3))
    assert [
        reopen_warehouse(warehouse).read(name).count() for name in ("raw.a", "raw.b")
    ] == [1, 2]


@pytest.mark.parametrize("changed", [1, 2500])
def test_table_is_readable_from_sql_after_upsert_of_any_size(spark, warehouse, changed):
    warehouse.replace("marts.a", make_range_df(spark, 0, 5000))
    warehouse.upsert(
        "marts.a",
        make_range_df(spark, 0, changed, "'new'"),
        ["id"],
        removed=make_range_df(spark, 4998, 5001),
    )
    Catalog(warehouse, "upserted_").register(["marts.a"])
    counts = spark.sql("SELECT count(*), count_if(note = 'new') FROM upserted_marts.a")
    assert collect_multiset(counts.toDF("rows", "new")) == multiset((4998, changed))


def test_upsert_rejects_schema_change(spark, warehouse):
    warehouse.replace("raw.a", make_range_df(spark, 0, 2))
    with pytest.raises(ValueError, match="cannot change"):
        warehouse.upsert("raw.a", spark.range(1), ["id"])


def test_reregistering_table_refreshes_data_and_schema(spark, warehouse):
    for row_count, column in ((2, "note"), (3, "note"), (0, "renamed")):
        for layer in ("staging", "marts"):
            warehouse.replace(
                f"{layer}.a", make_range_df(spark, 0, row_count).toDF("id", column)
            )
        Catalog(warehouse, "registered_").register(warehouse.names())
        for table in map(spark.table, ["registered_staging.a", "registered_marts.a"]):
            assert (table.count(), table.columns) == (row_count, ["id", column])


def test_configure_preserves_caller_tuning_but_forces_utc(spark, settings):
    settings(
        {
            "spark.sql.codegen.hugeMethodLimit": "1234",
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    conf = configure(spark).conf
    assert conf.get("spark.sql.codegen.hugeMethodLimit") == "1234"
    assert conf.get("spark.sql.session.timeZone") == "UTC"


def test_table_name_cannot_cause_path_traversal(spark, warehouse, tmp_path):
    table = warehouse.replace("flat.../../escape", make_range_df(spark, 0, 1))
    assert all("/warehouse/flat/" in file for file in table.inputFiles())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
    assert not any(SharedPath(spark, file).exists() for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_missing_table_reads_as_empty_but_missing_folder_raises(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "raw_leads").isEmpty()
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "mistyped"), "raw_leads")


def write_codes(path: Path) -> str:
    lines = [
        "country_name,iso_2,calling_code,expected_regex",
        '" Île, ""Grande"" ",,44,^7\\d{8-9}$',
        '"",XB,,^[0-9]{7}$',
    ]
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def test_calling_codes_are_read_from_csv_and_repaired(spark, warehouse, tmp_path):
    published = publish_calling_codes(
        warehouse, read_calling_codes(spark, write_codes(tmp_path / "codes.csv"))
    )
    expected = multiset(
        (' Île, "Grande" ', None, 44, r"^7\d{8,9}$", True),
        (None, "XB", None, "^[0-9]{7}$", False),
    )
    assert collect_multiset(published) == expected


def test_malformed_regex_quantifiers_are_escaped_when_repair_is_disabled(
    spark, warehouse, tmp_path
):
    codes = read_calling_codes(spark, write_codes(tmp_path / "codes.csv"))
    published = publish_calling_codes(warehouse, codes, repair=False).where(
        "calling_code = 44"
    )
    assert collect_multiset(published, "expected_regex", "was_repaired") == multiset(
        (r"^7\d\{8-9\}$", False)
    )
