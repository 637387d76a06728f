"""Test schema inference, flattening and schema evolution by checking the stored tables."""

import json

import pytest

from staymart.discovery.evolve import evolve_table
from staymart.discovery.fields import count_non_null_values
from staymart.discovery.flatten import flatten_records
from staymart.discovery.normalize import normalize_records
from staymart.functions.json import Json
from staymart.ingest.pages import RECORD
from staymart.operators.frames import constant_table, extend
from staymart.queries import landing
from tests.support import (
    at,
    multiset,
    collect_dicts,
    make_api_page,
    collect_multiset,
    write_tables,
)


@pytest.fixture
def landed(spark):
    def make_records_df(*records, loaded_at="2026-02-02"):
        page_metadata = {
            "page_id": 1,
            "page_no": 1,
            "endpoint": "things",
            "loaded_at": at(loaded_at),
        }
        json_df = constant_table(
            spark,
            "page_id BIGINT, position INT, page_no INT, endpoint STRING, loaded_at TIMESTAMP, record STRING",
            (
                page_metadata | {"position": position, "record": json.dumps(record)}
                for position, record in enumerate(records)
            ),
        )
        return extend(
            extend(json_df, record_marked=Json.column("record").marked),
            uid=RECORD.text("uid"),
        )

    return make_records_df


def test_infers_types_from_all_values(warehouse, landed):
    records_df = landed(
        {
            "whole": 1,
            "fraction": 2.0,
            "mixed": 1,
            "quoted": "1",
            "isOn": True,
            "nested": {"aB": None},
            "never": None,
        },
        {
            "whole": 2,
            "fraction": 3,
            "mixed": [1],
            "nested": [],
            "address2Line": "x",
            "address2_line": "y",
        },
        {},
    )
    report_df = normalize_records(warehouse, records_df)
    assert collect_multiset(
        report_df, "column_name", "data_type", "record_count", "filled_count"
    ) == multiset(
        ("whole", "bigint", 3, 2),
        ("fraction", "double", 3, 2),
        ("mixed", "string", 3, 2),
        ("quoted", "string", 3, 1),
        ("is_on", "boolean", 3, 1),
        ("nested", "json", 3, 2),
        ("never", None, 3, 0),
        ("address2_line", "string", 3, 1),
    )
    assert collect_multiset(
        warehouse.read("normalized.things"),
        "row_id",
        "whole",
        "fraction",
        "mixed",
        "nested",
    ) == multiset(
        ("1/0", 1, 2.0, "1", '{"aB":null}'),
        ("1/1", 2, 3.0, "[1]", "[]"),
        ("1/2", None, None, None, None),
    )


def test_reserved_and_special_field_names_map_to_distinct_columns(warehouse, landed):
    normalize_records(
        warehouse,
        landed({"rowId": "theirs", "a.b`c'": 1, "": 2, "frame": 3, "overflow": 4}),
    )
    (row,) = collect_dicts(warehouse.read("normalized.things").drop("loaded_at"))
    assert (row.pop("overflow"), row.pop("overflow_field")) == ([], 4)
    assert row == {
        "row_id": "1/0",
        "row_id_field": "theirs",
        "a.b`c'": 1,
        "_field": 2,
        "frame": 3,
    }


def test_child_rows_reference_parent_rows(warehouse, landed):
    records_df = landed(
        {
            "uid": "a",
            "quietHours": {"from": {"hour": 22}},
            "shifts": [{"days": [1, 2]}, None, "tbd"],
            "none": [],
        },
        {"uid": "b", "quietHours": "never", "shifts": [{"days": [[3]]}]},
    )
    tables = flatten_records(warehouse, records_df, ["things"])
    suffixes = {"", "__none", "__shifts", "__shifts__days", "__shifts__days__value"}
    assert set(tables) == {f"things{suffix}" for suffix in suffixes}
    top_level_rows = collect_multiset(
        tables["things"], "uid", "quiet_hours", "quiet_hours__from__hour"
    )
    assert top_level_rows == multiset(("a", None, 22), ("b", "never", None))

    thing_rows, shift_rows, day_rows = (
        collect_dicts(tables[f"things{suffix}"])
        for suffix in ("", "__shifts", "__shifts__days")
    )
    uid_by_row_id = {row["row_id"]: row["uid"] for row in thing_rows}
    shift_paths = {
        row["row_id"]: (uid_by_row_id[row["parent_row_id"]], row["list_position"])
        for row in shift_rows
    }
    days_by_path = {
        (*shift_paths[row["parent_row_id"]], row["list_position"]): row["value"]
        for row in day_rows
    }
    assert sorted(shift_paths.values()) == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    assert days_by_path == {("a", 0, 0): 1, ("a", 0, 1): 2, ("b", 0, 0): None}
    assert ("things__shifts", "value", 4, 1) in collect_multiset(
        count_non_null_values(warehouse.spark, tables)
    )


def test_schema_evolution_preserves_rows_columns_and_values(spark, warehouse, landed):
    initial_rows = [{"uid": "kept", "note": "old"}, {"uid": "replaced", "note": "old"}]
    initial_df = constant_table(
        spark,
        "row_id BIGINT, loaded_at TIMESTAMP, uid STRING, note STRING",
        initial_rows,
    )
    first_batch = landed(
        {"uid": "replaced", "outvoted": 1},
        {"uid": "replaced", "doorCode": 17, "never": None},
        {"uid": "", "x": 1},
    )
    second_batch = landed(
        {"uid": "new", "doorCode": "A1", "position": 4}, loaded_at="2026-02-03"
    )
    for batch in (first_batch, second_batch, second_batch):
        evolved_df = evolve_table(warehouse, batch, "things", initial_df)

    assert evolved_df.columns == [
        "row_id",
        "loaded_at",
        "uid",
        "note",
        "door_code",
        "outvoted",
        "position",
    ]
    expected = multiset(
        ("kept", "old", None, None),
        ("replaced", None, "17", None),
        ("new", None, "A1", 4),
    )
    assert (
        collect_multiset(evolved_df, "uid", "note", "door_code", "position") == expected
    )
    schema_versions = [
        row["layout"]
        for row in collect_dicts(warehouse.read("schemas.things"), "version")
    ]
    assert ["door_code BIGINT" in schema for schema in schema_versions] == [True, False]


def test_large_integers_are_inferred_as_integers_without_precision_loss(
    spark, warehouse, landed
):
    report_df = normalize_records(
        warehouse,
        landed({"code": 12345678901234567890, "tag": "#1:"}, {"code": 10**40}),
    )
    assert collect_multiset(report_df, "column_name", "data_type") == multiset(
        ("code", "bigint"), ("tag", "string")
    )
    stored_rows = collect_multiset(warehouse.read("normalized.things"), "code", "tag")
    assert stored_rows == multiset(("12345678901234567890", "#1:"), (str(10**40), None))

    initial_df = constant_table(spark, "row_id BIGINT, loaded_at TIMESTAMP, uid STRING")
    large_int = 2**53 + 1
    evolve_table(
        warehouse,
        landed({"uid": "a", "x": large_int, "y": large_int}, {"uid": "b", "x": 0.5}),
        "things",
        initial_df,
    )
    evolved_df = evolve_table(
        warehouse, landed({"uid": "c", "y": 1.0}), "things", initial_df
    )
    assert collect_multiset(evolved_df, "x", "y") == multiset(
        (str(large_int), str(large_int)), ("0.5", None), (None, "1.0")
    )


def test_excess_fields_are_stored_in_overflow_map_and_recorded_in_schema(
    warehouse, landed
):
    narrow_df = landed({"a": 1}).selectExpr(
        "* EXCEPT (endpoint)", "'narrow' AS endpoint"
    )
    wide_df = landed(
        {"a": "{x", "bB": 2, "b_b": 5, "c": 3, "d": [10**40]}, {"bB": 4, "c": 0.5}
    )
    assert (
        normalize_records(
            warehouse, wide_df.unionByName(narrow_df), max_fields=2
        ).count()
        == 5
    )

    stored_rows = collect_dicts(
        warehouse.read("normalized.things").drop("loaded_at"), "row_id"
    )
    assert stored_rows == [
        {
            "row_id": "1/0",
            "b_b": 2,
            "c": 3.0,
            "overflow": [("a", '"{x"'), ("b_b", "5"), ("d", f"[{10**40}]")],
        },
        {"row_id": "1/1", "b_b": 4, "c": 0.5, "overflow": []},
    ]
    assert warehouse.read("normalized.narrow").columns == [
        "row_id",
        "loaded_at",
        "a",
        "overflow",
    ]
    schema_df = warehouse.read("schemas.normalized").where(
        "owner = 'things' AND column_name <> 'd'"
    )
    assert collect_multiset(
        schema_df, "column_name", "stored_in", "stored_type"
    ) == multiset(
        ("a", "overflow", "MAP<STRING, STRING>"),
        ("b_b", "b_b", "BIGINT"),
        ("c", "c", "DOUBLE"),
    )


def test_fields_colliding_with_lineage_columns_are_reported_under_original_names(
    spark, tmp_path
):
    pages = [
        make_api_page(
            "2026-02-02",
            "agencies",
            {"agencies": [{"rowId": 1, "rowIdField": 2}, {"rowId": 3}]},
        )
    ]
    report_df = landing.flatten_records(spark, write_tables(tmp_path, api_pages=pages))
    assert collect_multiset(report_df) == multiset(
        ("agencies", "row_id", 2, 2), ("agencies", "row_id_field", 2, 1)
    )
