"""Normalise records into one table per endpoint, with typed top-level columns and an overflow map for the rest."""

from pyspark.sql import DataFrame, Row

from staymart.discovery.fields import (
    MAX_FIELDS,
    OVERFLOW,
    RECORD_ID,
    column_name,
    collect_fields_by_owner,
    profile_records,
    stored_type,
    build_typed_columns,
)
from staymart.functions.json import EscapedJson
from staymart.functions.sql import is_in
from staymart.ingest.records import RECORD, filter_by_endpoints
from staymart.operators.frames import constant_table, extend, project
from staymart.session import map_concurrently
from staymart.sources.scratch import materialize
from staymart.sources.warehouse import Warehouse


def normalize_records(
    warehouse: Warehouse, records: DataFrame, max_fields: int = MAX_FIELDS
) -> DataFrame:
    """Write ``normalized.<endpoint>``, with nested values kept as JSON text, and return the field profile.

    The ``max_fields`` most frequently populated fields become typed columns. Every table also has an ``overflow``
    map from key to JSON text, holding all other fields and any additional key that maps to the same column name.
    Tables therefore have the same structure regardless of field count, and no value is lost. ``schemas.normalized``
    lists each field with its target column (``stored_in``) and that column's type (``stored_type``).
    """
    profile_df = materialize(profile_records(records))
    frequency_rank = (
        "row_number() OVER (PARTITION BY owner ORDER BY filled_count DESC, column_name)"
    )
    typed_fields = collect_fields_by_owner(
        extend(profile_df, use=frequency_rank).where(f"use <= {max_fields:d}"),
        max_fields,
    )

    def write_endpoint(endpoint: str) -> None:
        columns = build_typed_columns(typed_fields[endpoint]) | {
            OVERFLOW: _overflow_fields_expr(typed_fields[endpoint])
        }
        normalized_df = project(
            filter_by_endpoints(records, endpoint), RECORD_ID, "loaded_at", **columns
        )
        warehouse.replace(f"normalized.{endpoint}", normalized_df)

    locations_df = constant_table(
        warehouse.spark,
        "owner STRING, column_name STRING, stored_in STRING, stored_type STRING",
        (
            _get_field_location(field)
            for fields in typed_fields.values()
            for field in fields
        ),
    )
    schema_df = profile_df.join(locations_df, ["owner", "column_name"], "left")
    with warehouse.transaction():
        map_concurrently(warehouse.spark, write_endpoint, typed_fields)
        overflow_defaults = {
            "stored_in": OVERFLOW,
            "stored_type": "MAP<STRING, STRING>",
        }
        warehouse.replace("schemas.normalized", schema_df.fillna(overflow_defaults))
    return profile_df.withColumnRenamed("owner", "endpoint").drop("keys", "kinds")


def _overflow_fields_expr(typed_fields: list[Row]) -> str:
    overflow_map = f"map_filter({RECORD.members()}, (key, value) -> NOT {is_in('key', (field.keys[0] for field in typed_fields))})"
    return f"transform_values({overflow_map}, (key, value) -> {EscapedJson('value').dump()})"


def _get_field_location(field: Row) -> dict[str, str]:
    location = {
        "stored_in": column_name(field.column_name),
        "stored_type": stored_type(field.kinds),
    }
    return {"owner": field.owner, "column_name": field.column_name, **location}
