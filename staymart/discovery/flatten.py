"""Flatten nested records: objects become ``parent__child`` columns and arrays become child tables."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from staymart.discovery.fields import (
    MAX_FIELDS,
    RECORD_ID,
    column_name,
    collect_fields_by_owner,
    profile_fields,
    scalar_value,
    stored_type,
)
from staymart.functions.json import Json
from staymart.ingest.records import RECORD, filter_by_endpoints
from staymart.operators.frames import project, union_all
from staymart.session import map_concurrently
from staymart.sources.warehouse import Warehouse


class _JsonPath(NamedTuple):
    """A JSON path found in the records, with its flattened column name and observed value types."""

    column: str
    value: Json
    kinds: set[str]

    @property
    def scalar_kinds(self) -> set[str]:
        return self.kinds - {"OBJECT", "ARRAY"}


def flatten_records(
    warehouse: Warehouse,
    records: DataFrame,
    endpoints: Sequence[str],
    max_fields: int = MAX_FIELDS,
) -> dict[str, DataFrame]:
    """Write ``flat.<endpoint>`` and its child tables ``flat.<endpoint>__<column>``, and return them by name.

    Child rows include ``parent_row_id`` and ``list_position``. Non-object array elements are stored in a field
    named ``value``. Raises ``ValueError`` if an object has more than ``max_fields`` distinct fields across all records.
    """

    def flatten_endpoint(endpoint: str) -> dict[str, DataFrame]:
        root_df = project(
            filter_by_endpoints(records, endpoint),
            RECORD_ID,
            "loaded_at",
            node=RECORD.variant,
        )
        pending = defaultdict(list, {endpoint: [root_df]})
        written_tables = {}
        while pending:
            # A child table's name extends its parent's, so all inputs of the shortest name are already queued.
            name = min(pending, key=len)
            df = union_all(pending.pop(name))
            paths = list(_discover_paths(df, name, max_fields))
            flat_df = project(df, "* EXCEPT (node)", **_build_scalar_columns(paths))
            written_tables[name] = warehouse.replace(f"flat.{name}", flat_df)
            for path_index, path in enumerate(paths):
                if "ARRAY" in path.kinds:
                    pending[f"{name}__{path.column}"].append(
                        _explode_array(df, path.value, path_index)
                    )
        return written_tables

    with warehouse.transaction():
        tables_by_endpoint = map_concurrently(
            warehouse.spark, flatten_endpoint, endpoints
        )
    return {
        name: df
        for tables in tables_by_endpoint.values()
        for name, df in tables.items()
    }


def _discover_paths(
    df: DataFrame, table_name: str, max_fields: int
) -> Iterator[_JsonPath]:
    """Yield every path through the objects in the escaped ``node`` column, using one pass per nesting level."""
    objects = [("", Json("node"))]
    while objects:
        members = ", ".join(value.members() for _, value in objects)
        level_df = df.selectExpr(
            "loaded_at", f"posexplode(array({members})) AS (owner, members)"
        )
        fields_by_owner = collect_fields_by_owner(profile_fields(level_df), max_fields)
        if None in fields_by_owner.values():
            raise ValueError(
                f"An object in {table_name} has more than {max_fields} distinct fields."
            )
        paths = [
            _JsonPath(prefix + field.column_name, parent.member(key), set(field.kinds))
            for owner, (prefix, parent) in enumerate(objects)
            for field in fields_by_owner[owner]
            for key in field.keys
        ]
        yield from paths
        objects = [
            (f"{path.column}__", path.value) for path in paths if "OBJECT" in path.kinds
        ]


def _build_scalar_columns(paths: Sequence[_JsonPath]) -> dict[str, str]:
    """Build one expression per scalar column, falling back to STRING when its value types are incompatible."""
    paths_by_column = defaultdict(list)
    for path in paths:
        if path.scalar_kinds:
            paths_by_column[column_name(path.column)].append(path)

    columns = {}
    for name, source_paths in sorted(paths_by_column.items()):
        data_type = stored_type(
            set().union(*(path.scalar_kinds for path in source_paths))
        )
        columns[name] = (
            f"coalesce({', '.join(scalar_value(path.value, data_type) for path in source_paths)})"
        )
    return columns


def _explode_array(df: DataFrame, array: Json, path_index: int) -> DataFrame:
    """Explode an array into child table rows. ``path_index`` keeps row ids unique across a parent's arrays."""
    return project(
        df.selectExpr(
            "row_id",
            "loaded_at",
            f"posexplode({array.items()}) AS (list_position, element)",
        ),
        row_id=f"concat(row_id, '/', {path_index}, '.', list_position)",
        loaded_at="loaded_at",
        parent_row_id="row_id",
        list_position="list_position",
        node=f"IF({Json('element').is_object()}, element, to_variant_object(named_struct('value', element)))",
    )
