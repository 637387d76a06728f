"""Schema inference for JSON records. It runs as an aggregation, so only the field list is collected to the driver."""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from staymart.functions.json import Json
from staymart.functions.json_text import unescape_json_values, unescape_scalar
from staymart.functions.sql import quote_identifier, literal
from staymart.ingest.records import RECORD
from staymart.operators.frames import aggregate, empty_table, extend, project, union_all

# An object with more fields than this is a map with dynamic keys, and is too wide to store as columns.
MAX_FIELDS = 10_000

LINEAGE_COLUMNS = ("row_id", "loaded_at", "parent_row_id", "list_position")

# A record's position in the landed pages. Unlike a hash it cannot collide, so child rows can use it as a foreign key.
RECORD_ID = "concat(page_id, '/', position) AS row_id"

# The map column that stores fields with no dedicated column.
OVERFLOW = "overflow"

_RESERVED_NAME_PATTERN = f"(?:{'|'.join(LINEAGE_COLUMNS)}|{OVERFLOW}|)(?:_field)*"
_CAMEL_CASE_BOUNDARY = r"(?<=[\p{Ll}0-9])(?=[A-Z])"


def profile_fields(objects_df: DataFrame) -> DataFrame:
    """Profile the fields of JSON objects, given a DataFrame with ``owner``, ``loaded_at`` and ``members``.

    Returns one row per owner and snake-case column name, with its inferred type, non-null count, source ``keys``
    and the value types (``kinds``) observed under those keys.
    """
    fields_df = project(
        _count_object_shapes(objects_df).selectExpr(
            "*", "posexplode_outer(shape) AS (slot, field)"
        ),
        "owner",
        "records",
        "first_load",
        "field.key",
        "field.kind",
        column_name="field.name",
        opens_record="coalesce(slot, 0) = 0",
        # Keys that normalise to the same column name count once per record.
        fills_column="array_position(filled_names, field.name) = slot + 1",
    )
    column_stats_df = aggregate(
        fields_df,
        ["owner", "column_name"],
        keys="sort_array(collect_set(key))",
        kinds="sort_array(collect_set(kind))",
        opened="sum(IF(opens_record, records, 0))",
        filled_count="sum(IF(fills_column, records, 0))",
        first_loaded_at="min(IF(fills_column, first_load, NULL))",
    )
    data_type = """CASE
        WHEN cardinality(kinds) = 0 THEN NULL
        WHEN forall(kinds, kind -> kind IN ('OBJECT', 'ARRAY')) THEN 'json'
        WHEN kinds = array('BOOLEAN') THEN 'boolean'
        WHEN forall(kinds, kind -> kind IN ('BIGINT', 'HUGEINT')) THEN 'bigint'
        WHEN forall(kinds, kind -> kind IN ('BIGINT', 'HUGEINT', 'DOUBLE')) THEN 'double'
        ELSE 'string' END"""
    return column_stats_df.selectExpr(
        "owner",
        "column_name",
        f"{data_type} AS data_type",
        "sum(opened) OVER (PARTITION BY owner) AS record_count",
        "filled_count",
        "first_loaded_at",
        "keys",
        "kinds",
    ).where("column_name IS NOT NULL")


def profile_records(records: DataFrame) -> DataFrame:
    """Profile the top-level fields of records, using the endpoint as ``owner``."""
    return profile_fields(
        project(records, "loaded_at", owner="endpoint", members=RECORD.members())
    )


def collect_fields_by_owner(
    profile_df: DataFrame, max_fields: int = MAX_FIELDS
) -> dict[object, list[Row] | None]:
    """Collect a profile to the driver for building select lists. Owners that exceed ``max_fields`` map to None."""
    ranked_df = project(
        profile_df,
        "*",
        rank="row_number() OVER (PARTITION BY owner ORDER BY column_name)",
    )
    fields_by_owner = defaultdict(list)
    for field in sorted(
        ranked_df.where(f"rank <= {max_fields + 1:d}").collect(),
        key=lambda field: field.rank,
    ):
        fields_by_owner[field.owner].append(field)
    return fields_by_owner | {
        owner: None
        for owner, fields in fields_by_owner.items()
        if len(fields) > max_fields
    }


def column_name(name: str) -> str:
    """Append ``_field`` to reserved or empty names, even if already suffixed, so that the mapping is reversible."""
    return f"{name}_field" if re.fullmatch(_RESERVED_NAME_PATTERN, name) else name


def field_name(column: str) -> str:
    """Return a SQL expression that reverses ``column_name``."""
    return f"regexp_replace({column}, {literal(rf'\A({_RESERVED_NAME_PATTERN})_field\z')}, '$1')"


def stored_type(kinds: Collection[str], widen_to_double: bool = True) -> str:
    """Resolve value types to a column type. Incompatible types and integers beyond 64 bits fall back to STRING."""
    if widen_to_double and set(kinds) == {"BIGINT", "DOUBLE"}:
        return "DOUBLE"
    return next(
        (kind for kind in ("BIGINT", "DOUBLE", "BOOLEAN") if set(kinds) == {kind}),
        "STRING",
    )


def scalar_value(node: Json, data_type: str, nested_expr: str = "NULL") -> str:
    """Extract a typed scalar from a node of an escaped document, using ``nested_expr`` for objects and arrays."""
    text = f"IF({node.is_object()} OR {node.items()} IS NOT NULL, {nested_expr}, {unescape_scalar(node.any_text())})"
    return f"try_cast({text} AS {data_type})"


def build_typed_columns(
    fields: Sequence[Row], widen_to_double: bool = True
) -> dict[str, str]:
    """Build a column expression for each top-level field of a record. Objects and arrays are kept as JSON text."""
    columns = {}
    for field in fields:
        data_type, nodes = stored_type(field.kinds, widen_to_double), map(
            RECORD.member, field.keys
        )
        value_exprs = (
            scalar_value(node, data_type, unescape_json_values(node.any_text()))
            for node in nodes
        )
        columns[column_name(field.column_name)] = f"coalesce({', '.join(value_exprs)})"
    return columns


def count_non_null_values(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the row count and non-null count for each non-lineage column of each table."""
    reports = [
        empty_table(
            spark,
            "table_name STRING, column_name STRING, row_count BIGINT, filled_count BIGINT",
        )
    ]
    for name, df in tables.items():
        if columns := [
            column for column in df.columns if column not in LINEAGE_COLUMNS
        ]:
            map_args = ", ".join(
                f"{literal(column)}, count({quote_identifier(column)})"
                for column in columns
            )
            counts_df = aggregate(
                df,
                [],
                table_name=literal(name),
                row_count="count(*)",
                filled=f"map({map_args})",
            )
            reports.append(
                counts_df.selectExpr(
                    "* EXCEPT (filled)",
                    "explode(filled) AS (column_name, filled_count)",
                )
            )
    return union_all(reports)


def _count_object_shapes(objects_df: DataFrame) -> DataFrame:
    """Count objects by shape (keys and value types). Shapes have low cardinality, so downstream steps are cheap."""
    value = Json("member.value")
    kind = f"""CASE
        WHEN {value.is_object()} THEN 'OBJECT'
        WHEN {value.items()} IS NOT NULL THEN 'ARRAY'
        WHEN {value.any_text()} = '#-0:' THEN 'BIGINT'
        WHEN {value.any_text()} RLIKE '^#-?[0-9]+:' THEN 'HUGEINT'
        WHEN {value.any_text()} RLIKE '^#[^:]' THEN 'DOUBLE'
        WHEN startswith(schema_of_variant(member.value), 'D') THEN 'HUGEINT'
        ELSE schema_of_variant(member.value) END"""
    shapes_df = extend(
        objects_df,
        shape=f"transform(map_entries(members), member -> struct(member.key, {kind} AS kind))",
    )
    shape_counts_df = extend(
        aggregate(
            shapes_df,
            ["owner", "shape"],
            records="count(*)",
            first_load="min(loaded_at)",
        ),
        shape=f"""transform(shape, field -> struct(
            field.key,
            nullif(field.kind, 'VOID') AS kind,
            lower(regexp_replace(field.key, {literal(_CAMEL_CASE_BOUNDARY)}, '_')) AS name))""",
    )
    return extend(
        shape_counts_df,
        filled_names="transform(shape, field -> IF(field.kind IS NULL, NULL, field.name))",
    )
