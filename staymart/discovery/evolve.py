"""Upserts with schema evolution: the target table gains columns as new fields appear."""

from pyspark.sql import DataFrame

from staymart.discovery.fields import (
    MAX_FIELDS,
    collect_fields_by_owner,
    profile_records,
    build_typed_columns,
)
from staymart.functions.sql import quote_identifier, literal
from staymart.ingest.records import (
    LATEST_FIRST_ORDER,
    RECORD_POSITION_COLUMNS,
    ROW_ID,
    filter_with_uid,
    filter_by_endpoints,
)
from staymart.operators.frames import constant_table, extend, project
from staymart.operators.joins import upsert
from staymart.operators.ranking import first_per_key
from staymart.sources.warehouse import Warehouse


def evolve_table(
    warehouse: Warehouse,
    records: DataFrame,
    endpoint: str,
    initial_df: DataFrame,
    max_fields: int = MAX_FIELDS,
) -> DataFrame:
    """Upsert an endpoint's records by uid into ``evolving.<endpoint>``, initialised from ``initial_df`` if missing.

    Every field with a non-null value becomes a column, and columns are never dropped. Conflicting types are widened
    to string, since even a double would round large integers. Each new schema is recorded in ``schemas.<endpoint>``.
    Raises ``ValueError`` if the records have more than ``max_fields`` distinct fields in total.
    """
    table_name = f"evolving.{endpoint}"
    target_df = warehouse.read(table_name) if warehouse.has(table_name) else initial_df
    batch = _get_latest_records(
        filter_with_uid(filter_by_endpoints(records, endpoint)), endpoint, max_fields
    )
    casts = _widening_casts(target_df, batch)
    with warehouse.transaction():
        merged_df = warehouse.replace(
            table_name,
            upsert(extend(target_df, **casts), extend(batch, **casts), ["uid"]),
        )
        _record_schema_version(warehouse, f"schemas.{endpoint}", merged_df)
    return merged_df


def _get_latest_records(
    records: DataFrame, endpoint: str, max_fields: int
) -> DataFrame:
    """Return the latest record per uid, with a column for every field that is non-null in any record."""
    if (
        fields := collect_fields_by_owner(profile_records(records), max_fields)[
            endpoint
        ]
    ) is None:
        raise ValueError(
            f"The records of {endpoint} have more than {max_fields} distinct fields."
        )
    exprs = build_typed_columns(
        [field for field in fields if field.data_type], widen_to_double=False
    ) | {"uid": "uid"}
    # Wrap the record's fields in a struct to avoid name collisions with the ordering columns.
    struct_args = ", ".join(
        f"{literal(column)}, {expr}" for column, expr in exprs.items()
    )
    wrapped_df = project(
        records,
        "uid",
        "loaded_at",
        *RECORD_POSITION_COLUMNS,
        row_id=ROW_ID,
        fields=f"named_struct({struct_args})",
    )
    return first_per_key(wrapped_df, ["uid"], LATEST_FIRST_ORDER).select(
        "row_id", "loaded_at", "fields.*"
    )


def _widening_casts(target_df: DataFrame, batch: DataFrame) -> dict[str, str]:
    target_types = dict(target_df.dtypes)
    conflicts = [
        column
        for column, batch_type in batch.dtypes
        if target_types.get(column, batch_type) != batch_type
    ]
    return {column: f"string({quote_identifier(column)})" for column in conflicts}


def _record_schema_version(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> None:
    schema_ddl = df.schema.toDDL()
    latest = (
        warehouse.read(table_name).orderBy("version", ascending=False).first()
        if warehouse.has(table_name)
        else None
    )
    if latest is None or latest.layout != schema_ddl:
        entry = {"version": latest.version + 1 if latest else 1, "layout": schema_ddl}
        warehouse.upsert(
            table_name,
            constant_table(warehouse.spark, "version INT, layout STRING", [entry]),
            ["version"],
        )
