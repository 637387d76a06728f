"""Helpers for building test input tables and comparing results."""

import json
import random
from collections import Counter
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staymart.sources.schemas import RAW_COLUMNS, SCHEMAS

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}

# Columns the loaders guarantee to be non-null, in addition to row IDs and load timestamps.
_NON_NULL_COLUMNS = {
    "raw_orders": {"lead_uid"},
    "raw_transactions": {"order_uid"},
    "raw_property_calendar": {"property_uid", "date"},
    "raw_property_reviews": {"property_uid"},
    "raw_property_records": {"feed", "property_uid", "payload"},
    "raw_agency_records": {"feed", "payload"},
    "api_pages": {"endpoint", "page_no", "attempt"},
}

_ids = count(1)


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_raw_row(loaded_at: str = "2026-01-01", **columns) -> dict:
    """Build a raw table row. Row IDs increase with each call."""
    return {"row_id": next(_ids), "loaded_at": at(loaded_at), **columns}


def make_api_page(
    loaded_at: str,
    endpoint: str,
    body=None,
    parent=None,
    page_no=1,
    attempt=1,
    status=200,
) -> dict:
    """Build an api_pages row for one fetch attempt. Page IDs increase with each call."""
    return {
        "page_id": next(_ids),
        "loaded_at": at(loaded_at),
        "endpoint": endpoint,
        "parent_uid": parent,
        "page_no": page_no,
        "attempt": attempt,
        "status": status,
        "body": body,
    }


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the declared schema, serializing dicts and lists as JSON."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    encoded_rows = [
        {
            column: json.dumps(value) if isinstance(value, dict | list) else value
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        encoded_rows,
        pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in columns),
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write the given rows as Parquet tables, write all other tables empty, and return the folder path."""
    folder.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def write_corrupted_copy(
    source: Path, folder: Path, seed: int = 7, corruption_rate: float = 0.02
) -> str:
    """Copy a dataset, randomly nulling values or replacing them with another row's, and duplicating some rows."""
    rng = random.Random(seed)
    tables = {table_name: read_rows(source, table_name) for table_name in SCHEMAS}
    for table_name in [*RAW_COLUMNS, "api_pages", "country_codes"]:
        rows = tables[table_name]
        # Corrupting a list endpoint's pages would abort most loads and leave little to compare.
        tolerant_endpoints = (
            "orders",
            "transactions",
            "lead_detail",
            "property_detail",
            "lead_messages",
            "thread_messages",
        )
        eligible_rows = [
            row
            for row in rows
            if row.get("endpoint", "orders") in tolerant_endpoints
            and row.get("status") != 429
        ]
        for row in eligible_rows:
            for column in sorted(row.keys() - {"row_id", "page_id", "loaded_at"}):
                if rng.random() < corruption_rate:
                    is_nullable = column not in {
                        "uid",
                        *_NON_NULL_COLUMNS.get(table_name, ()),
                    }
                    row[column] = (
                        None
                        if is_nullable and rng.random() < 0.5
                        else rng.choice(eligible_rows)[column]
                    )
                    for id_column in row.keys() & {"row_id", "page_id"}:
                        row[id_column] = -next(_ids)
        rows += rng.sample(rows, len(rows) // 30)
        rng.shuffle(rows)
    return write_tables(folder, **tables)


def collect_dicts(df, *order_by: str) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame's rows as a multiset, so comparisons ignore order but count duplicates."""
    return Counter(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or ["*"]))
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def run_sql(query: str, folder: Path | str) -> tuple[list[str], list[dict]]:
    """Run a query over the folder's Parquet tables in an in-memory DuckDB and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        rows = connection.execute(query).fetchall()
        columns = [column[0] for column in connection.description]
    return columns, [dict(zip(columns, row)) for row in rows]


def assert_matches_sql(df, query: str, folder: Path | str) -> None:
    """Assert that the DataFrame matches the query's columns and rows, allowing rounding error in doubles only."""
    columns, expected = run_sql(query, folder)
    assert df.columns == columns
    (actual_exact, actual_doubles), (expected_exact, expected_doubles) = map(
        _normalize_rows, [collect_dicts(df), expected]
    )
    assert actual_exact == expected_exact
    assert actual_doubles == pytest.approx(expected_doubles, rel=1e-12)


def _normalize_rows(rows: list[dict]) -> tuple[list[tuple], list[float]]:
    def normalize_value(column, value):
        if column == "record":
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        if isinstance(value, datetime):
            return value.replace(tzinfo=None)
        return "a double" if isinstance(value, float) else value

    split_rows = [
        (
            tuple(normalize_value(*cell) for cell in row.items()),
            [value for value in row.values() if isinstance(value, float)],
        )
        for row in rows
    ]
    split_rows.sort(
        key=lambda parts: [(value is not None, value) for value in parts[0]]
    )
    return [exact_values for exact_values, _ in split_rows], [
        value for _, doubles in split_rows for value in doubles
    ]
