"""Helpers for safely embedding Python values and column names in SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime


def literal(value: object) -> str:
    """Return the SQL literal for a Python scalar. Naive datetimes are treated as UTC."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.replace(tzinfo=value.tzinfo or UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        # Spark substitutes ${...} in SQL text before parsing it, even inside quotes.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    return str(value)


def quote_identifier(name: str) -> str:
    """Quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Iterable[object]) -> str:
    """Return a SQL array literal of the given values."""
    return f"array({', '.join(map(literal, values))})"


def is_in(value: str, choices: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``FALSE`` if ``choices`` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def recode(value: str, mapping: Mapping[object, object], default: str = "NULL") -> str:
    """Map a value through a dictionary using ``CASE``. ``default`` is the SQL expression for unmapped values."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {branches} ELSE {default} END" if mapping else default
