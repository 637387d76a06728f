"""SQL expression builders for timestamps, dates and calendar attributes, all in UTC."""

from staymart.functions.sql import literal

# Spark's parser also accepts partial dates such as '2026', which must be treated as invalid here.
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[-+]\d\d:\d\d)?+)?+\z"


def parse_timestamp(text: str) -> str:
    """Parse an ISO date or datetime as a timestamp. Assumes UTC if there is no offset; invalid values become null."""
    return f"try_to_timestamp(regexp_extract({text}, {literal(_ISO_TIMESTAMP_PATTERN)}, 0))"


def parse_date(text: str) -> str:
    """Parse a string with ``parse_timestamp`` and return its UTC date."""
    return f"to_date({parse_timestamp(text)})"


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(to_date({timestamp}), 'MONTH')"


def elapsed_minutes(start: str, end: str) -> str:
    """Return the whole minutes between two timestamps, truncated: 59 seconds counts as 0."""
    return f"(unix_micros({end}) - unix_micros({start})) DIV 60000000"


def calendar_attributes(date: str) -> dict[str, str]:
    """Return the standard date dimension expressions, keyed by column name. ``day_of_week`` is 1 for Sunday."""
    return {
        "year": f"bigint(year({date}))",
        "month": f"bigint(month({date}))",
        "month_name": f"date_format({date}, 'MMMM')",
        "day_of_week": f"bigint(dayofweek({date}))",
        "is_weekend": f"dayofweek({date}) IN (1, 7)",
    }


def format_month(timestamp: str) -> str:
    """Format the month as e.g. ``2026-01``, for use in directory names."""
    return f"replace(date_format({timestamp}, 'yyyy-MM'), '+')"
