"""SQL expression builders for string cleaning and surrogate keys."""

from staymart.functions.sql import literal

# Matches from the first to the last non-whitespace character (Unicode-aware). Spark's trim() only removes ASCII spaces.
_TRIMMED_TEXT_PATTERN = r"(?sU)\S(?:.*\S)?"

# Placeholder for nulls in surrogate keys. Do not change: published keys depend on this exact value.
SURROGATE_KEY_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"regexp_extract({text}, {literal(_TRIMMED_TEXT_PATTERN)}, 0)"


def null_if_empty(text: str) -> str:
    """Convert an empty string to null. Whitespace is preserved."""
    return f"nullif({text}, '')"


def digits_only(text: str) -> str:
    """Remove all characters except the digits 0-9."""
    return f"regexp_replace({text}, '[^0-9]', '')"


def upper_first(text: str) -> str:
    """Uppercase the first character and leave the rest unchanged."""
    return f"concat(upper(substr({text}, 1, 1)), substr({text}, 2))"


def capitalize_first(text: str) -> str:
    """Trim, uppercase the first character and lowercase the rest: ``' mary JANE '`` becomes ``'Mary jane'``."""
    return (
        f"concat(upper(substr({strip(text)}, 1, 1)), lower(substr({strip(text)}, 2)))"
    )


def full_name(first_name: str, last_name: str) -> str:
    """Join the first and last name with a space, treating nulls as empty strings. The result is never null."""
    return f"concat(coalesce({first_name}, ''), ' ', coalesce({last_name}, ''))"


def format_percent(value: str) -> str:
    """Format a decimal as a percentage without trailing zeros, e.g. ``15%`` or ``12.5%``."""
    return f"concat(format_number({value}, '0.#########'), '%')"


def join_non_null(array_expr: str, separator: str) -> str:
    """Join the non-null elements of an array in order. Returns null, not an empty string, if there are none."""
    return f"CASE WHEN array_max({array_expr}) IS NOT NULL THEN array_join({array_expr}, {literal(separator)}) END"


def surrogate_key(*columns: str) -> str:
    """Build a deterministic key: the hex MD5 hash of the values cast to strings and joined with ``-``."""
    string_exprs = ", ".join(
        f"coalesce(string({column}), {literal(SURROGATE_KEY_NULL_PLACEHOLDER)})"
        for column in columns
    )
    return f"md5(concat_ws('-', {string_exprs}))"
