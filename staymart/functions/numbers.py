"""Parse numbers and booleans from dirty input. Invalid values become null instead of failing the job."""

from staymart.functions.sql import literal

DECIMAL = "DECIMAL(24,9)"

# Limit the exponent length because Spark's decimal cast throws on extreme exponents, even with try_cast.
_NUMBER_PATTERN = r"\A[-+]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]{1,4})?+\z"


def as_decimal(number: str) -> str:
    """Cast a number to a decimal with scale 9. Returns null for NaN, infinity or more than 15 integer digits."""
    return f"try_cast({number} AS {DECIMAL})"


def zero_if_null(number: str) -> str:
    """Cast a number to a decimal, treating null as 0."""
    return as_decimal(f"coalesce({number}, 0)")


def parse_decimal(text: str) -> str:
    """Parse text as a decimal."""
    return as_decimal(f"regexp_extract({text}, {literal(_NUMBER_PATTERN)}, 0)")


def parse_integer(text: str) -> str:
    """Parse text as an integer. Fractional values become null rather than being rounded."""
    return f"try_cast(replace(try_cast({parse_decimal(text)} AS STRING), '.000000000') AS BIGINT)"


def parse_boolean(text: str) -> str:
    """Parse the text ``true`` or ``false`` as a boolean."""
    return f"try_element_at(map('true', TRUE, 'false', FALSE), {text})"


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return the decimal quotient, rounded half away from zero, or null if the denominator is null or zero."""
    return as_decimal(f"round(try_divide({numerator}, {denominator}), {scale})")


def percentage(part: str, total: str, scale: int) -> str:
    """Return ``ratio`` as a percentage."""
    return as_decimal(f"100 * {ratio(part, total, scale + 2)}")


def rounded_mean(integer_expr: str, scale: int) -> str:
    """Aggregate integers to their mean as a double, rounding in decimal to avoid floating-point error on ties."""
    mean = (
        f"try_divide(sum(CAST({integer_expr} AS DECIMAL(19,0))), count({integer_expr}))"
    )
    return f"CAST(round({mean}, {scale}) AS DOUBLE)"
