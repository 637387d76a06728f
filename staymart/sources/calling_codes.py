"""Manually maintained lookup table of international calling codes and their national number formats."""

from pyspark.sql import DataFrame, SparkSession

from staymart.functions.sql import literal
from staymart.functions.text import null_if_empty
from staymart.operators.frames import constant_table, project
from staymart.sources.default_calling_codes import DEFAULT_CALLING_CODES
from staymart.sources.schemas import SCHEMAS
from staymart.sources.warehouse import Warehouse

CALLING_CODES_TABLE = "seeds.country_codes"

# Spreadsheet-style CSV: quotes are escaped by doubling, fields may span lines and whitespace is significant.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_DASHED_RANGE_PATTERN = r"\{([0-9]+)-([0-9]+)\}"


def read_calling_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read calling codes from CSV, failing on a mismatched header or a non-numeric code."""
    return spark.read.csv(
        path,
        SCHEMAS["country_codes"],
        mode="FAILFAST",
        enforceSchema=False,
        **CSV_OPTIONS,
    )


def default_calling_codes(spark: SparkSession) -> DataFrame:
    """Return the calling codes bundled with the library."""
    columns = [column.split()[0] for column in SCHEMAS["country_codes"].split(",")]
    return constant_table(
        spark,
        SCHEMAS["country_codes"],
        (dict(zip(columns, row)) for row in DEFAULT_CALLING_CODES),
    )


def clean_calling_codes(codes_df: DataFrame, repair: bool = True) -> DataFrame:
    """Convert empty strings to null and fix malformed regex quantifiers, such as ``{8-9}`` for ``{8,9}``.

    If ``repair`` is False, the quantifier is escaped to match literally, as it does in lenient regex
    engines, so no real phone number matches the pattern.
    """
    range_pattern = literal(_DASHED_RANGE_PATTERN)
    replacement = literal("{$1,$2}" if repair else r"\\{$1-$2\\}")
    return project(
        codes_df,
        country_name=null_if_empty("country_name"),
        iso_2=null_if_empty("iso_2"),
        calling_code="calling_code",
        expected_regex=null_if_empty(
            f"regexp_replace(expected_regex, {range_pattern}, {replacement})"
        ),
        was_repaired=f"{literal(repair)} AND coalesce(expected_regex RLIKE {range_pattern}, FALSE)",
    )


def publish_calling_codes(
    warehouse: Warehouse, codes_df: DataFrame, repair: bool = True
) -> DataFrame:
    """Overwrite the warehouse's lookup table with the cleaned calling codes."""
    with warehouse.transaction():
        return warehouse.replace(
            CALLING_CODES_TABLE, clean_calling_codes(codes_df, repair)
        )
