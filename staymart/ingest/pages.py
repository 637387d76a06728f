"""Split response bodies into records, parsing each record once and preserving the original text of numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions.json import EscapedJson
from staymart.functions.json_text import escape_json_values, unescape_json_values
from staymart.functions.sql import literal
from staymart.ingest.endpoints import ENDPOINTS
from staymart.ingest.triage import REQUEST_KEY_COLUMNS
from staymart.operators.frames import extend, project

# Accessor for the VARIANT column ``record_marked``. All load steps read record fields through it.
RECORD = EscapedJson("record_marked")


def split_pages(pages: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Explode pages into one row per record, with its position, JSON text, parsed value and ``uid``.

    Page bodies must be well-formed JSON objects. An array at the endpoint's path yields one row per object in it,
    a single object yields one row, and any other value yields none.
    """
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {_extract_json_text(ENDPOINTS[name].records_at)}"
        for name in endpoints
    )
    payloads = extend(
        extend(pages, body=escape_json_values("body")),
        found=f"CASE endpoint {when_clauses} END",
    )
    array_expr = (
        "IF(startswith(found, '['), from_json(found, 'ARRAY<STRING>'), array(found))"
    )
    records = payloads.selectExpr(
        "*", f"posexplode({array_expr}) AS (position, cut)"
    ).where("startswith(cut, '{')")
    metadata_columns = ["page_id", "position", *REQUEST_KEY_COLUMNS, "page_no"]
    parsed_records = project(
        records,
        *metadata_columns,
        record=unescape_json_values("cut"),
        record_marked="try_parse_json(cut)",
    )
    return project(parsed_records, "*", uid=RECORD.text("uid"))


def _extract_json_text(path: str) -> str:
    if not path:
        return f"trim(LEADING {literal(' \t\n\r')} FROM body)"
    schema = "STRING"
    for key in reversed(path.split(".")):
        schema = f"STRUCT<{key} {schema}>"
    return f"from_json(body, '{schema}').{path}"
