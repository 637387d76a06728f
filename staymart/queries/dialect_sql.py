"""DuckDB SQL expressions shared by the ``*_sql`` modules, deliberately independent of the Spark code."""

DECIMAL = "DECIMAL(24,9)"
RUN_TIME = "TIMESTAMP '2026-02-01 00:00:00'"
LATEST_DELIVERY_ORDER = "loaded_at DESC, page_no DESC, position DESC, page_id DESC"
WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def table(name: str, where: str = "TRUE") -> str:
    """Build a subquery that reads a table with ``loaded_at`` as a timezone-naive UTC timestamp."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(loaded_at)) AS loaded_at) FROM {name} WHERE {where})"


def current(name: str, key: str = "uid", where: str = "TRUE") -> str:
    is_latest = f"row_number() OVER (PARTITION BY {key} ORDER BY loaded_at DESC, row_id DESC) = 1"
    return f"(SELECT * FROM {table(name, where)} QUALIFY {is_latest})"


def property_feed(feed: str, key: str = "property_uid, record_key") -> str:
    return current("raw_property_records", key, f"feed = '{feed}'")


def agency_feed(feed: str, key: str = "uid") -> str:
    return current("raw_agency_records", key, f"feed = '{feed}'")


def node(document: str, path: str = "") -> str:
    """Extract the JSON value at a dotted path, or null if it is missing or the document is malformed."""
    path_suffix = path if path[:1] in ("", "[") else f".{path}"
    return f"json_extract(CASE WHEN json_valid({document}) THEN {document} END, '${path_suffix}')"


def kind(document: str, path: str = "") -> str:
    return f"json_type({node(document, path)})"


def json_elements(document: str, path: str = "") -> str:
    return f"CASE WHEN {kind(document, path)} = 'ARRAY' THEN json_extract({node(document, path)}, '$[*]') END"


def text(document: str, path: str = "") -> str:
    value = f"json_extract_string({node(document, path)}, '$')"
    return f"(CASE WHEN {kind(document, path)} NOT IN ('OBJECT', 'ARRAY') THEN {value} END)"


def decimal(value: str) -> str:
    return f"TRY_CAST(CAST({value} AS VARCHAR) AS {DECIMAL})"


def json_decimal(document: str, path: str) -> str:
    return decimal(text(document, path))


def whole(document: str, path: str) -> str:
    return f"(CASE WHEN {json_decimal(document, path)} % 1 = 0 THEN {json_decimal(document, path)}::BIGINT END)"


def flag(document: str, path: str) -> str:
    return f"(CASE {text(document, path)} WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END)"


def instant(value: str) -> str:
    iso_pattern = r"\d{4}-\d{2}-\d{2}([T ]([01]\d|2[0-3]):\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?"
    local_ts = (
        rf"TRY_CAST(regexp_replace({value}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    sign = f"IF({value}[-6] = '-', -1, 1)"
    minutes = f"TRY_CAST({value}[-5:-4] AS INT) * 60 + TRY_CAST({value}[-2:] AS INT)"
    offset = rf"IF(regexp_matches({value}, '[+-]\d\d:\d\d$'), {sign} * ({minutes}), 0)"
    return f"(CASE WHEN regexp_full_match({value}, '{iso_pattern}') THEN {local_ts} - to_minutes({offset}) END)"


def json_timestamp(document: str, path: str) -> str:
    return f"list_transform([{text(document, path)}], lambda t: {instant('t')})[1]"


def trim_whitespace(value: str) -> str:
    return f"regexp_replace({value}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def surrogate_key(*columns: str) -> str:
    concatenated = " || '-' || ".join(
        f"coalesce({column}, '_dbt_utils_surrogate_key_null_')" for column in columns
    )
    return f"md5({concatenated})"


def divide_and_round(numerator: str, denominator: str, scale: int) -> str:
    """Divide and round half away from zero. Uses integer arithmetic because DuckDB divides decimals as doubles."""
    dividend, divisor = (
        f"CAST(({value})::DECIMAL(28,9) * 1000000000 AS HUGEINT)"
        for value in (numerator, denominator)
    )
    quotient = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"CAST(CAST(sign({dividend}) * sign({divisor}) * ({quotient}) AS DECIMAL(24,0)) * {10**-scale} AS {DECIMAL})"


def with_load_cutoff(sql: str, cutoff_date: str, *tables: str) -> str:
    """Wrap a query so it reads only rows loaded before ``cutoff_date`` from the given tables."""
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM main.{name} WHERE epoch(loaded_at) < epoch(TIMESTAMP '{cutoff_date}'))"
        for name in tables
    )
    return f"WITH {ctes} SELECT * FROM ({sql})"
