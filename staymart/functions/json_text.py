"""Escape JSON values so that they round-trip through Spark's parsers without numbers being reformatted.

The parsers render ``1.50`` as ``1.5`` and ``1e400`` as ``"Infinity"``, and the text functions cannot distinguish an
object from a string containing JSON. Such values are encoded as escaped strings: the number ``1.50`` as ``"#1.50:"``
and the string ``"{x"`` as ``"#:{x"``. Strings starting with ``#`` are escaped too, so data cannot be mistaken for
an escape sequence and ``unescape_json_values`` restores the original values exactly.
"""

from staymart.functions.sql import literal

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
# An integer that exceeds the maximum decimal precision would be parsed as a double.
_PLAIN_INTEGER_PATTERN = r"(?:-?[1-9]\d{0,37}+|0)(?![\d.eE])"
_AMBIGUOUS_START_PATTERN = r"[#{\[]|\\u00(?:23|[57][bB])"
_KEY_END_PATTERN = r"\s*+:"

_SAFE_TOKEN_PATTERN = rf'[^"\d-]++|"(?!{_AMBIGUOUS_START_PATTERN}){_STRING_TAIL_PATTERN}|"{_STRING_TAIL_PATTERN}(?={_KEY_END_PATTERN})|{_PLAIN_INTEGER_PATTERN}'
_NEXT_TO_ESCAPE_PATTERN = (
    rf'\G((?:{_SAFE_TOKEN_PATTERN})*+)(?:({_NUMBER_PATTERN})|"((?:[^"\\]++|\\.)*+)")'
)
_ESCAPED_VALUE_PATTERN = rf'(?="#)(?<!\\)(?:"#({_NUMBER_PATTERN}):"|(")#:({_STRING_TAIL_PATTERN}))(?!{_KEY_END_PATTERN})'
_ESCAPED_SCALAR_PATTERN = rf"\A#({_NUMBER_PATTERN})?:"


def escape_json_values(document: str) -> str:
    """Escape the values in well-formed JSON text that parsing would alter or make ambiguous. Keys are unchanged."""
    return f"""regexp_replace({document}, {literal(_NEXT_TO_ESCAPE_PATTERN)}, '$1"#$2:$3"')"""


def unescape_json_values(document: str) -> str:
    """Restore the original JSON text of an escaped document, or of any value extracted from one."""
    return f"regexp_replace({document}, {literal(_ESCAPED_VALUE_PATTERN)}, '$1$2$3')"


def unescape_scalar(text: str) -> str:
    """Restore the original string or number text of a scalar read from an escaped document."""
    return f"regexp_replace({text}, {literal(_ESCAPED_SCALAR_PATTERN)}, '$1')"
