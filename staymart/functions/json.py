"""Extract typed fields from JSON text.

A column is parsed once into a VARIANT, and ``Json`` then accesses values inside it::

    address = Json.column("address")
    project(parse_json(properties, "address"), city=address.text("city"), latitude=address.decimal("latitude"))

A field is null when it is missing, when it is an object or array, or when the document is malformed.
Numbers and booleans may be quoted or unquoted.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from staymart.functions.json_text import (
    escape_json_values,
    unescape_json_values,
    unescape_scalar,
)
from staymart.functions.numbers import parse_decimal, parse_boolean, parse_integer
from staymart.functions.sql import literal
from staymart.functions.times import parse_timestamp


def parse_json(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``<name>_parsed`` VARIANT column for each JSON text column. Spark prunes any that are unused."""
    return _parse_json_columns(df, columns, "{}")


def parse_json_for_filters(df: DataFrame, column: str) -> DataFrame:
    """Like ``parse_json``, for a column whose fields will be used in filters.

    Predicate pushdown through a projection inlines the projected expression into the filter, which would
    re-parse the text for every field tested. Wrapping the expression in a generator blocks the pushdown.
    """
    return _parse_json_columns(df, [column], "explode(array({}))")


def _parse_json_columns(
    df: DataFrame, columns: Sequence[str], expr_template: str
) -> DataFrame:
    """Parse JSON columns, rejecting trailing content that Spark would ignore after the first JSON value.

    Each text is parsed as the first element of an array, with its own hash as a sentinel second element. The
    sentinel ends up at that index only if the text is exactly one value, since a text cannot contain its own hash.
    """
    envelope_exprs = (
        f"try_parse_json(concat('[', {name}, ',', xxhash64({name}), ']')) AS {name}_sealed"
        for name in columns
    )
    parsed_exprs = []
    for name in columns:
        envelope = Json(f"{name}_sealed")
        value = f"IF({envelope.cast('BIGINT', '[1]')} = xxhash64({name}), {envelope.value('[0]')}, NULL)"
        parsed_exprs.append(f"{expr_template.format(value)} AS {name}_parsed")
    envelope_columns = ", ".join(f"{name}_sealed" for name in columns)
    return df.selectExpr("*", *envelope_exprs).selectExpr(
        f"* EXCEPT ({envelope_columns})", *parsed_exprs
    )


@dataclass(frozen=True)
class Json:
    """A node in a parsed JSON document. Paths use dot notation, with indexes in brackets: ``fees.otherFees[0]``.

    VARIANT does not preserve number formatting. ``marked`` is the same document parsed from its escaped text, which
    does, and is evaluated only when a number must be returned as text.
    """

    variant: str
    path: str = ""
    marked: str | None = None

    @classmethod
    def column(cls, name: str) -> "Json":
        """Return the root node of a column parsed by ``parse_json``."""
        return cls(
            f"{name}_parsed", marked=f"try_parse_json({escape_json_values(name)})"
        )

    def at(self, path: str) -> "Json":
        """Return the node at a relative path."""
        return replace(
            self, path=self.path + (path if path[:1] in ("", "[") else f".{path}")
        )

    def member(self, key: str) -> "Json":
        """Return the node for an object key, which may contain any character."""
        if re.fullmatch(r"\w+", key, re.ASCII):
            return self.at(key)
        return self.pick(
            lambda node: f"try_element_at({node.members()}, {literal(key)})"
        )

    def pick(self, selector: Callable[["Json"], str]) -> "Json":
        """Return the node chosen by ``selector``, for values that a static path cannot address."""
        return Json(selector(self), marked=self.marked and selector(self.as_marked()))

    def each(self, path: str, transform: Callable[["Json"], str]) -> str:
        """Apply ``transform`` to each array element. Its expression can reference the index as ``position``."""
        element = Json("item", marked=f"get({self.as_marked().items(path)}, position)")
        return (
            f"transform({self.items(path)}, (item, position) -> {transform(element)})"
        )

    def as_marked(self) -> "Json":
        """Return the corresponding node in the escaped document."""
        if self.marked is None:
            raise ValueError(
                f"{self.variant} has no source text to read spellings from."
            )
        return Json(self.marked, self.path)

    def text(self, path: str = "") -> str:
        """Return a scalar as text. Numbers keep their original formatting, including trailing zeros."""
        value_type = f"schema_of_variant({self.value(path)})"
        original_text = unescape_scalar(self.as_marked().any_text(path))
        return (
            f"CASE WHEN {value_type} IN ('STRING', 'BOOLEAN') THEN {self.any_text(path)}"
            f" WHEN left({value_type}, 3) IN ('BIG', 'DEC', 'DOU') THEN {original_text} END"
        )

    def decimal(self, path: str = "") -> str:
        return parse_decimal(self.any_text(path))

    def whole(self, path: str = "") -> str:
        return parse_integer(self.any_text(path))

    def flag(self, path: str = "") -> str:
        return parse_boolean(self.any_text(path))

    def instant(self, path: str = "") -> str:
        return parse_timestamp(self.any_text(path))

    def any_text(self, path: str = "") -> str:
        """Return a string unchanged, and any other value as JSON text."""
        return self.cast("STRING", path)

    def dump(self, path: str = "") -> str:
        """Serialise the value to JSON text, preserving number formatting. Returns null for a JSON null."""
        return unescape_json_values(
            f"nullif(to_json({self.as_marked().value(path)}), 'null')"
        )

    def value(self, path: str = "") -> str:
        """Return the value as a VARIANT."""
        return self.cast("VARIANT", path)

    def items(self, path: str = "") -> str:
        """Return an array's elements as VARIANTs, to be wrapped in ``Json``. Returns null for non-arrays."""
        return self.cast("ARRAY<VARIANT>", path)

    def members(self, path: str = "") -> str:
        """Return an object's members as a map of key to VARIANT. Returns null for non-objects."""
        return self.cast("MAP<STRING, VARIANT>", path)

    def has(self, path: str) -> str:
        """Check whether the field is present, even as a JSON null."""
        return f"({self.value(path)} IS NOT NULL)"

    def is_object(self, path: str = "") -> str:
        return f"({self.cast('STRUCT<>', path)} IS NOT NULL)"

    def cast(self, data_type: str, path: str = "") -> str:
        """Cast the value using Spark's lenient casting rules."""
        return f"try_variant_get({self.variant}, {literal('$' + self.at(path).path)}, '{data_type}')"


class EscapedJson(Json):
    """A node in a document parsed only from its escaped text, which all accessors read from.

    In such a document, text starting with ``{`` or ``[`` is always an object or array, and text starting with ``#``
    is an escaped value.
    """

    def as_marked(self) -> Json:
        return self

    def pick(self, selector: Callable[[Json], str]) -> Json:
        return EscapedJson(selector(self))

    def each(self, path: str, transform: Callable[[Json], str]) -> str:
        return f"transform({self.items(path)}, (item, position) -> {transform(EscapedJson('item'))})"

    def text(self, path: str = "") -> str:
        escaped_text = self.any_text(path)
        return (
            f"CASE WHEN left({escaped_text}, 1) NOT IN ('#', '{{', '[') THEN {escaped_text}"
            f" WHEN startswith({escaped_text}, '#') THEN {unescape_scalar(escaped_text)} END"
        )

    def decimal(self, path: str = "") -> str:
        return parse_decimal(unescape_scalar(self.any_text(path)))

    def whole(self, path: str = "") -> str:
        return parse_integer(unescape_scalar(self.any_text(path)))
