"""Edge case tests for the scalar functions. All names, addresses and numbers are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from staymart.functions import contacts, numbers, text, times
from staymart.functions.fees import fee_category
from staymart.functions.json import Json, parse_json
from staymart.functions.sql import quote_identifier, literal, is_in, recode
from staymart.operators.frames import constant_table
from tests.support import at, collect_dicts

DOCUMENT = Json.column("x")


@pytest.fixture
def check(spark):
    """Return a helper that asserts the result of a SQL expression for each value of string column ``x``."""

    def assert_expression(expression: str, expected: dict) -> None:
        input_df = parse_json(
            constant_table(spark, "x STRING", ({"x": value} for value in expected)), "x"
        )
        assert {
            row["x"]: row["y"]
            for row in collect_dicts(input_df.selectExpr("x", f"{expression} AS y"))
        } == expected

    return assert_expression


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\%",
        "${spark.master}",
        "two\nlines",
        "رسوم",
        "",
        7,
        True,
        None,
    ],
)
def test_literals_round_trip_through_sql_parser(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_quote_identifier_escapes_special_characters(spark):
    assert spark.range(1).selectExpr(f"id AS {quote_identifier('a`b.c')}").columns == [
        "a`b.c"
    ]


def test_is_in_and_recode(check):
    check(is_in("x", []), {"a": False})
    check(recode("x", {"a": "A"}, default="x"), {"a": "A", "b": "b", None: None})


def test_parse_decimal(check):
    valid = {
        "12.50": Decimal("12.5"),
        "-3": -3,
        "1e3": 1000,
        "0.0000000005": Decimal("1e-9"),
    }
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1,5",
        "٣",
        "1234567890123456",
        "1e-999999999",
        None,
    ]
    check(numbers.parse_decimal("x"), valid | dict.fromkeys(invalid))


def test_parse_integer_does_not_round(check):
    check(
        numbers.parse_integer("x"),
        {"0": 0, "-7": -7, "2.0": 2, "1e10": 10**10, "2.5": None, "2.000000001": None},
    )


def test_parse_boolean(check):
    check(
        numbers.parse_boolean("x"),
        {"true": True, "false": False, "TRUE": None, "1": None, None: None},
    )


def test_ratios_round_half_away_from_zero(check):
    divisor = numbers.parse_decimal("x")
    check(
        numbers.ratio("1.00", divisor, 2),
        {"8": Decimal("0.13"), "-8": Decimal("-0.13"), "0": None, None: None},
    )
    check(numbers.percentage("1.00", divisor, 1), {"16": Decimal("6.3"), "0": None})


def test_parse_timestamp_and_date(check):
    valid = {
        "2026-01-02": at("2026-01-02"),
        "2026-01-02 03:04:05": at("2026-01-02 03:04:05"),
        "2026-01-02T03:04:05.25Z": at("2026-01-02 03:04:05.25"),
        "2026-01-02T03:00:00+05:30": at("2026-01-01 21:30"),
    }
    invalid = [
        "2026",
        "2026-02-30",
        "2026/01/02",
        "2026-01-02T03:04",
        "2026-01-02\n",
        "0000-01-01",
        "",
        None,
    ]
    check(times.parse_timestamp("x"), valid | dict.fromkeys(invalid))
    check(times.parse_date("x"), {"2026-01-02T03:00:00+05:30": date(2026, 1, 1)})


def test_week_starts_on_sunday(check):
    attributes = times.calendar_attributes("date(x)")
    check(attributes["day_of_week"], {"2026-02-01": 1, "2026-02-07": 7})
    check(
        attributes["is_weekend"], {"2026-02-01": True, "2026-02-06": False, None: None}
    )


def test_clean_name(check):
    cleaned = {
        " mary-JANE ": "Mary-Jane",
        "\tO'NEIL\N{NO-BREAK SPACE}": "O'neil",
        "a=b`c.d\N{IDEOGRAPHIC SPACE}é": "A=b`c.D\N{IDEOGRAPHIC SPACE}É",
    }
    check(
        contacts.clean_name("x"),
        cleaned | dict.fromkeys(["x", "🙂", "Contestant", "  ", None]),
    )


def test_clean_email(check):
    rejected = [
        "a@mail.example",
        "tester@mail.example",
        "hr@staffmail.example",
        "ana@host",
        "ana@mail.example x",
        "",
    ]
    check(
        contacts.clean_email("x"),
        {" Ana@Mail.EXAMPLE\n": "ana@mail.example"} | dict.fromkeys(rejected),
    )


def test_clean_phone(check):
    cleaned = {
        "(415) 555-0100": "+4155550100",
        "+20201001234567": "+201001234567",
        "+2020 1": "+20 1",
        "--------": "+",
    }
    check(
        contacts.clean_phone("x"),
        cleaned | dict.fromkeys(["1234567", "555 0100 x2", "", None]),
    )


def test_extracts_first_email_at_end_of_long_text(check):
    long_text = "a" * 200_000 + " Bo.X@mail.example. or cy@mail.example"
    check(
        contacts.extract_first_email("x"),
        {long_text: "Bo.X@mail.example", "meet @ 9": None},
    )


def test_guest_key_requires_email_or_phone_with_name(check):
    parts = (f"IF(contains(x, '{letter}'), 'v', NULL)" for letter in "epfl")
    check(
        f"{contacts.guest_key(*parts)} IS NOT NULL",
        {"e": True, "p": False, "pl": True, "pf": True, "fl": False},
    )


def test_text_functions(check):
    check(text.capitalize_first("x"), {" mary JANE ": "Mary jane", "": "", None: None})
    check(text.full_name("x", "NULL"), {"Ana": "Ana ", None: " "})
    check(
        text.format_percent(numbers.parse_decimal("x")),
        {"100": "100%", "12.50": "12.5%", "0": "0%", None: None},
    )
    check(
        text.join_non_null("array(x, NULL, x)", ", "),
        {"a": "a, a", "": ", ", None: None},
    )
    check(text.surrogate_key("x", "NULL"), {"a": "6231b1e7ffe3b9d15edc44e40e6f694c"})


def test_fee_categories(check):
    expected = {
        "Pet cleaning": "CLEANING",
        "Housekeeping fee": "CLEANING",
        "housekeeping fee": "OTHER",
        "Airbnb Host Service Fee": "AIRBNB_SERVICE",
        "Reservation fee": "SERVICE",
        "رسوم الخدمة": "SERVICE",
        "Carpet fee": "PET",
        None: "OTHER",
    }
    check(fee_category("x"), expected)


def test_json_scalars_preserve_source_text(check):
    expected = {
        '{"a": {"b": "{not an object}"}}': "{not an object}",
        '{"b": 7.70, "a": {"b" : 1.50}}': "1.50",
        '{"a": {"b": 1E3}}': "1E3",
        '{"a": {"b": 123456789012345678901234}}': "123456789012345678901234",
        '{"a": {"b": true}}': "true",
        '{"a": {"b": 1, "b": 2}}': "2",
    }
    check(DOCUMENT.text("a.b"), expected)


def test_json_containers_and_malformed_documents_read_as_null(check):
    # The last five documents are deliberately malformed.
    documents = ['{"a": {}}', '{"a": [1]}', '{"a": null}', '{"A": 1}', "[]", None]
    documents += ['{"a": 1, "b": ', '{"a": 1} x', '{"a": 1}}', "{'a': 1}", ""]
    check(DOCUMENT.text("a"), dict.fromkeys(documents))


def test_json_accepts_quoted_numbers_and_booleans(check):
    exact = "123456789012345.123456789"
    amounts = {
        f'{{"a": {exact}}}': Decimal(exact),
        '{"a": "2.5"}': Decimal("2.5"),
        '{"a": true}': None,
    }
    check(DOCUMENT.decimal("a"), amounts)
    check(
        DOCUMENT.flag("a"),
        {'{"a": "true"}': True, '{"a": false}': False, '{"a": 1}': None},
    )


def test_json_null_differs_from_missing_key(check):
    check(DOCUMENT.has("a"), {'{"a": null}': True, "{}": False})
    check(
        DOCUMENT.is_object("a"),
        {'{"a": {}}': True, '{"a": "{}"}': False, '{"a": null}': False},
    )
    check(DOCUMENT.member("a.b'?").text(), {"""{"a.b'?": "x"}""": "x"})
