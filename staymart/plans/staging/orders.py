"""Staging views for orders, fees and payments.

The platform keeps stale duplicates of a fee in an order and includes them all in the order total, so
fees are deduplicated and summed here. All of an order's fees are stored in one row, so array functions
can do this without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions.fees import FEE_RULES, FeeRule, fee_category
from staymart.functions.json import Json, parse_json
from staymart.functions.numbers import as_decimal
from staymart.functions.times import parse_timestamp
from staymart.operators.frames import project

FEE_TOTALS = {
    "total_cleaning_fee": "CLEANING",
    "total_service_fee": "SERVICE",
    "airbnb_service_fee": "AIRBNB_SERVICE",
    "total_pet_fee": "PET",
    "total_management_fee": "MANAGEMENT",
    "total_other_fees": "OTHER",
}


def with_fees(orders: DataFrame, rules: Sequence[FeeRule] = FEE_RULES) -> DataFrame:
    """Add two array columns: ``fee_lines`` (deduplicated fees) and ``stale_fees`` (discarded duplicates).

    The first line is always the order's dedicated cleaning fee, at position -1. Other fees are
    deduplicated by name, preferring a positive amount, then a non-editable fee, then the
    earliest position.
    """
    fees = Json.column("fees")
    other_fees = fees.each(
        "otherFees",
        lambda item: f"""named_struct(
            'fee_name', {item.text("name")},
            'amount', {item.decimal("grossAmount")},
            'is_editable', {item.flag("isEditable")},
            'position', position)""",
    )
    priority = """CASE
        WHEN fee.amount > 0 AND NOT fee.is_editable THEN 1
        WHEN fee.amount > 0 AND fee.is_editable THEN 2
        WHEN NOT fee.is_editable THEN 3
        ELSE 4 END"""
    ranked = project(
        parse_json(orders, "fees"),
        *orders.columns,
        cleaning_fee=fees.decimal("cleaningFee.grossAmount"),
        by_name=f"""coalesce(
            sort_array(transform({other_fees}, fee -> struct(fee.fee_name, {priority}, fee.position, fee.amount))),
            array())""",
    )
    is_duplicate = "(slot > 0 AND fee.fee_name <=> get(by_name, slot - 1).fee_name)"
    cleaning_line = _fee_line_struct("-1", "string(NULL)", "'CLEANING'", "cleaning_fee")
    other_line = _fee_line_struct(
        "fee.position",
        "fee.fee_name",
        fee_category("fee.fee_name", rules),
        "fee.amount",
    )
    other_lines = f"transform(filter(by_name, (fee, slot) -> NOT {is_duplicate}), fee -> {other_line})"
    return project(
        ranked,
        *orders.columns,
        fee_lines=f"concat(array({cleaning_line}), {other_lines})",
        stale_fees=f"filter(by_name, (fee, slot) -> {is_duplicate})",
    )


def _fee_line_struct(position: str, name: str, category: str, amount: str) -> str:
    return f"named_struct('position', {position}, 'fee_name', {name}, 'fee_category', {category}, 'amount', {amount})"


def fee_total(fees_col: str, condition: str = "TRUE") -> str:
    """Build a SQL expression summing the amount of each ``fee`` in a ``with_fees`` array that matches ``condition``."""
    amount = f"IF({condition}, coalesce(fee.amount, 0), 0)"
    acc_type = "DECIMAL(34,9)"
    return as_decimal(
        f"aggregate({fees_col}, CAST(0 AS {acc_type}), (total, fee) -> CAST(total + {amount} AS {acc_type}))"
    )


def order_fee_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per deduplicated fee, with its position and category."""
    return with_fees(orders).selectExpr("uid AS order_id", "inline_outer(fee_lines)")


def priced_orders(orders: DataFrame) -> DataFrame:
    """Return typed orders with night counts, rent amounts, fee totals per category and the duplicate fee total."""
    rent = Json.column("rent")
    return project(
        parse_json(with_fees(orders), "rent"),
        order_id="uid",
        lead_id="lead_uid",
        external_order_id="external_order_id",
        total_nights=f"bigint(array_size({rent.items('rentBreakdowns')}))",
        currency="currency",
        total_amount=as_decimal("total_amount"),
        total_taxes_amount=as_decimal("total_taxes_amount"),
        security_deposit_amount=as_decimal("security_deposit"),
        **{
            name: fee_total("fee_lines", f"fee.fee_category = '{category}'")
            for name, category in FEE_TOTALS.items()
        },
        total_fees_amount=fee_total("fee_lines"),
        rent_gross_amount=rent.decimal("grossPrice"),
        rent_net_amount=rent.decimal("netPrice"),
        rent_list_price=rent.decimal("listPrice"),
        rent_discount=rent.decimal("discount"),
        rent_extra_guests_net_price=rent.decimal("extraGuestsNetPrice"),
        rent_net_price_only=rent.decimal("rentNetPrice"),
        rent_tax_amount=rent.decimal("taxAmount"),
        rent_taxation_rate=rent.decimal("taxationRate"),
        created_at_utc=parse_timestamp("creation_utc_date_time"),
        updated_at_utc=parse_timestamp("updated_utc_date_time"),
        duplicate_fee_amount=fee_total("stale_fees"),
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Return the published columns of ``priced_orders``."""
    return priced_orders(orders).drop("duplicate_fee_amount")


def stg_transactions(transactions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Stage payments and refunds, parsing zoned creation times as timestamps. Any ``passthrough_cols`` come first."""
    return project(
        transactions,
        *passthrough_cols,
        transaction_id="uid",
        order_id="order_uid",
        transaction_type="type",
        transaction_status="status",
        transaction_amount=as_decimal("amount"),
        is_manual_transaction="manual",
        created_at_utc=parse_timestamp("created_zoned_date_time"),
    )
