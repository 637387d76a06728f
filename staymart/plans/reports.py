"""Standard reports on the marts. Every ranking uses a key as its final tie-breaker, so results are deterministic."""

from pyspark.sql import DataFrame

from staymart.functions.json import parse_json
from staymart.functions.numbers import as_decimal, zero_if_null
from staymart.operators.frames import aggregate, extend, project
from staymart.operators.joins import semi_join
from staymart.operators.ranking import top_n_rows
from staymart.plans.staging.messages import CONTENT, CREATED_AT


def recent_bookings(bookings: DataFrame, limit: int = 20) -> DataFrame:
    """Return the bookings with the most recently updated orders."""
    selected = bookings.select(
        "lead_id",
        "order_id",
        "property_id",
        "lead_current_status",
        "gross_revenue",
        "order_updated_at_utc",
    )
    return top_n_rows(selected, "order_updated_at_utc DESC, lead_id, order_id", limit)


def revenue_by_day(bookings: DataFrame, days: int = 30) -> DataFrame:
    """Aggregate bookings and revenue for the latest days with order updates. Currencies are not converted."""
    with_order_day = project(
        bookings, "gross_revenue", order_day="to_date(order_updated_at_utc)"
    )
    daily = aggregate(
        with_order_day,
        ["order_day"],
        bookings="count(*)",
        revenue=as_decimal("sum(gross_revenue)"),
    )
    return daily.orderBy("order_day", ascending=False).limit(days)


def payments_by_currency(order_transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum net successful payments per order currency. Payments with no matching order get a null currency."""
    return aggregate(
        order_transactions.join(
            orders.select("order_id", "currency"), "order_id", "left"
        ),
        ["currency"],
        order_count="count(*)",
        net_amount=zero_if_null("sum(net_transaction_amount)"),
    )


def top_priced_properties(pricing: DataFrame, limit: int = 10) -> DataFrame:
    """Return the properties with the highest mean nightly price."""
    return _rank_properties_by_mean(
        pricing, "price_amount", "avg_price", "priced_days", limit
    )


def top_rated_properties(reviews: DataFrame, limit: int = 20) -> DataFrame:
    """Return the properties with the highest mean guest rating, with no minimum review count."""
    return _rank_properties_by_mean(
        reviews,
        "CAST(overall_rating AS DECIMAL(19,0))",
        "avg_rating",
        "rated_reviews",
        limit,
    )


def listed_properties(properties: DataFrame) -> DataFrame:
    """Return the properties that have a Booking.com status, with their public names."""
    listed = properties.where("booking_dot_com_status IS NOT NULL")
    return listed.select(
        "property_id", "public_property_name", "booking_dot_com_status"
    )


def recent_messages(messages: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent of the current raw messages. Content is parsed only after the limit is applied."""
    timestamped = project(
        messages,
        "content",
        message_id="uid",
        thread_id="thread_uid",
        lead_id="lead_uid",
        created_at_utc=CREATED_AT,
    )
    latest = top_n_rows(
        timestamped, "created_at_utc DESC, message_id, thread_id, lead_id", limit
    )
    return project(
        parse_json(latest, "content"),
        *latest.drop("content").columns,
        message_text=CONTENT.text("text"),
    )


def messages_per_lead(deliveries: DataFrame) -> DataFrame:
    """Count distinct messages per lead, sorted by count in descending order."""
    messages = project(deliveries, "uid", "thread_uid", lead_id="lead_uid").distinct()
    counts = aggregate(messages, ["lead_id"], message_count="count(*)")
    return counts.orderBy(["message_count", "lead_id"], ascending=[False, True])


def unread_threads(deliveries: DataFrame, threads: DataFrame) -> DataFrame:
    """Count distinct stored messages per unread thread and lead. ``threads`` must have one row per ``uid``."""
    messages = project(deliveries, "uid", thread_id="thread_uid", lead_id="lead_uid")
    unread = semi_join(
        messages, project(threads.where("is_unread"), thread_id="uid"), ["thread_id"]
    )
    return aggregate(
        unread, ["thread_id", "lead_id"], message_count="count(DISTINCT uid)"
    )


def promo_code_usage(
    promo_codes: DataFrame, leads: DataFrame, orders: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top promo codes by order count. Unknown codes, such as guest typos, are excluded."""
    promo_leads = semi_join(
        leads.select("lead_id", "promo_code"), promo_codes, ["promo_code"]
    )
    order_counts = aggregate(orders, ["lead_id"], orders="count(*)")
    usage_counts = aggregate(
        promo_leads.join(order_counts, "lead_id"), ["promo_code"], uses="sum(orders)"
    )
    return top_n_rows(usage_counts, "uses DESC, promo_code", limit)


def _rank_properties_by_mean(
    df: DataFrame, decimal_expr: str, mean_col: str, count_col: str, limit: int
) -> DataFrame:
    """Rank properties by a mean, using decimal arithmetic so that ties do not depend on summation order."""
    means = aggregate(
        df.where(f"{decimal_expr} IS NOT NULL"),
        ["property_id"],
        **{
            mean_col: f"CAST(sum({decimal_expr}) AS DECIMAL(31,9)) / count(*)",
            count_col: "count(*)",
        },
    )
    return extend(
        top_n_rows(means, f"{mean_col} DESC, property_id", limit),
        **{mean_col: f"double({mean_col})"},
    )
