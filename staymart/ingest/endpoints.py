"""Record paths and error handling policies for each API endpoint."""

from dataclasses import dataclass

HTTP_RATE_LIMITED = 429


@dataclass(frozen=True)
class Endpoint:
    """Endpoint configuration. ``records_at`` is the dotted path to the records in the body, or empty for the root.

    ``nothing_there`` is the HTTP status the endpoint returns when it has no records. For any other
    failed page, the request is handled as ``partial`` (earlier pages are used), ``skipped`` (no pages
    are used) or ``abort`` (the whole load is discarded). A rate limit error always aborts.
    """

    records_at: str
    nothing_there: int | None = None
    on_error: str = "abort"
    on_timeout: str = "abort"


ENDPOINTS = {
    "leads": Endpoint("leads"),
    "lead_detail": Endpoint("", 404, "skipped", "skipped"),
    "orders": Endpoint("orders", 404, "partial", "partial"),
    "transactions": Endpoint("transactions", 404, "partial", "partial"),
    "threads": Endpoint("threads"),
    "lead_messages": Endpoint("messages", 404, "partial", "partial"),
    "thread_messages": Endpoint("messages", 404, "partial", "partial"),
    "properties": Endpoint("properties"),
    "property_detail": Endpoint("", 404, "skipped", "skipped"),
    "owners": Endpoint("owners"),
    "descriptions": Endpoint("propertyDescriptions"),
    "channel_links": Endpoint("propertyChannelLinks"),
    "ownership": Endpoint("propertyOwnership"),
    "rules": Endpoint("availablePropertyRules"),
    "amenities": Endpoint("amenities"),
    "channel_settings": Endpoint("bookingDotComSettings"),
    "channel_status": Endpoint("", 400),
    "calendar": Endpoint("calendar.entries", on_timeout="skipped"),
    "reviews": Endpoint("reviews", on_timeout="skipped"),
    "scores": Endpoint("", 400, on_timeout="skipped"),
    "agencies": Endpoint("agencies"),
    "employees": Endpoint("employees"),
    "promo_codes": Endpoint("promoCodes"),
}
