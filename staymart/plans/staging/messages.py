"""Staging views for messages and the threads derived from them. They expect all deliveries, not just current ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from staymart.functions.contacts import extract_first_email
from staymart.functions.json import Json, parse_json
from staymart.functions.text import surrogate_key
from staymart.functions.times import parse_timestamp
from staymart.operators.frames import aggregate, move_to_front, project
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key

CREATED_AT = parse_timestamp("created_utc_date_time")
CONTENT = Json.column("content")


def stg_messages(
    deliveries: DataFrame,
    has_duplicates: bool = True,
    partitioned_by: Sequence[str] = (),
) -> DataFrame:
    """Stage and deduplicate messages, keeping the first delivery of each.

    A redelivery with a different status is a duplicate. One with edited text is kept as a second row
    with the same ``message_sk``. No shuffle is needed if ``has_duplicates`` is false, or if the input is
    already partitioned by the ``partitioned_by`` columns, whose values must match across duplicates.
    """
    messages = project(
        parse_json(deliveries, "content"),
        *deliveries.columns,
        message_subject=CONTENT.text("subject"),
        message_text=CONTENT.text("text"),
    )
    key_cols = ["uid", "thread_uid", "lead_uid", "created_utc_date_time"]
    if has_duplicates:
        dedup_cols = dict.fromkeys(
            [*partitioned_by, *key_cols, "sender_type", "message_text"]
        )
        messages = first_per_key(messages, list(dedup_cols), "loaded_at, row_id")
    return project(
        parse_json(messages, "attachments"),
        message_sk=surrogate_key(*key_cols),
        message_id="uid",
        thread_id="thread_uid",
        lead_id="lead_uid",
        message_channel="type",
        message_status="status",
        sender_type="sender_type",
        message_subject="message_subject",
        message_text="message_text",
        attachment_url=Json.column("attachments").text("[0].uri"),
        created_at_utc=CREATED_AT,
    )


def latest_thread_email(deliveries: DataFrame) -> DataFrame:
    """Extract the first email address from each thread's latest message that contains one, regardless of sender.

    Channels mask guest email addresses, so one typed into the conversation is often the only one available.
    """
    # Filter before parsing JSON, since few messages contain a literal or Unicode-escaped "@".
    candidates = deliveries.where(
        "thread_uid IS NOT NULL AND (contains(content, '@') OR contains(content, 'u0040'))"
    )
    emails = project(
        parse_json(candidates, "content"),
        thread_id="thread_uid",
        address=extract_first_email(CONTENT.text("text")),
        recency=f"struct({CREATED_AT}, uid, loaded_at, row_id)",
    )
    latest_email_expr = "max_by(address, recency) FILTER (WHERE address IS NOT NULL)"
    return aggregate(emails, ["thread_id"], extracted_email=latest_email_expr).where(
        "extracted_email IS NOT NULL"
    )


def thread_spans(deliveries: DataFrame, has_duplicates: bool = True) -> DataFrame:
    """Compute the time span and message count per thread and lead, without reading message content.

    If ``has_duplicates`` is false, messages are counted map-side and only the partial aggregates are shuffled.
    """
    messages = project(
        deliveries.where("thread_uid IS NOT NULL AND lead_uid IS NOT NULL"),
        "uid",
        thread_id="thread_uid",
        lead_id="lead_uid",
        sent_at=CREATED_AT,
    )
    spans = aggregate(
        messages,
        ["thread_id", "lead_id"],
        created_at_utc="min(sent_at)",
        last_updated_at_utc="max(sent_at)",
        message_count="count(DISTINCT uid)" if has_duplicates else "count(uid)",
    )
    return spans.selectExpr(
        f"{surrogate_key('thread_id', 'lead_id')} AS thread_sk", "*"
    )


def stg_threads(deliveries: DataFrame, has_duplicates: bool = True) -> DataFrame:
    """Join ``thread_spans`` to the latest email address found anywhere in each thread."""
    threads = lookup_join(
        thread_spans(deliveries, has_duplicates),
        latest_thread_email(deliveries),
        ["thread_id"],
    )
    return move_to_front(
        threads, "thread_sk", "thread_id", "lead_id", "extracted_email"
    )
