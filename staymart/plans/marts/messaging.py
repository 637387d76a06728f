"""Message thread dimension and staff response times."""

from pyspark.sql import DataFrame

from staymart.functions.numbers import rounded_mean
from staymart.functions.times import elapsed_minutes
from staymart.operators.frames import aggregate, project
from staymart.operators.joins import lookup_join
from staymart.operators.sequences import with_previous

_TIEBREAK_COLUMNS = ["message_id", "lead_id", "sender_type", "message_channel"]


def message_headers(messages: DataFrame) -> DataFrame:
    """Select the metadata columns needed to order the messages within a thread."""
    return messages.select("thread_id", "created_at_utc", *_TIEBREAK_COLUMNS)


def _with_response_times(messages: DataFrame) -> DataFrame:
    """Return threaded messages, with ``response_time_minutes`` set on staff messages directly after a guest message."""
    threaded_messages = message_headers(messages).where("thread_id IS NOT NULL")
    lag_columns = ["message_id", "sender_type", "created_at_utc"]
    minutes = elapsed_minutes("previous.created_at_utc", "created_at_utc")
    return project(
        with_previous(
            threaded_messages,
            "thread_id",
            "created_at_utc",
            _TIEBREAK_COLUMNS,
            lag_columns,
        ),
        "*",
        response_time_minutes=f"IF(sender_type = 'AGENCY' AND previous.sender_type = 'GUEST', {minutes}, NULL)",
    )


def staff_response_times(messages: DataFrame) -> DataFrame:
    """Compute the whole minutes between a guest message and the staff message that directly follows it.

    For consecutive guest messages, the response time is measured from the last one. Messages
    with a null timestamp are excluded from both sides of the pair.
    """
    responses = _with_response_times(messages).where(
        "response_time_minutes IS NOT NULL"
    )
    return project(
        responses,
        "thread_id",
        "lead_id",
        "message_id",
        "message_channel",
        guest_message_id="previous.message_id",
        responded_at="created_at_utc",
        response_time_minutes="response_time_minutes",
    )


def dim_threads(thread_spans: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per thread and lead with thread-level metrics: message count, last sender, mean response time."""
    thread_metrics = aggregate(
        _with_response_times(messages),
        ["thread_id"],
        total_message_count="count(*)",
        last_message_at="max(created_at_utc)",
        last_message_sender_type=f"max_by(sender_type, struct(created_at_utc, {', '.join(_TIEBREAK_COLUMNS)}))",
        avg_staff_response_time_minutes=rounded_mean("response_time_minutes", 2),
        total_staff_responses="count(response_time_minutes)",
    )
    return lookup_join(thread_spans, thread_metrics, ["thread_id"])
