"""Response time metrics for guest messages."""

from decimal import Decimal

from pyspark.sql import DataFrame

from staymart.functions.times import month_start
from staymart.operators.frames import aggregate, project
from staymart.operators.joins import null_safe_join, lookup_join
from staymart.operators.ranking import exact_quantiles
from staymart.sources.scratch import materialize

# Accuracy for percentile_approx: the rank error is at most the group's row count divided by this value.
PERCENTILE_ACCURACY = 10_000


def staff_response_scorecard(
    responses: DataFrame, leads: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute exact monthly response metrics per employee, attributing each response to the lead's assignee.

    Responses on leads with no matching employee are grouped under a null employee, so the counts reconcile.
    """
    lead_assignees = lookup_join(
        project(leads, "lead_id", employee_id="assignee_id"),
        employees.select("employee_id", "full_name"),
        ["employee_id"],
        "inner",
    )
    employee_responses = materialize(
        project(
            lookup_join(responses, lead_assignees, ["lead_id"]),
            "employee_id",
            "full_name",
            "thread_id",
            "response_time_minutes",
            month_start=month_start("responded_at"),
        )
    )
    group_cols = ["employee_id", "month_start"]
    totals = aggregate(
        employee_responses,
        [*group_cols, "full_name"],
        response_count="count(*)",
        thread_count="count(DISTINCT thread_id)",
        avg_minutes="sum(response_time_minutes) / count(*)",
    )
    quantiles = exact_quantiles(
        employee_responses,
        group_cols,
        "response_time_minutes",
        median_minutes=Decimal("0.5"),
        p90_minutes=Decimal("0.9"),
    )
    return null_safe_join(totals, quantiles, group_cols, "inner")


def approx_response_percentiles(responses: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 response times per channel and month using bounded-size quantile sketches."""
    summary = aggregate(
        project(responses, "*", month_start=month_start("responded_at")),
        ["message_channel", "month_start"],
        response_count="count(*)",
        minutes=f"percentile_approx(response_time_minutes, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})",
    )
    return project(
        summary,
        "* EXCEPT (minutes)",
        p50_minutes="minutes[0]",
        p90_minutes="minutes[1]",
        p99_minutes="minutes[2]",
    )
