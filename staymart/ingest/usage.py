"""API call and quota usage metrics per load."""

from pyspark.sql import DataFrame

from staymart.ingest.endpoints import HTTP_RATE_LIMITED
from staymart.operators.frames import aggregate, project

# API rate limit: maximum calls per client in any rolling hour.
HOURLY_QUOTA = 10_000


def compute_api_usage(pages: DataFrame, hourly_quota: int = HOURLY_QUOTA) -> DataFrame:
    """Count calls, retries and failures per load and endpoint, along with rolling hourly quota usage.

    Every attempt counts as a call, including in aborted loads. The quota columns cover all endpoints and
    all loads that started in the hour up to this one, showing how close the load came to the rate limit.
    """
    calls = pages.select(
        "page_id", "loaded_at", "endpoint", "attempt", "status"
    ).distinct()
    call_counts = aggregate(
        calls,
        ["loaded_at", "endpoint"],
        calls="count(*)",
        retries="count_if(attempt > 1)",
        timeouts="count_if(status IS NULL)",
        rate_limited=f"count_if(status = {HTTP_RATE_LIMITED})",
        other_errors=f"count_if(status NOT IN (200, {HTTP_RATE_LIMITED}))",
    )
    # Copy each load into the next day's partition too, so that the window includes the hour before midnight.
    exploded_by_day = call_counts.selectExpr(
        "*", "explode(array(to_date(loaded_at), to_date(loaded_at) + 1)) AS day"
    )
    last_hour_window = "PARTITION BY day ORDER BY unix_micros(loaded_at) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW"
    return project(
        project(
            exploded_by_day,
            "*",
            calls_in_last_hour=f"sum(calls) OVER ({last_hour_window})",
        ).where("day = to_date(loaded_at)"),
        "* EXCEPT (day)",
        quota_used=f"calls_in_last_hour / {hourly_quota:d}",
    )
