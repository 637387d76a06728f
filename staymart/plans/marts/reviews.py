"""Airbnb review and Booking.com score dimensions, with quality flags."""

from pyspark.sql import DataFrame

from staymart.functions.numbers import percentage
from staymart.functions.times import calendar_attributes
from staymart.operators.frames import project
from staymart.plans.staging.channels import RATING_CATEGORIES

PERFECT_RATING = 5
NEGATIVE_RATING = 3
EXCELLENT_SHARE = "0.9"
POOR_SHARE = "0.5"


def dim_airbnb_reviews(reviews: DataFrame) -> DataFrame:
    """Add date attributes and quality flags to guest reviews. An unrated review is neither perfect nor negative."""
    date_exprs = calendar_attributes("review_date")
    return reviews.selectExpr(
        "review_id",
        "property_id",
        "lead_id",
        "review_date",
        f"{date_exprs['year']} AS review_year",
        f"{date_exprs['month']} AS review_month",
        "date_format(review_date, 'MMMM yyyy') AS review_month_year",
        "author_name",
        "review_content",
        "private_feedback",
        "review_comments AS sub_category_comments",
        "overall_rating",
        *RATING_CATEGORIES,
        f"(overall_rating >= {PERFECT_RATING}) IS TRUE AS is_perfect_review",
        f"(overall_rating <= {NEGATIVE_RATING}) IS TRUE AS is_negative_review",
        "bigint(length(review_content)) AS review_length_chars",
        "updated_at_utc",
    )


def dim_booking_dot_com_reviews(scores: DataFrame) -> DataFrame:
    """Return Booking.com scores per property with percentages. Quality flags use the unrounded overall score."""
    score_ratio = "try_divide(review_score_value, max_score)"
    return project(
        scores,
        "review_id",
        "property_id",
        overall_score="review_score_value",
        content_score="content_score_value",
        quality_rating_score="quality_rating_score_value",
        reply_score="reply_score_value",
        work_friendly_score="work_friendly_score_value",
        max_score="max_score",
        overall_score_percentage=percentage("review_score_value", "max_score", 1),
        content_score_percentage=percentage("content_score_value", "max_score", 1),
        quality_rating_percentage=percentage(
            "quality_rating_score_value", "max_score", 1
        ),
        is_excellent_review=f"({score_ratio} >= {EXCELLENT_SHARE}) IS TRUE",
        is_poor_review=f"({score_ratio} <= {POOR_SHARE}) IS TRUE",
        updated_at_utc="updated_at_utc",
    )
