"""Staging views for sales channel data: property listings, settings, reviews and scores."""

from datetime import datetime

from pyspark.sql import DataFrame

from staymart.functions.json import Json, parse_json, parse_json_for_filters
from staymart.functions.numbers import rounded_mean
from staymart.functions.sql import literal
from staymart.functions.text import join_non_null, null_if_empty, strip, surrogate_key
from staymart.functions.times import parse_date
from staymart.operators.frames import aggregate, project

PAYLOAD = Json.column("payload")

# Maps output columns to the channel's review category values. The channel omits the category for communication.
RATING_CATEGORIES = {
    "rating_accuracy": "ACCURACY",
    "rating_cleanliness": "CLEANLINESS",
    "rating_checkin": "CHECKIN",
    "rating_value": "VALUE",
    "rating_location": "LOCATION",
    "rating_communication": "Communication",
}


def stg_channel_links(links: DataFrame, run_at: datetime) -> DataFrame:
    """Stage the listing URL for each property and channel."""
    return project(
        parse_json(links, "payload"),
        channel_link_id=surrogate_key("property_uid", "record_key"),
        property_id="property_uid",
        channel_name="record_key",
        channel_property_url=null_if_empty(PAYLOAD.text("url")),
        updated_at_utc=literal(run_at),
    )


def stg_channel_status(statuses: DataFrame, run_at: datetime) -> DataFrame:
    """Stage each property's Booking.com listing status with its load timestamp."""
    return project(
        parse_json(statuses, "payload"),
        "property_uid",
        booking_dot_com_status=PAYLOAD.text("status"),
        loaded_at="loaded_at",
        updated_at_utc=literal(run_at),
    )


def stg_channel_settings(settings: DataFrame, run_at: datetime) -> DataFrame:
    """Stage each property's Booking.com settings, flattening the check-in methods."""
    return project(
        parse_json(settings, "payload"),
        "property_uid",
        booking_dot_com_hotel_id=PAYLOAD.text("hotelId"),
        booking_dot_com_room_id=PAYLOAD.text("roomId"),
        room_type=PAYLOAD.text("roomType"),
        room_name=PAYLOAD.text("roomName"),
        booking_type=PAYLOAD.text("bookingType"),
        cancellation_policy_code=PAYLOAD.text("cancellationPolicyCode"),
        primary_check_in_method_type=PAYLOAD.text("primaryCheckInMethod.type"),
        primary_check_in_brand=PAYLOAD.text("primaryCheckInMethod.brandName"),
        alternative_check_in_method_type=PAYLOAD.text("alternativeCheckInMethod.type"),
        alternative_check_in_when=PAYLOAD.text("alternativeCheckInMethod.when"),
        alternative_check_in_how=PAYLOAD.text("alternativeCheckInMethod.how"),
        primary_contact_uid=PAYLOAD.text("primaryContactUid"),
        updated_at_utc=literal(run_at),
    )


def stg_channel_scores(scores: DataFrame, run_at: datetime) -> DataFrame:
    """Stage the five Booking.com scores per property. The content score's maximum is used for all five."""
    return project(
        parse_json(scores, "payload"),
        review_id=surrogate_key("property_uid"),
        property_id="property_uid",
        reply_score_value=PAYLOAD.decimal("replyScore.score"),
        content_score_value=PAYLOAD.decimal("contentScore.score"),
        review_score_value=PAYLOAD.decimal("reviewScore.score"),
        quality_rating_score_value=PAYLOAD.decimal("qualityRatingScore.score"),
        work_friendly_score_value=PAYLOAD.decimal("workFriendlyScore.score"),
        max_score=PAYLOAD.decimal("contentScore.maxScore"),
        updated_at_utc=literal(run_at),
    )


def stg_airbnb_reviews(reviews: DataFrame, run_at: datetime) -> DataFrame:
    """Stage guest reviews, pivoting each category's maximum rating into a column and concatenating the comments."""
    ratings_expr = Json.column("rating_categories").each(
        "",
        lambda item: f"""named_struct(
            'category', coalesce({item.text("category")}, {literal(RATING_CATEGORIES["rating_communication"])}),
            'rate', {item.whole("rate")},
            'comment', {item.text("comment")})""",
    )
    with_ratings = project(
        parse_json(reviews, "rating_categories"), *reviews.columns, ratings=ratings_expr
    )
    max_rating_exprs = {
        name: f"array_max(transform(ratings, entry -> IF(entry.category = {literal(category)}, entry.rate, NULL)))"
        for name, category in RATING_CATEGORIES.items()
    }
    return project(
        with_ratings,
        review_id="uid",
        property_id="property_uid",
        lead_id="lead_uid",
        review_date=parse_date("creation_date"),
        author_name="guest_name",
        overall_rating="rating",
        review_content="public_review",
        private_feedback="private_note",
        review_comments=join_non_null("ratings.comment", "\n"),
        **max_rating_exprs,
        updated_at_utc=literal(run_at),
    )


def stg_airbnb_data(properties: DataFrame, reviews: DataFrame) -> DataFrame:
    """Stage raw properties that have an Airbnb listing ID, with the count and mean rating of their staged reviews."""
    listing = Json.column("airbnb_data")
    listed = project(
        parse_json_for_filters(properties, "airbnb_data"),
        airbnb_id=listing.text("airbnbId"),
        property_id="uid",
        is_active_for_airbnb=listing.flag("active"),
    ).where(f"{strip('airbnb_id')} <> ''")
    summary = aggregate(
        reviews,
        ["property_id"],
        mean_rating=rounded_mean("overall_rating", 2),
        reviews="count(*)",
    )
    return project(
        listed.join(summary, "property_id", "left"),
        *listed.columns,
        average_review_score="mean_rating",
        total_reviews_count="coalesce(reviews, 0)",
    )
