"""Test approximate aggregates against exact values, and evaluate models on holdout data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from hashlib import md5
from statistics import fmean, median

import pytest

from staymart.operators.frames import ObservedMetrics
from staymart.queries import analyses, staging
from staymart.sources.scratch import materialize
from tests.support import make_raw_row, collect_dicts, read_rows, write_tables


def held_out(key: str) -> bool:
    return md5(key.encode()).hexdigest()[0] in "0123"


@pytest.fixture(scope="module")
def large(samples):
    return str(samples / "sf0.1")


def test_approx_distinct_guests_are_within_five_percent_at_every_rollup_level(
    spark, large
):
    guests_by_group = defaultdict(list)
    for lead in collect_dicts(
        staging.stg_leads(spark, large).where("guest_id IS NOT NULL")
    ):
        created_at = lead["lead_created_at_utc"]
        agency_id = lead["agency_id"]
        for group in [
            (0, None, None),
            (1, agency_id, None),
            (2, agency_id, created_at and created_at.date().replace(day=1)),
        ]:
            guests_by_group[group].append(lead["guest_id"])

    estimates = collect_dicts(analyses.approx_distinct_guests(spark, large))
    assert len(estimates) == len(guests_by_group)
    for row in estimates:
        guest_ids = guests_by_group[
            row["depth"], row["agency_id"], row["created_month"]
        ]
        assert row["lead_count"] == len(guest_ids)
        assert abs(row["distinct_guests"] - len(set(guest_ids))) <= max(
            2, 0.05 * len(set(guest_ids))
        )


def test_approx_response_percentiles_are_observed_values_within_rank_tolerance(
    spark, large
):
    minutes_by_group = defaultdict(list)
    for response in collect_dicts(
        analyses.staff_response_times(spark, large), "response_time_minutes"
    ):
        month = response["responded_at"].date().replace(day=1)
        minutes_by_group[response["message_channel"], month].append(
            response["response_time_minutes"]
        )

    estimates = collect_dicts(analyses.approx_response_percentiles(spark, large))
    assert len(estimates) == len(minutes_by_group)
    for row in estimates:
        values = minutes_by_group[row["message_channel"], row["month_start"]]
        assert row["response_count"] == len(values)
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_minutes"]
            tolerance = 0.005 * len(values) + 1
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_conversion_model_beats_per_source_baseline_on_holdout(spark, large):
    source_by_lead = {
        lead["lead_id"]: lead["lead_source"]
        for lead in collect_dicts(staging.stg_leads(spark, large))
    }
    scored_leads = collect_dicts(analyses.lead_conversion_model(spark, large))
    assert len(scored_leads) == len(source_by_lead) and all(
        0 <= lead["probability"] <= 1 for lead in scored_leads
    )

    labelled_leads = [lead for lead in scored_leads if lead["converted"] is not None]
    training_labels = defaultdict(list)
    for lead in labelled_leads:
        if not lead["is_holdout"]:
            training_labels[source_by_lead[lead["lead_id"]]].append(lead["converted"])
    conversion_rates = {
        source: fmean(labels) for source, labels in training_labels.items()
    }
    holdout_leads = [lead for lead in labelled_leads if lead["is_holdout"]]
    brier_score = fmean(
        (lead["probability"] - lead["converted"]) ** 2 for lead in holdout_leads
    )
    assert brier_score < fmean(
        (conversion_rates[source_by_lead[lead["lead_id"]]] - lead["converted"]) ** 2
        for lead in holdout_leads
    )


def test_price_model_beats_currency_median_baseline_on_holdout(spark, large):
    nights = collect_dicts(analyses.nightly_price_model(spark, large))
    training_prices = defaultdict(list)
    for night in nights:
        if not night["is_holdout"]:
            training_prices[night["currency"]].append(float(night["price_amount"]))
    medians = {currency: median(prices) for currency, prices in training_prices.items()}

    def compute_mean_abs_log_error(predict):
        holdout_nights = (night for night in nights if night["is_holdout"])
        return fmean(
            abs(math.log(predict(night) / float(night["price_amount"])))
            for night in holdout_nights
        )

    assert compute_mean_abs_log_error(
        lambda night: night["predicted_price"]
    ) <= 0.6 * compute_mean_abs_log_error(lambda night: medians[night["currency"]])


def test_negative_review_model_meets_auc_threshold_on_holdout(spark, large):
    holdout_reviews = [
        review
        for review in collect_dicts(analyses.negative_review_model(spark, large))
        if review["is_holdout"]
    ]
    negative_scores = [
        review["probability"] for review in holdout_reviews if review["is_negative"]
    ]
    other_scores = [
        review["probability"]
        for review in holdout_reviews
        if review["is_negative"] is False
    ]
    assert (
        fmean(
            (negative > other) + (negative == other) / 2
            for negative in negative_scores
            for other in other_scores
        )
        >= 0.75
    )


@pytest.mark.parametrize(
    ("model", "table", "key", "tampered"),
    [
        (
            analyses.lead_conversion_model,
            "raw_leads",
            "uid",
            {"status": "DECLINED", "type": "X", "booked_utc_date_time": None},
        ),
        (
            analyses.nightly_price_model,
            "raw_property_calendar",
            "property_uid",
            {"pricing__value": 1.0},
        ),
        (analyses.negative_review_model, "raw_property_reviews", "uid", {"rating": 1}),
    ],
)
def test_holdout_labels_do_not_leak_into_scores(
    spark, damaged, tmp_path, model, table, key, tampered
):
    rows = [
        row | tampered if held_out(row[key]) else row
        for row in read_rows(damaged, table)
    ]
    tampered_folder = write_tables(
        tmp_path, raw_properties=read_rows(damaged, "raw_properties"), **{table: rows}
    )
    scores_before, scores_after = (
        {row[0]: row[-1] for row in model(spark, folder).collect()}
        for folder in (damaged, tampered_folder)
    )
    assert {
        entity_id: scores_after[entity_id] for entity_id in scores_before
    } == pytest.approx(scores_before, rel=1e-9)


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    holdout_uid = next(filter(held_out, map(str, range(100))))
    folder = write_tables(
        tmp_path,
        raw_leads=[
            make_raw_row(uid=holdout_uid, status="BOOKED"),
            make_raw_row(uid="open", status="NEW"),
        ],
        raw_properties=[make_raw_row(uid=holdout_uid)],
        raw_property_calendar=[
            make_raw_row(
                property_uid=holdout_uid,
                date="2026-01-01",
                pricing__value=9.0,
                pricing__currency="EUR",
            )
        ],
        raw_property_reviews=[
            make_raw_row(uid="unrated", property_uid=holdout_uid, public_review="...")
        ],
    )
    assert [
        row.probability
        for row in analyses.lead_conversion_model(spark, folder).collect()
    ] == [0.5, 0.5]
    assert [
        row.predicted_price
        for row in analyses.nightly_price_model(spark, folder).collect()
    ] == [1.0]
    assert [
        row.probability
        for row in analyses.negative_review_model(spark, folder).collect()
    ] == [0.5]


def test_review_model_uses_full_text_in_any_script_and_ignores_case(spark, tmp_path):
    # Synthetic reviews whose sentiment appears only after a long neutral prefix.
    neutral_prefix = "We arrived on Monday. " * 500
    rating_by_phrase = {
        "Dirty room": 1,
        "DIRTY ROOM": None,
        "很脏": 1,
        "Lovely room": 5,
        "很好": 5,
    }
    rows = [
        make_raw_row(
            uid=f"{phrase}/{i}",
            property_uid="p",
            public_review=neutral_prefix + phrase,
            rating=rating,
        )
        for phrase, rating in rating_by_phrase.items()
        for i in range(12)
    ]
    scores = defaultdict(set)
    for review in collect_dicts(
        analyses.negative_review_model(
            spark, write_tables(tmp_path, raw_property_reviews=rows)
        )
    ):
        scores[review["review_id"].split("/")[0]].add(review["probability"])
    assert (
        all(len(distinct_scores) == 1 for distinct_scores in scores.values())
        and scores["Dirty room"] == scores["DIRTY ROOM"]
    )
    assert min(scores["Dirty room"] | scores["很脏"]) > max(
        scores["Lovely room"] | scores["很好"]
    )


def test_model_scores_in_session_with_observed_metrics(spark, tmp_path):
    materialize(ObservedMetrics(rows="count(*)")(spark.range(1)))
    leads = [
        make_raw_row(uid=str(i), status="BOOKED" if i % 2 else "CLOSED")
        for i in range(20)
    ]
    assert (
        len(
            collect_dicts(
                analyses.lead_conversion_model(
                    spark, write_tables(tmp_path, raw_leads=leads)
                )
            )
        )
        == 20
    )
