"""Predict which leads convert to bookings."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from staymart.learning.training import is_holdout, fit_predict_probability
from staymart.operators.frames import project
from staymart.sources.scratch import materialize

_DAYS_AHEAD = "datediff(check_in_date, to_date(lead_created_at_utc))"
_NIGHTS = "datediff(check_out_date, check_in_date)"

# Use only what is known when a lead is created. Its type, booking time and external id would leak the label.
# Durations are log-transformed so that an outlier, such as a mistyped year, cannot skew the fit.
FEATURES = {
    "source": "coalesce(lead_source, '')",
    "days_ahead": f"log1p(greatest({_DAYS_AHEAD}, 0))",
    "nights": f"log1p(greatest({_NIGHTS}, 0))",
    "lacks_dates": f"{_DAYS_AHEAD} IS NULL OR {_NIGHTS} IS NULL",
    "has_promo": "promo_code IS NOT NULL",
    "has_email": "guest_email IS NOT NULL",
    "has_phone": "guest_phone_number IS NOT NULL",
    "has_children": "(guest_children_count > 0) IS TRUE",
    "has_pets": "(guest_pet_count > 0) IS TRUE",
}


def score_leads(leads: DataFrame) -> DataFrame:
    """Predict each typed lead's conversion probability with logistic regression.

    Cancelled leads count as converted, since they were booked first. Open leads are unlabelled, so they are scored
    but not used for training.
    """
    features_df = project(
        leads,
        "lead_id",
        converted="""CASE
            WHEN lead_current_status IN ('BOOKED', 'CANCELLED') THEN TRUE
            WHEN lead_current_status IN ('DECLINED', 'CLOSED', 'IGNORED') THEN FALSE END""",
        is_holdout=is_holdout("lead_id"),
        **FEATURES,
    )
    # Feature hashing needs no vocabulary, so an unseen lead source does not cause an error.
    hasher = FeatureHasher(
        numFeatures=2**12, inputCols=list(FEATURES), outputCol="features"
    )
    estimator = LogisticRegression(regParam=0.005, maxIter=30, tol=1e-4)
    scored_df = fit_predict_probability(
        hasher.transform(materialize(features_df)), "converted", estimator
    )
    return scored_df.select("lead_id", "converted", "is_holdout", "probability")
