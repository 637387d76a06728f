"""Predict nightly prices from property attributes and location, for properties with no price history."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from staymart.learning.training import is_holdout
from staymart.operators.frames import aggregate, project
from staymart.operators.joins import lookup_join
from staymart.sources.scratch import materialize

SQUARE_METRES_PER_SQUARE_FOOT = 0.09290304


def _log_size(size_expr: str) -> str:
    return f"log1p(greatest(double({size_expr}), 0))"


_AREA_SQM = (
    f"size_sqm * IF(size_unit_type = 'SQUARE_FEET', {SQUARE_METRES_PER_SQUARE_FOOT}, 1)"
)

# Exclude the property's id and its own rates, which carry no signal for a new property.
PROPERTY_FEATURES = {
    "property_type": "property_type",
    "listing_type": "listing_type",
    "room_type": "room_type",
    "country": "country_code",
    "state": "state",
    "city": "city",
    "bedrooms": _log_size("bedrooms_count"),
    "bathrooms": _log_size("bathrooms_count"),
    "guests": _log_size("base_guests"),
    "area": _log_size(_AREA_SQM),
    "lacks_bedrooms": "bedrooms_count IS NULL",
    "lacks_bathrooms": "bathrooms_count IS NULL",
    "lacks_guests": "base_guests IS NULL",
    "lacks_area": "size_sqm IS NULL",
}
NIGHT_FEATURES = {
    "currency": "currency",
    "season": "month_name",
    "weekday": "string(day_of_week)",
}


def predict_prices(pricing: DataFrame, properties: DataFrame) -> DataFrame:
    """Predict a price for every priced night of a known property, using ridge regression on the log price.

    The holdout split is by property, because the model must generalize to unseen properties.
    """
    priced_df = pricing.where(
        "calendar_date IS NOT NULL AND currency IS NOT NULL AND price_amount > 0"
    )
    property_features_df = project(
        properties,
        "property_id",
        is_holdout=is_holdout("property_id"),
        **PROPERTY_FEATURES,
    )
    output_cols = [
        "property_calendar_id",
        "property_id",
        "calendar_date",
        "currency",
        "price_amount",
        "is_holdout",
    ]
    nights_df = project(
        priced_df,
        "property_calendar_id",
        "property_id",
        "calendar_date",
        "price_amount",
        **NIGHT_FEATURES,
    )
    examples_df = materialize(
        lookup_join(nights_df, property_features_df, ["property_id"], "inner")
    )

    # Aggregate nights with identical features into one weighted example to shrink the training set.
    feature_cols = [*PROPERTY_FEATURES, *NIGHT_FEATURES]
    weighted_df = aggregate(
        examples_df.where("NOT is_holdout"),
        feature_cols,
        weight="count(*)",
        log_price="avg(ln(price_amount))",
    )
    weighted_df = materialize(weighted_df)
    mean_log_price = "sum(weight * log_price) / sum(weight)"
    (global_mean,) = aggregate(weighted_df, [], level=mean_log_price).first()
    if global_mean is None:
        return project(examples_df, *output_cols, predicted_price="1D")

    # Currency effects dwarf property effects. Center the label per currency so regularization does not shrink them.
    currency_means_df = aggregate(weighted_df, ["currency"], level=mean_log_price)
    train_df = project(
        lookup_join(weighted_df, currency_means_df, ["currency"]),
        "*",
        label="log_price - level",
    )
    hasher = FeatureHasher(
        numFeatures=2**16, inputCols=feature_cols, outputCol="features"
    )
    estimator = LinearRegression(
        weightCol="weight", regParam=0.005, solver="l-bfgs", maxIter=20, tol=1e-4
    )
    model = estimator.fit(hasher.transform(train_df))
    scored_df = lookup_join(
        model.transform(hasher.transform(examples_df)), currency_means_df, ["currency"]
    )
    return project(
        scored_df,
        *output_cols,
        predicted_price=f"exp(coalesce(level, double({global_mean!r})) + prediction)",
    )
