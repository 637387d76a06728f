"""Shared training helpers: the holdout split and a classifier with a fallback for insufficient training data."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from staymart.operators.frames import aggregate, project
from staymart.sources.scratch import scratch_folder


def is_holdout(key: str) -> str:
    """Return a SQL predicate for the 25% holdout set. The split hashes ``key``, so it is stable as data grows."""
    return f"(left(md5({key}), 1) IN ('0', '1', '2', '3'))"


def fit_predict_probability(
    examples_df: DataFrame, label_col: str, estimator: LogisticRegression
) -> DataFrame:
    """Fit on the labelled, non-holdout rows and add the positive-class ``probability`` to every row.

    ``examples_df`` must have ``features`` and ``is_holdout`` columns. If the training set has fewer than two
    classes, every row gets the Laplace-smoothed positive rate, which is 0.5 for an empty training set.
    """
    train_df = project(
        examples_df.where(f"NOT is_holdout AND {label_col} IS NOT NULL"),
        "features",
        label=f"double({label_col})",
    )
    row_count, positive_count = aggregate(
        train_df, [], rows="count(*)", positives="count_if(label = 1)"
    ).first()
    if positive_count in (0, row_count):
        return project(
            examples_df, "*", probability=f"{positive_count + 1}L / {row_count + 2}L"
        )
    # A newly fitted model's training summary references the session, which cannot be serialized to tasks once it has
    # observed metrics. Saving and reloading the model drops the summary.
    estimator.fit(train_df).save(
        model_dir := scratch_folder(examples_df.sparkSession, "model")
    )
    scored_df = LogisticRegressionModel.load(model_dir).transform(examples_df)
    return scored_df.select(
        *examples_df.columns, vector_to_array("probability")[1].alias("probability")
    )
