"""Detect negative reviews from their text."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, Normalizer, RegexTokenizer
from pyspark.sql import DataFrame

from staymart.learning.training import is_holdout, fit_predict_probability
from staymart.operators.frames import project
from staymart.plans.marts.reviews import NEGATIVE_RATING
from staymart.sources.scratch import materialize

# A token is a word or number, a symbol such as an emoji, or one character of a script written without spaces.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_TOKEN_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}\p{{So}}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"
)


def score_reviews(reviews: DataFrame) -> DataFrame:
    """Predict the probability that each non-empty review is negative, by logistic regression on unigrams and bigrams.

    The text is not truncated. Term frequencies are binary and vectors are L2-normalized, so a very long
    review carries no more weight than a short one.
    """
    labelled_df = project(
        reviews.where("review_content <> ''"),
        "review_id",
        "review_content",
        is_negative=f"overall_rating <= {NEGATIVE_RATING}",
        is_holdout=is_holdout("review_id"),
    )
    tokenizer = PipelineModel(
        [
            RegexTokenizer(
                inputCol="review_content",
                outputCol="words",
                pattern=_TOKEN_PATTERN,
                gaps=False,
            ),
            NGram(n=2, inputCol="words", outputCol="pairs"),
        ]
    )
    vectorizer = PipelineModel(
        [
            HashingTF(
                inputCol="terms", outputCol="present", numFeatures=2**18, binary=True
            ),
            Normalizer(inputCol="present", outputCol="features"),
        ]
    )
    terms_df = project(
        tokenizer.transform(materialize(labelled_df)), "*", terms="concat(words, pairs)"
    )
    estimator = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=20, tol=1e-4
    )
    scored_df = fit_predict_probability(
        vectorizer.transform(terms_df), "is_negative", estimator
    )
    return scored_df.select("review_id", "is_negative", "is_holdout", "probability")
