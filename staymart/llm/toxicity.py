"""Toxicity scoring with positive-unlabelled (PU) learning: some toxic documents are labelled, but no clean ones.

Unlabelled text is a mixture of both classes. Given the class prior, the loss on clean text can be estimated
as the loss on all text minus the toxic contribution. Constraining that estimate to be non-negative prevents
the model from overfitting to its positives (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk
Estimator", 2017).

Features are the words and word prefixes that are significantly more frequent in confirmed examples than in the
corpus, and a text's score is the maximum over its passages. A single linear model is trained regardless of data
size: each step sums the risk and its gradient over all partitions.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.arrays import mix_bits, segment_sums
from staymart.llm.frames import PREFILTER_BYTES, checkpoint
from staymart.llm.terms import (
    Passages,
    extract_passage_features,
    count_document_frequencies,
)
from staymart.llm.text import map_texts, sanitize_text, iter_text_slices, to_utf8_buffer
from staymart.operators.frames import aggregate, extend, project
from staymart.operators.joins import semi_join

_MIN_EXAMPLES = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit, feature selection thresholds and optimiser settings.

    At most ``max_positives`` confirmed examples are used, sampled by text hash. A term that occurs in three or more
    of them is selected as a feature if its G statistic is at least ``min_evidence`` and its estimated precision is
    at least ``min_precision``. Each of the ``steps`` is one pass over the features.
    """

    max_positives: int = 10_000
    min_evidence: float = 10.0
    min_precision: float = 0.25
    steps: int = 30
    learning_rate: float = 0.4
    decay: float = 3e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose ``weights`` hold one weight per term, followed by the bias."""

    terms: list[str]
    weights: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column from 0 to 1, computed over each full text. Requires no shuffle.

        The score depends only on the text, and appending words never lowers it. Null and empty texts are scored on
        the bias alone. Other columns pass through, and an existing ``score`` is overwritten. Empty input produces
        empty output.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (pa.array(self.terms, pa.large_string()), self.weights)
        )

        def score_texts(texts: pa.Array) -> np.ndarray:
            terms, weights = model_broadcast.value
            return _sigmoid(
                extract_passage_features(texts, terms).strongest(weights)[0]
                + weights[-1]
            )

        return docs.withColumn("score", map_texts(text_column, score_texts, "DOUBLE"))


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model with the documents listed in ``confirmed`` as positives and all documents as unlabelled data.

    ``prior`` is the fraction of toxic documents in the corpus. Null, duplicate and unknown ids in ``confirmed``
    are ignored, and only one text is used per confirmed id. If no features are selected, for example because
    there are no positives or ``docs`` is empty, the model predicts the prior for every text.
    """
    corpus = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_ids = semi_join(
        project(corpus, "id", draw="xxhash64(text)"),
        confirmed.select(F.col(id_column).alias("id")),
        ["id"],
    )
    sampled_ids = (
        aggregate(sampled_ids, ["id"], draw="min(draw)")
        .orderBy("draw", "id")
        .limit(config.max_positives)
    )
    positives = checkpoint(
        aggregate(
            corpus.join(F.broadcast(sampled_ids), "id", "left_semi"),
            ["id"],
            text="max(text)",
        )
    )

    terms = _select_features(positives, corpus, corpus.count(), prior, config)
    if not len(terms):
        return ToxicityModel([], np.array([_log_odds(prior)]))

    terms_broadcast = docs.sparkSession.sparkContext.broadcast(terms)
    features = map_texts(
        "text",
        lambda texts: extract_passage_features(texts, terms_broadcast.value).pack(),
        "BINARY",
    ).alias("features")
    training_texts = project(positives, "text", is_confirmed="TRUE").union(
        project(corpus, "text", is_confirmed="FALSE")
    )
    examples = checkpoint(
        training_texts.select("is_confirmed", features)
        .groupBy("is_confirmed", "features")
        .count()
    )
    weights = minimise_risk(partial(mean_scores, examples), len(terms), prior, config)
    return ToxicityModel(terms.to_pylist(), weights.round(9))


def minimise_risk(
    mean_scores_fn: Callable[[np.ndarray], np.ndarray],
    n_features: int,
    prior: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss using Adam.

    ``mean_scores_fn`` evaluates ``mean_scores`` for given weights. Term weights are clipped at zero so that no
    word can lower a text's score.
    """
    weights, moment1, moment2 = np.zeros((3, n_features + 1))
    weights[-1] = _log_odds(prior)
    for step in range(1, config.steps + 1):
        unlabelled_mean, positive_mean = mean_scores_fn(weights)
        negative_risk = unlabelled_mean - prior * positive_mean
        gradient = (
            negative_risk - prior * positive_mean
            if negative_risk[0] >= 0
            else -negative_risk
        )[1:]
        gradient[:-1] += config.decay * weights[:-1]

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        weights -= (
            config.learning_rate
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.999**step)) + 1e-12)
        )
        weights[:-1] = weights[:-1].clip(min=0)
    return weights


def mean_scores(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the mean score followed by its gradient, in one row for unlabelled texts and one for confirmed texts.

    Each example has ``features``, an ``is_confirmed`` flag and the ``count`` of texts it represents.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, len(weights) + 2))
        for batch in batches:
            label_masks = batch["is_confirmed"].to_numpy(
                zero_copy_only=False
            ) == np.array([[False], [True]])
            totals += sum_scores_and_gradients(
                Passages.unpack(batch["features"]),
                label_masks * batch["count"].to_numpy(),
                weights,
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [nonzero_indices, totals.take(nonzero_indices)], ["slot", "total"]
        )

    summed = aggregate(
        examples.mapInArrow(sum_partition, "slot BIGINT, total DOUBLE"),
        ["slot"],
        total="sum(total)",
    ).toArrow()
    totals = np.zeros((2, len(weights) + 2))
    totals.put(summed["slot"].to_numpy(), summed["total"].to_numpy())
    return totals[:, 1:] / totals[:, :1]


def sum_scores_and_gradients(
    features: Passages, counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each row of per-text ``counts``, return the number of texts, their score sum and that sum's gradient."""
    max_activations, feature_values = features.strongest(weights)
    scores = _sigmoid(max_activations + weights[-1])
    logit_grads = counts * scores * (1 - scores)
    term_grads = [
        np.bincount(
            features.terms, feature_values * row[features.texts], len(weights) - 1
        )
        for row in logit_grads
    ]
    return np.column_stack(
        [counts.sum(axis=1), counts @ scores, term_grads, logit_grads.sum(axis=1)]
    )


def _select_features(
    positives: DataFrame,
    corpus: DataFrame,
    n_docs: int,
    prior: float,
    config: TrainingConfig,
) -> pa.Array:
    """Return the terms that are significantly more frequent in the positives than in the corpus.

    Document frequencies are joined and scored on the executors, so only selected terms are collected to the driver.
    """
    candidates = aggregate(
        _count_document_frequencies(positives), ["term"], texts="sum(texts)"
    )
    candidates = checkpoint(candidates.where(f"texts >= {_MIN_EXAMPLES}"))
    if candidates.isEmpty():
        return pa.array([], pa.large_string())

    n_positives = positives.count()
    positive_freqs = project(candidates, "term", in_toxic=f"texts / {n_positives + 1}")
    corpus_freqs = aggregate(
        _count_document_frequencies(corpus, _build_term_filter(candidates)),
        ["term"],
        in_all=f"sum(texts) / {n_docs + 1}",
    )
    kl_divergence = "in_toxic * ln(in_toxic / in_all) + (1 - in_toxic) * ln((1 - in_toxic) / (1 - in_all))"
    scored = extend(
        positive_freqs.join(corpus_freqs, "term"),
        evidence=f"{2 * n_positives} * ({kl_divergence})",
    )
    meets_min_precision = f"in_toxic > in_all AND double({prior}) * in_toxic >= double({config.min_precision}) * in_all"
    selected = scored.where(
        f"{meets_min_precision} AND evidence >= {config.min_evidence}"
    ).select("term", "evidence")
    ranked = selected.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return ranked["term"].cast(pa.large_string()).combine_chunks()


def _build_term_filter(candidates: DataFrame) -> Callable[[pa.Array], np.ndarray]:
    """Build a single-hash Bloom filter of ``candidates``, so that tasks need not keep every term in memory.

    Terms are hashed into at most ``PREFILTER_BYTES`` buckets. There are no false negatives, and the false positive
    rate rises as the buckets fill up.
    """
    n_buckets = min(32 * candidates.count(), PREFILTER_BYTES)

    def hash_to_buckets(terms: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_buffer(terms)
        positions_from_end = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        hashes = mix_bits((positions_from_end << 8 | data).view(np.uint64)).view(
            np.int64
        )
        return (segment_sums(hashes, offsets) % n_buckets).astype(np.int32)

    bitmap = np.zeros(n_buckets, bool)
    bitmap[
        candidates.select(map_texts("term", hash_to_buckets, "INT").alias("slot"))
        .distinct()
        .toArrow()["slot"]
        .to_numpy()
    ] = True
    bitmap_broadcast = candidates.sparkSession.sparkContext.broadcast(bitmap)
    return lambda terms: bitmap_broadcast.value[hash_to_buckets(terms)]


def _count_document_frequencies(
    docs: DataFrame, term_filter: Callable[[pa.Array], np.ndarray] | None = None
) -> DataFrame:
    """Return per-batch counts of the ``texts`` containing each ``term``, optionally restricted by ``term_filter``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            partial_counts = []
            for texts in iter_text_slices(batch["text"]):
                terms, counts = count_document_frequencies(texts)
                term_counts = pa.table([terms, counts], ["term", "n"])
                partial_counts.append(
                    term_counts.filter(term_filter(terms))
                    if term_filter
                    else term_counts
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by("term", use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from pa.table(
                {"term": totals["term"].cast(pa.string()), "texts": totals["n_sum"]}
            ).to_batches()

    return docs.select("text").mapInArrow(count_batches, "term STRING, texts BIGINT")


def _log_odds(probability: float) -> float:
    return np.log(max(probability, 1e-9) / max(1 - probability, 1e-9))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
