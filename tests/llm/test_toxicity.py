"""Tests for the positive-unlabelled toxicity classifier, evaluated on held-out labels."""

import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from staymart.llm.terms import (
    Passages,
    extract_passage_features,
    count_document_frequencies,
)
from staymart.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    minimise_risk,
    sum_scores_and_gradients,
)
from tests.llm.support import EDGE_CASE_TEXTS, frame, random_text
from tests.support import collect_dicts

# Made-up words that stand in for insults.
INSULTS = ["grumph", "snarkle", "blorting", "blorted", "quoxy"]


def ids(spark, values):
    return frame(spark, [(value,) for value in values], doc_id=pa.int64())


def test_detects_unlabelled_toxic_documents(spark):
    rng = random.Random(12)

    def make_document(is_toxic: bool) -> str:
        words = random_text(rng, rng.randint(20, 300)).split()
        insults = rng.choices(INSULTS, k=(2 + len(words) // 70) * is_toxic)
        return " ".join([*words, *(f"{insult.title()}!" for insult in insults)])

    toxic_ids = range(0, 1000, 8)
    rows = [(doc_id, make_document(doc_id in toxic_ids)) for doc_id in range(1000)]
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, random_text(rng, 30_000)]
    ]
    docs = frame(spark, rows + edge_case_rows + rows[:20]).selectExpr(
        "*", "'stale' AS score", "0 AS features"
    )
    labelled_positives = ids(spark, [*toxic_ids[:60], 0, None, -1])
    model = fit_toxicity(
        docs, labelled_positives, 0.125, TrainingConfig(max_positives=50)
    )

    scores = collect_dicts(model.score(docs))
    assert all(0 <= row["score"] <= 1 for row in scores)
    flagged_ids = {row["doc_id"] for row in scores if row["score"] >= 0.5}
    assert flagged_ids <= set(toxic_ids)
    assert len(flagged_ids & set(toxic_ids[60:])) >= 0.95 * len(toxic_ids[60:])

    # Toxic text must still be detected with different separators, no separators, or long non-toxic padding.
    flagged_texts = [rows[doc_id][1] for doc_id in flagged_ids]
    padding = random_text(rng, 5000)
    obfuscated = [
        text.replace(" ", separator)
        for text in flagged_texts
        for separator in ("\xa0", "\u3000", ",")
    ]
    obfuscated += [f"{text} {padding}" for text in flagged_texts] + [
        padding.replace(" ", "") + "".join(INSULTS)
    ]
    assert (
        min(
            row["score"]
            for row in collect_dicts(
                model.score(frame(spark, list(enumerate(obfuscated))))
            )
        )
        >= 0.5
    )


def test_model_is_independent_of_partitioning_and_doc_ids(spark):
    rng = random.Random(14)
    texts = [
        f"{random_text(rng, 40)} {rng.choice(INSULTS) * (index < 30)}"
        for index in range(200)
    ]

    def fit(partitions: int, to_doc_id):
        docs = frame(
            spark,
            [(to_doc_id(index), text) for index, text in enumerate(texts)],
            partitions,
        )
        return fit_toxicity(
            docs,
            ids(spark, map(to_doc_id, range(25))),
            0.15,
            TrainingConfig(max_positives=20, steps=4),
        )

    baseline = fit(1, lambda index: index)
    variant = fit(7, lambda index: 999 - 3 * index)
    assert baseline.terms == variant.terms != [] and baseline.weights == pytest.approx(
        variant.weights, abs=1e-8
    )


def reference_passage_counts(text: str) -> list[Counter]:
    words = []
    for token in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()):
        words += (
            [token]
            if len(token) < 32
            else [token[start : start + 8] for start in range(len(token))]
        )
    terms = [
        {f"{word} "[:length] for length in (3, 4, 5, 6, 7, 8, 32)} for word in words
    ]
    return [
        Counter(term for prefixes in terms[start : start + 256] for term in prefixes)
        for start in range(0, len(words), 128)
    ]


def test_features_scores_and_gradient_match_reference():
    rng = random.Random(15)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        random_text(rng, 700),
        random_text(rng, 60).replace(" ", ""),
        "É" * 31 + "é",
    ]
    reference = [reference_passage_counts(text) for text in texts]
    text_array = pa.array(texts, pa.large_string())
    terms, doc_freqs = count_document_frequencies(text_array)
    assert dict(zip(terms.to_pylist(), doc_freqs)) == Counter(
        term for passages in reference for term in set().union(*passages)
    )

    vocabulary = terms.take(np.argsort(-doc_freqs)[:40])
    weights = np.append(np.random.default_rng(0).uniform(0, 0.1, len(vocabulary)), -1)

    def total_score(weights: np.ndarray) -> float:
        features = [
            [
                [np.log2(1 + passage[term]) for term in vocabulary.to_pylist()]
                for passage in passages
            ]
            for passages in reference
        ]
        margins = (
            np.array(
                [
                    max((row @ weights[:-1] for row in passages), default=0)
                    for passages in features
                ]
            )
            + weights[-1]
        )
        return np.sum(1 / (1 + np.exp(-margins)))

    numerical_gradient = [
        (total_score(weights + delta) - total_score(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(41)
    ]
    [totals] = sum_scores_and_gradients(
        Passages.unpack(extract_passage_features(text_array, vocabulary).pack()),
        np.ones((1, len(texts))),
        weights,
    )
    assert totals == pytest.approx(
        [len(texts), total_score(weights), *numerical_gradient], abs=1e-6
    )


@pytest.mark.parametrize(
    ("clean_words", "insults"),
    [(1000, 1), (20, 12)],
    ids=["many clean words", "many insults"],
)
def test_detects_rare_insults_regardless_of_vocabulary_size(
    spark, clean_words, insults
):
    rng = random.Random(13)

    # Both the clean words and the insults are generated from random letters.
    def random_words(count: int) -> str:
        return " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(count)
        )

    # In the labelled positives, each clean passage occurs five times and each toxic phrase only four.
    passages = [random_words(clean_words) for _ in range(24)]
    toxic_phrases = [random_words(insults) for _ in range(30)]
    texts = [
        f"{passage} {phrase}"
        for passage, phrase in zip(passages * 5, toxic_phrases * 4)
    ] + passages * 55
    model = fit_toxicity(
        frame(spark, list(enumerate(texts))), ids(spark, range(120)), 120 / len(texts)
    )

    assert {
        f"{insult} " for phrase in toxic_phrases for insult in phrase.split()
    } <= set(model.terms)
    scores = collect_dicts(
        model.score(frame(spark, list(enumerate(toxic_phrases + passages))))
    )
    assert {row["text"] for row in scores if row["score"] >= 0.5} == set(toxic_phrases)


def test_risk_correction_separates_unlabelled_positives_from_negatives():
    # The only term occurs in 20% of unlabelled texts. Treating them all as negatives would make it ambiguous.
    passages = Passages(2, *np.array([[0], [0], [0], [1]]))
    counts = np.array([[0.2, 0.8], [1, 0]])
    weights = minimise_risk(
        lambda weights: sum_scores_and_gradients(passages, counts, weights)[:, 1:],
        1,
        0.2,
        TrainingConfig(),
    )
    assert weights.sum() > 2 and weights[-1] < -2


@pytest.mark.parametrize(
    ("rows", "prior"), [([], 0.0), ([(1, "some words"), (2, None)], 0.25)]
)
def test_scores_default_to_prior_without_labelled_positives(spark, rows, prior):
    docs = frame(spark, rows)
    scored = fit_toxicity(docs, ids(spark, []), prior).score(docs)
    assert [row["score"] for row in collect_dicts(scored)] == pytest.approx(
        [prior] * len(rows)
    )
