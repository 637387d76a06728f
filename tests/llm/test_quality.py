"""Tests for text measures against Python references, and for quality rule ordering and verdicts."""

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from staymart.llm import text_measures
from staymart.llm.quality import (
    PROSE_RULES,
    QualityRule,
    apply_quality_rules,
    first_rejection,
    profile_rules,
)
from tests.llm.support import EDGE_CASE_TEXTS, frame, random_text, words_of
from tests.support import multiset, collect_dicts, collect_multiset


def repeated_words(text: str) -> int:
    words = words_of(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if words_of(line)]
    return len(lines) - len(set(lines))


@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "a\n", "\n", " ", "É|", "\r", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_measures_match_python_reference(texts):
    references = {
        text_measures.count_word_characters: lambda text: len("".join(words_of(text))),
        text_measures.count_symbols: lambda text: text.count("|"),
        text_measures.count_capitals: lambda text: text.count("É"),
        text_measures.count_duplicate_lines: duplicate_lines,
        text_measures.count_repeated_words: repeated_words,
    }
    for measure, reference in references.items():
        assert measure(
            pa.array(["skipped", *texts], pa.large_string())[1:]
        ).tolist() == list(map(reference, texts))


def junk() -> dict[str, str]:
    """Map each rule name to a synthetic text that the rule rejects."""
    words = random_text(random.Random(8), 100).split()
    return {
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:10] * 8),
        "repeated_lines": " ".join(words) + "\nmenu" * 5,
        "many_symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 3 for word in words),
        "mostly_capitals": " ".join(words).upper(),
        "few_letters": " ".join(f"{number}.00" for number in range(100)),
    }


def test_each_rule_rejects_only_its_own_example():
    texts = pa.array(junk().values(), pa.large_string())
    for rules in (PROSE_RULES, PROSE_RULES[::-1]):
        assert first_rejection(texts, rules).to_pylist() == list(junk())


def test_rules_short_circuit_after_first_rejection():
    evaluated_batches = []

    def make_rule(letter: str) -> QualityRule:
        def rejects(texts):
            evaluated_batches.append(texts.to_pylist())
            return np.array([letter in text for text in evaluated_batches[-1]])

        return QualityRule(letter, rejects)

    assert first_rejection(
        pa.array(["ab", "b", "a"]), list(map(make_rule, "abc"))
    ).to_pylist() == ["a", "b", "a"]
    assert evaluated_batches == [["ab", "b", "a"], ["b"]]


def test_measure_is_computed_once_and_only_for_remaining_texts():
    measured_batches = []

    def count_chars(texts):
        measured_batches.append(texts.to_pylist())
        return np.array(list(map(len, measured_batches[-1])))

    rules = [
        QualityRule(
            "marked",
            lambda texts: np.array(["!" in text for text in texts.to_pylist()]),
        ),
        QualityRule("short", lambda size: size < 2, [count_chars]),
        QualityRule("long", lambda size: size > 2, [count_chars]),
    ]
    texts = pa.array(["a!", "a", "abc", "ab"])
    expected = ["marked", "short", "long", None]
    assert first_rejection(texts, rules).to_pylist() == expected
    assert (
        first_rejection(texts, rules, {count_chars: np.array([2, 1, 3, 2])}).to_pylist()
        == expected
    )
    assert measured_batches == [["a", "abc", "ab"]]


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def make_rule(name: str, tenths_rejected: int, cpu_seconds: float) -> QualityRule:
        def rejects(texts):
            busy_until = time.thread_time() + cpu_seconds
            while time.thread_time() < busy_until:
                pass
            return np.array(
                [int(text) % 10 < tenths_rejected for text in texts.to_pylist()]
            )

        return QualityRule(name, rejects)

    rules = [
        make_rule("idle", 0, 0.001),
        make_rule("dear", 9, 0.4),
        make_rule("picky", 1, 0.01),
        make_rule("best", 6, 0.02),
    ]
    profiles = profile_rules(
        frame(spark, [(doc_id, str(doc_id)) for doc_id in range(100)]), rules
    )
    ranking = [(profile.rule.name, profile.rejection_rate) for profile in profiles]
    assert ranking == [("best", 0.6), ("picky", 0.1), ("dear", 0.9), ("idle", 0.0)]


def test_keeps_prose_and_rejects_low_quality_and_edge_case_texts(spark):
    rng = random.Random(9)
    valid = [random_text(rng, 50), random_text(rng, 60_000)] * 2
    invalid = [*junk().values(), *EDGE_CASE_TEXTS]
    docs = frame(spark, [(None, text) for text in valid + invalid]).selectExpr(
        "*", "'stale' AS kept"
    )
    result = apply_quality_rules(docs, sample_rows=8)
    assert collect_multiset(result, "text", "kept") == multiset(
        *((text, text in valid) for text in valid + invalid)
    )
    assert collect_dicts(apply_quality_rules(frame(spark, []))) == []
