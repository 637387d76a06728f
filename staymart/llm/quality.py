"""Rule-based quality filtering as a short-circuit cascade.

Evaluation stops at the first rule that rejects a document. For independent rules, the cheapest order is by
rejection rate per unit cost, and both are estimated on a sample. The order affects the cost and which rule is
reported, but never whether a document is kept. Metrics shared by rules or reports are computed once per text.
"""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.frames import unwrap_original_columns, wrap_original_columns
from staymart.llm.memory import releasing_memory
from staymart.llm.text import count_words, map_texts, sanitize_text, iter_text_slices
from staymart.llm.text_measures import (
    count_capitals,
    count_duplicate_lines,
    count_lines,
    count_non_letters,
    count_repeated_words,
    count_symbols,
    count_word_characters,
)
from staymart.operators.frames import aggregate

SAMPLE_ROWS = 2000

# Keep slices small, since detecting repeated phrases uses many times the text's size in memory.
RULE_SLICE_BYTES = 512 << 10

_PROFILE_TASKS = 2

# Maps an array of texts to one number per text.
TextMetric = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate, called with the values of ``measures``, or with the texts if there are none."""

    name: str
    rejects: Callable[..., np.ndarray]
    measures: Sequence[TextMetric] = ()

    def apply(self, texts: pa.Array, known: dict[TextMetric, np.ndarray]) -> np.ndarray:
        """Return a boolean mask of rejected texts. Missing metrics are computed and cached in ``known``."""
        known.update(
            {metric: metric(texts) for metric in self.measures if metric not in known}
        )
        return self.rejects(*[known[metric] for metric in self.measures] or [texts])


@dataclass(frozen=True)
class RuleProfile:
    """A rule's standalone rejection rate on the sample, and its cost in CPU seconds per document."""

    rule: QualityRule
    rejection_rate: float
    cost: float


def _exceeds_half(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return 2 * part > whole


def _has_abnormal_word_length(characters: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (characters < 3 * words) | (characters > 12 * words)


# Based on Rae et al. (2021), excluding language-specific rules.
PROSE_RULES = (
    QualityRule("too_few_words", lambda words: words < 50, (count_words,)),
    QualityRule("repeated_phrases", _exceeds_half, (count_repeated_words, count_words)),
    QualityRule("repeated_lines", _exceeds_half, (count_duplicate_lines, count_lines)),
    QualityRule(
        "many_symbols",
        lambda symbols, words: 10 * symbols > words,
        (count_symbols, count_words),
    ),
    QualityRule(
        "odd_word_length",
        _has_abnormal_word_length,
        (count_word_characters, count_words),
    ),
    QualityRule(
        "mostly_capitals", _exceeds_half, (count_capitals, count_word_characters)
    ),
    QualityRule(
        "few_letters", _exceeds_half, (count_non_letters, count_word_characters)
    ),
)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents and sort by rejection rate per unit cost, descending.

    Rules that reject nothing come last, ordered by cost. Empty input preserves the original rule order.
    """

    @releasing_memory
    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"], RULE_SLICE_BYTES):
                for position, rule in enumerate(rules):
                    start_time = time.thread_time()
                    rejected_count = int(rule.apply(texts, {}).sum())
                    stats = [
                        position,
                        len(texts),
                        rejected_count,
                        time.thread_time() - start_time,
                    ]
                    yield pa.record_batch(
                        [[value] for value in stats],
                        ["position", "tried", "rejected", "seconds"],
                    )

    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = (
        docs.select(text_column).sample(fraction, seed=0).repartition(_PROFILE_TASKS)
    )
    slice_stats = sample.select(sanitize_text(text_column).alias("text")).mapInArrow(
        profile_partition,
        "position BIGINT, tried BIGINT, rejected BIGINT, seconds DOUBLE",
    )
    rule_stats = aggregate(
        slice_stats,
        ["position"],
        rate="sum(rejected) / sum(tried)",
        cost="sum(seconds) / sum(tried)",
    )
    estimates = {
        position: (rate, cost) for position, rate, cost in rule_stats.collect()
    }
    profiles = [
        RuleProfile(rule, *estimates.get(position, (0.0, 0.0)))
        for position, rule in enumerate(rules)
    ]
    return sorted(
        profiles,
        key=lambda profile: (
            -profile.rejection_rate / max(profile.cost, 1e-12),
            profile.cost,
        ),
    )


def first_rejection(
    texts: pa.Array,
    cascade: Sequence[QualityRule],
    known: Mapping[TextMetric, np.ndarray] | None = None,
) -> pa.Array:
    """Return the name of the first rule that rejects each text, or null. Rejected texts skip the remaining rules."""
    rule_names, passing_indices, known = (
        np.full(len(texts), None),
        np.arange(len(texts)),
        dict(known or {}),
    )
    for rule in cascade:
        if len(passing_indices) and (is_rejected := rule.apply(texts, known)).any():
            rule_names[passing_indices[is_rejected]] = rule.name
            passing_indices = passing_indices[~is_rejected]
            texts = texts.filter(~is_rejected)
            known = {metric: values[~is_rejected] for metric, values in known.items()}
    return pa.array(rule_names, pa.string())


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    text_column: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    reported: Mapping[str, TextMetric] | None = None,
) -> DataFrame:
    """Add ``rejected_by``, the name of a rule that rejects the text or null, and a ``kept`` flag.

    The ``reported`` metrics are added as named columns for every text, rejected or not, and reused by the rules.
    Rows are evaluated independently, including duplicates, and a null text is treated as empty. Other columns
    pass through, unless their names collide with the added columns. Only the profiling sample is shuffled.
    Texts are never truncated, and empty input produces empty output.
    """
    cascade = [
        profile.rule for profile in profile_rules(docs, rules, text_column, sample_rows)
    ]
    metrics = dict(reported or {})

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        metric_cache = {metric: metric(texts) for metric in metrics.values()}
        columns = [metric_cache[metric].astype(np.int64) for metric in metrics.values()]
        return pa.StructArray.from_arrays(
            [*columns, first_rejection(texts, cascade, metric_cache)],
            [*metrics, "rejected_by"],
        )

    result_schema = ", ".join(
        [*(f"{name} BIGINT" for name in metrics), "rejected_by STRING"]
    )
    result = map_texts(text_column, evaluate_rules, result_schema, RULE_SLICE_BYTES)
    evaluated_docs = wrap_original_columns(docs, verdict=result).select(
        "original", "verdict.*"
    )
    return unwrap_original_columns(
        evaluated_docs.withColumn("kept", F.isnull("rejected_by")),
        *metrics,
        "rejected_by",
        "kept",
    )
