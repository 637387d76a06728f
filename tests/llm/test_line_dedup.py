"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from staymart.llm.line_dedup import LineSimilarity, dedup_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    are_similar,
    brute_force_links,
    apply_random_edits,
    frame,
    random_text,
    shingles,
    words_of,
)
from tests.support import collect_dicts

WIDTH = LineSimilarity().width


def collect_results(deduplicated) -> list[tuple]:
    return [
        (row["doc_id"], row["text"], row["removed_lines"])
        for row in collect_dicts(deduplicated, "doc_id", "text")
    ]


def test_keeps_one_line_per_component_matching_brute_force(spark):
    rng = random.Random(4)
    base_lines = [random_text(rng, n_words) for n_words in (3, 8, 15, 25, 40, 120)]

    def generate_line() -> str:
        variants = [
            apply_random_edits(rng, base_lines[4], 2),
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 2)),
        ]
        return rng.choice([*variants, random_text(rng, rng.randint(0, 20))])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(110)
    ] + EDGE_CASE_TEXTS * 2
    lines = [
        (doc_id, line_no, line)
        for doc_id, text in enumerate(texts)
        for line_no, line in enumerate((text or "").split("\n"))
    ]
    shingle_sets = [
        shingles(line, WIDTH) if words_of(line) else set() for *_, line in lines
    ]
    _, component_ids = brute_force_links(shingle_sets, are_similar)
    removed = {row[:2] for i, row in enumerate(lines) if component_ids[i] != i}
    expected = [
        (
            doc_id,
            text
            and "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in removed
            ),
            sorted(
                line_no for line_doc_id, line_no in removed if line_doc_id == doc_id
            ),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_results(
            dedup_lines(frame(spark, list(enumerate(texts))), block_items=12)
        )
        == expected
    )


def test_handles_null_ids_duplicate_ids_long_lines_and_column_name_collisions(spark):
    long_line = random_text(random.Random(5), 40_000)
    rows = [
        (None, "b\nc"),
        (1, "a\n\na\nb"),
        (1, "a\n\na\nb"),
        (2, long_line),
        (3, f"{long_line} more\nd"),
        (3, "a"),
    ]
    result = dedup_lines(
        frame(spark, rows).selectExpr(
            "*", "7 AS lines", "8 AS id", "'stale' AS removed_lines"
        )
    )
    duplicate_rows = [(1, "a\n\nb", [2])] * 2
    assert collect_results(result) == [
        (None, "c", [0]),
        *duplicate_rows,
        (2, long_line, []),
        (3, "", [0]),
        (3, "d", [0]),
    ]
    assert result.columns == [
        "doc_id",
        "text",
        "lines",
        "id",
        "n_lines",
        "removed_lines",
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_results(dedup_lines(frame(spark, []))) == []


@pytest.mark.parametrize("shared", [8, 40, 160, 1600])
def test_band_keys_collide_at_threshold_but_not_for_unrelated_lines(shared):
    rng = random.Random(shared)
    similarity = LineSimilarity()
    n_unique = shared // 8
    length = shared + 2 * n_unique + WIDTH - 1
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=length))
        for _ in range(1500)
    ]
    assert are_similar(
        shingles(texts[0][n_unique:], WIDTH), shingles(texts[0][:-n_unique], WIDTH)
    )

    def compute_keys(lines: list[str]) -> np.ndarray:
        return similarity.band_keys(pa.array(lines))[0].reshape(len(lines), -1)

    prefix_keys = compute_keys([text[:-n_unique] for text in texts])
    suffix_keys = compute_keys([text[n_unique:] for text in texts])
    assert (prefix_keys == suffix_keys).any(axis=1).mean() >= 0.995
    assert len(np.unique(prefix_keys)) == prefix_keys.size
