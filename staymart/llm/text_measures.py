"""Text quality metrics. Each function takes an array of texts and returns one count per text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.arrays import sorted_distinct, segment_sums
from staymart.llm.text import (
    WORD_CHARACTER,
    count_words,
    is_space,
    split_words,
    to_utf8_buffer,
)

SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 3


def count_word_characters(texts: pa.Array) -> np.ndarray:
    """Count code points other than ASCII whitespace."""
    data, offsets = to_utf8_buffer(texts)
    return pc.utf8_length(texts).to_numpy() - segment_sums(is_space(data), offsets)


def count_symbols(texts: pa.Array) -> np.ndarray:
    return _count_ascii(texts, SYMBOLS)


def count_non_letters(texts: pa.Array) -> np.ndarray:
    """Count ASCII digits and punctuation."""
    return _count_ascii(texts, string.digits + string.punctuation)


def count_capitals(texts: pa.Array) -> np.ndarray:
    return pc.count_substring_regex(texts, r"\p{Lu}").to_numpy()


def count_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines."""
    _, text_ids = _non_blank_lines(texts)
    return np.bincount(text_ids, minlength=len(texts))


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count non-blank lines that duplicate an earlier line of the same text."""
    lines, text_ids = _non_blank_lines(texts)
    distinct_keys = sorted_distinct(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    return np.bincount(text_ids, minlength=len(texts)) - np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def count_repeated_words(texts: pa.Array) -> np.ndarray:
    """Count words covered by an n-gram of ``PHRASE_WORDS`` words that occurs more than once in the same text."""
    words = split_words(texts)
    # Extend n-grams one word at a time, starting from an empty one per text. Prune those that occur only once,
    # since their extensions cannot repeat.
    starts = np.arange(len(words.ids))
    ngram_ids = words.owners
    text_ends = np.cumsum(words.counts)[words.owners]
    for length in range(PHRASE_WORDS):
        in_bounds = starts + length < text_ends[starts]
        starts = starts[in_bounds]
        ngram_ids = ngram_ids[in_bounds]
        ngram_keys = ngram_ids << 32 | words.ids[starts + length]
        _, ngram_ids, ngram_counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        is_repeated = ngram_counts[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(PHRASE_WORDS)] = True
    return np.bincount(words.owners[is_covered], minlength=len(texts))


# Per-document metrics included in the quality report.
TEXT_STATISTICS = {
    "n_words": count_words,
    "word_chars": count_word_characters,
    "n_symbols": count_symbols,
    "n_dup_lines": count_duplicate_lines,
    "n_repeat_words": count_repeated_words,
}


def _count_ascii(texts: pa.Array, characters: str) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    flags = data.tobytes().translate(
        bytes(chr(byte) in characters for byte in range(256))
    )
    return segment_sums(np.frombuffer(flags, np.uint8), offsets)


def _non_blank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(line_lists.flatten(), WORD_CHARACTER)
    return (
        line_lists.flatten().filter(is_non_blank),
        pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy(),
    )
