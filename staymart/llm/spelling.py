"""Group rare spelling variants under a more frequent word at edit distance one.

Similar words are found with a bit-sliced index, which holds one bitset per (position, letter) over a block of the
vocabulary. Each query word is matched with two bit-parallel recurrences, one for exact matches and one for matches
with a single error, 64 words at a time (Wu and Manber, "Fast Text Searching Allowing Errors", 1992).

Searching a single index over the whole vocabulary would take quadratic time. However, two similar words are identical
outside any span of positions that contains their edit. Words are therefore grouped by the characters outside a span,
and the span of an oversized group is halved until the group fits in a block.
"""

import string
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.arrays import lengths_to_offsets, find_run_boundaries
from staymart.llm.frames import checkpoint
from staymart.llm.text import to_code_points, sanitize_text
from staymart.operators.frames import aggregate, extend, project, union_all
from staymart.operators.joins import lookup_join

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Approximate number of words per index; fewer if their total span length reaches BLOCK_LETTERS.
BLOCK_WORDS = 512
BLOCK_LETTERS = 1 << 16

# A group holds words of length ``size`` or ``size + 1`` with the same prefix and suffix around the span [low, high).
_GROUP_KEY_COLUMNS = ["size", "low", "high", "outside"]
_OUTSIDE_SPAN_EXPR = "concat(left(word, low), right(word, size - high))"
_INSIDE_SPAN_EXPR = "substr(word, low + 1, length(word) - size + high - low)"


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letter_pattern: str = LETTER_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Texts are never truncated. Null and empty texts produce no rows, and duplicate rows produce duplicate words.
    """
    matches = F.regexp_extract_all(
        sanitize_text(text_column), F.lit(f"{letter_pattern}{{{min_length:d},}}+"), 0
    )
    words = docs.select(
        F.col(id_column).alias("doc_id"), F.explode(matches).alias("word")
    )
    # translate() is slow, so use it only for the few words with non-ASCII characters.
    ascii_lower_expr = (
        f"translate(word, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return extend(
        words,
        word=f"IF(octet_length(word) = length(word), lower(word), {ascii_lower_expr})",
    )


def group_spellings(
    words: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    ratio: int = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return one row per ``word`` that has at least ``min_length`` letters and occurs at least ``min_count`` times.

    ``n`` is the word's frequency and ``n_near`` its number of neighbors, the words one insertion, deletion or
    substitution away. ``form`` is the most frequent neighbor, with ties going to the lexicographically smallest, if
    it is at least ``ratio`` times as frequent; ``form_n`` is its frequency. ``root`` is the end of the chain of
    ``form`` links, or the word itself if it has no ``form``.

    Null and empty words are dropped, duplicate rows are all counted, and other columns are ignored. Words may be of
    any length. Empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, or forms could lead in a circle."
        )
    # Check the length inside the aggregate: a filter would be pushed down and compute every word twice.
    word_counts = aggregate(
        words, ["word"], n=f"count_if(length(word) >= {max(min_length, 1):d})"
    )
    vocabulary = checkpoint(word_counts.where(f"n >= {max(min_count, 1):d}"))

    symmetric_pairs_expr = (
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbors = find_similar_word_pairs(vocabulary, block_words).selectExpr(
        symmetric_pairs_expr
    )
    top_neighbors = aggregate(
        neighbors,
        ["word"],
        n_near="count(*)",
        best="min(struct(-other_n AS rarity, other))",
    )
    is_variant = f"-best.rarity >= {ratio} * n"
    with_forms = project(
        vocabulary.join(top_neighbors, "word", "left"),
        "word",
        form=f"IF({is_variant}, best.other, NULL)",
        n="n",
        n_near="coalesce(n_near, 0)",
        form_n=f"IF({is_variant}, -best.rarity, NULL)",
    )
    with_forms = checkpoint(with_forms)
    with_roots = with_forms.join(
        _resolve_roots(
            project(with_forms.where("form IS NOT NULL"), "word", root="form")
        ),
        "word",
        "left",
    )
    return extend(with_roots, root="coalesce(root, word)").select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_similar_word_pairs(
    vocabulary: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, as ``word``, ``n``, ``other`` and ``other_n``."""
    members_expr = f"collect_list(struct(word, n, {_INSIDE_SPAN_EXPR} AS inside))"
    groups = aggregate(
        _split_into_bounded_groups(vocabulary, block_words),
        _GROUP_KEY_COLUMNS,
        members=members_expr,
    )
    groups = project(
        groups, "members", width="high - low", is_last="high = size"
    ).where("size(members) > 1")

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("width")
            widths = batch["width"].to_numpy()
            group_sizes = pc.list_value_length(batch["members"]).to_numpy()
            cumulative_costs = lengths_to_offsets(
                group_sizes
                * (1 + widths.astype(np.int64) * block_words // BLOCK_LETTERS)
            )[:-1]
            for start, end in pairwise(
                find_run_boundaries(widths, cumulative_costs // block_words)
            ):
                yield _search_block(batch.slice(start, end - start), widths[start])

    return groups.mapInArrow(
        search_batches, "word STRING, n BIGINT, other STRING, other_n BIGINT"
    )


class PositionIndex:
    """Bitmap index over a symbol matrix, mapping each (position, symbol) to the set of matching rows."""

    def __init__(self, symbols: np.ndarray):
        rows = np.arange(len(symbols))
        self._keys, key_indices = np.unique(
            np.arange(symbols.shape[1]) << 32 | symbols, return_inverse=True
        )
        # The last bitset stays empty and is returned for missing keys.
        self._sets = np.zeros((len(self._keys) + 1, (len(symbols) + 63) // 64), "<u8")
        np.bitwise_or.at(
            self._sets,
            (key_indices, rows[:, None] // 64),
            (1 << rows % 64).view(np.uint64)[:, None],
        )

    def having(self, position: int, symbols: np.ndarray) -> np.ndarray:
        """Return, for each symbol, the bitset of rows that contain it at ``position``."""
        lookup_keys = position << 32 | symbols
        key_indices = np.searchsorted(self._keys, lookup_keys)
        return self._sets[
            np.where(
                self._keys.take(key_indices, mode="clip") == lookup_keys,
                key_indices,
                -1,
            )
        ]


def find_single_edit_pairs(
    spans: pa.Array, group_ids: np.ndarray, is_last: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return index pairs matching spans of ``width`` letters to same-group spans one substitution or insertion away.

    An insertion at the very end of a span is attributed to the next span, unless the span ``is_last`` in its word.
    """
    code_points, offsets = to_code_points(spans)
    is_long = np.diff(offsets) > width
    # Shift code points by 1 to reserve 0 as padding for short spans. The group id is stored as an extra column.
    symbols = (
        code_points.take(offsets[:-1, None] + np.arange(width + 2), mode="clip").astype(
            np.int64
        )
        + 1
    )
    symbols[:, width] *= is_long
    symbols[:, -1] = group_ids
    index = PositionIndex(symbols)
    queries = np.flatnonzero(~is_long)

    exact = inserted = index.having(width + 1, symbols[queries, -1])
    substituted = np.zeros_like(exact)
    for position in range(width):
        query_symbols = symbols[queries, position]
        position_matches = index.having(position, query_symbols)
        substituted = substituted & position_matches | exact
        exact = exact & position_matches
        inserted = inserted & index.having(position + 1, query_symbols) | exact

    short_mask = index.having(width, symbols[queries, width])
    matches = (substituted & short_mask | inserted & ~short_mask) & ~np.where(
        is_last[queries, None], exact & short_mask, exact
    )
    query_idx, chunk_idx = np.nonzero(matches)
    match_idx, bit_idx = np.nonzero(
        np.unpackbits(
            matches[query_idx, chunk_idx, None].view(np.uint8),
            axis=1,
            bitorder="little",
        )
    )
    left = queries[query_idx[match_idx]]
    right = 64 * chunk_idx[match_idx] + bit_idx
    dedup_mask = is_long[right] | (left < right)
    return left[dedup_mask], right[dedup_mask]


def _search_block(groups: pa.RecordBatch, width: int) -> pa.RecordBatch:
    words, counts, spans = groups["members"].flatten().flatten()
    group_ids = pc.list_parent_indices(groups["members"]).to_numpy()
    left, right = find_single_edit_pairs(
        spans,
        group_ids,
        groups["is_last"].to_numpy(zero_copy_only=False)[group_ids],
        int(width),
    )
    columns = [
        words.take(left),
        counts.take(left),
        words.take(right),
        counts.take(right),
    ]
    return pa.record_batch(columns, ["word", "n", "other", "other_n"])


def _split_into_bounded_groups(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Assign words to groups so that each similar pair shares exactly one whose span contains their first difference.

    A single-position span cannot be halved, but its group size is bounded by the square of the alphabet size.
    """
    with_sizes = project(
        vocabulary, "word", "n", size="explode(array(length(word), length(word) - 1))"
    )
    oversized_df = extend(with_sizes, low="0", high="size")
    bounded_dfs = []
    while not (bounded_dfs and oversized_df.isEmpty()):
        midpoint = "int((low + high) DIV 2)"
        halves = oversized_df.selectExpr(
            "word",
            "n",
            "size",
            f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
        )
        halves = extend(halves.where("low < high"), outside=_OUTSIDE_SPAN_EXPR)
        is_oversized = f"high - low > 1 AND (held > {block_words:d} OR held > 1 AND held * (high - low) > {BLOCK_LETTERS})"
        flagged_df = checkpoint(
            lookup_join(
                halves,
                aggregate(halves, _GROUP_KEY_COLUMNS, held="count(*)").where(
                    is_oversized
                ),
                _GROUP_KEY_COLUMNS,
            )
        )
        bounded_dfs.append(flagged_df.where("held IS NULL"))
        oversized_df = flagged_df.where("held IS NOT NULL")
    return union_all(bounded_dfs)


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each word's final ``root`` by pointer jumping. Each pass doubles the hops covered, and chains are short."""
    while True:
        with_next_hop = lookup_join(
            links.select("word", "root"),
            project(links, root="word", further="root"),
            ["root"],
        )
        links = checkpoint(
            project(with_next_hop, "word", "further", root="coalesce(further, root)")
        )
        if links.where("further IS NOT NULL").isEmpty():
            return links.drop("further")
