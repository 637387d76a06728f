"""Extract text features for a linear classifier: word-prefix counts over overlapping passages.

Here a word is a run of letters, marks and digits in any script, so tokenization does not depend on the separator used.
A run longer than ``MAX_WORD_LENGTH`` may contain a word at any offset, so it is expanded into all its character n-grams.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.arrays import lengths_to_offsets, find_run_boundaries
from staymart.llm.text import TokenizedWords, binary_array, split_words, to_utf8_buffer

# A term is a prefix, of one of these lengths, of a word plus a trailing space. The longest covers the whole word.
TERM_LENGTHS = (3, 4, 5, 6, 7, 8, 32)
MAX_WORD_LENGTH = TERM_LENGTHS[-1] - 1

# Sliding window size in words. The stride is half of this.
PASSAGE_WORDS = 256


class Passages(NamedTuple):
    """Sparse per-passage term counts for ``height`` texts. Entries are sorted by text and passage."""

    height: int
    texts: np.ndarray
    passages: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def pack(self) -> pa.Array:
        """Serialize the entries into one binary value per text."""
        entries = np.column_stack([self.passages, self.terms, self.counts]).astype(
            "<i4"
        )
        return binary_array(
            entries,
            12 * lengths_to_offsets(np.bincount(self.texts, minlength=self.height)),
        )

    @classmethod
    def unpack(cls, packed: pa.Array) -> "Passages":
        data, offsets = to_utf8_buffer(packed)
        text_ids = np.repeat(np.arange(len(packed)), np.diff(offsets) // 12)
        return cls(len(packed), text_ids, *data.view("<i4").reshape(-1, 3).T)

    def strongest(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score and each entry's feature value, zeroed outside the top passage.

        Ties go to the first passage. A feature value grows with its count and is independent of the surrounding
        words, so padding a text cannot dilute it.
        """
        values = np.log2(1 + self.counts)
        boundaries = find_run_boundaries(self.texts, self.passages)
        passage_ids = np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))
        text_ids = self.texts[boundaries[:-1]]
        passage_scores = np.bincount(passage_ids, values * weights[self.terms])
        text_scores = np.zeros(self.height)
        np.maximum.at(text_scores, text_ids, passage_scores)
        top_passages = np.flatnonzero(passage_scores == text_scores[text_ids])
        is_selected = np.zeros(len(text_ids), bool)
        is_selected[top_passages[find_run_boundaries(text_ids[top_passages])[:-1]]] = (
            True
        )
        return text_scores, values * is_selected[passage_ids]


def extract_passage_features(texts: pa.Array, known_terms: pa.Array) -> Passages:
    """Count the occurrences of ``known_terms`` in each passage of each text."""
    words = tokenize_words(texts)
    _, term_ids = _match_prefix_terms(words.vocabulary, known_terms)
    matched_positions = np.flatnonzero((term_ids >= 0).any(axis=0)[words.ids])
    length_idx, match_idx = np.nonzero(term_ids[:, words.ids[matched_positions]] >= 0)
    positions = matched_positions[match_idx]
    text_ids = words.owners[positions]
    matched_terms = term_ids[length_idx, words.ids[positions]]

    # Passages overlap, so a word belongs to the most recently started passage and to the previous one.
    passage_ids = (positions - lengths_to_offsets(words.counts)[text_ids]) // (
        PASSAGE_WORDS // 2
    )
    entries = np.concatenate(
        [
            [text_ids, passage_ids, matched_terms],
            np.array([text_ids, passage_ids - 1, matched_terms])[:, passage_ids > 0],
        ],
        axis=1,
    )
    entries = entries[:, np.lexsort(entries[::-1])]
    boundaries = find_run_boundaries(*entries)
    return Passages(len(texts), *entries[:, boundaries[:-1]], np.diff(boundaries))


def count_document_frequencies(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct terms and the number of texts that contain each."""
    words = tokenize_words(texts)
    terms, term_ids = _match_prefix_terms(words.vocabulary)
    occurrences = (ids_at_length[words.ids] for ids_at_length in term_ids)
    text_term_keys = np.sort(
        np.concatenate(
            [words.owners[ids >= 0] << 32 | ids[ids >= 0] for ids in occurrences]
        )
    )
    return terms, np.bincount(
        text_term_keys[find_run_boundaries(text_term_keys)[:-1]] & 0xFFFFFFFF,
        minlength=len(terms),
    )


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize each text into lowercase words. Each distinct chunk between ASCII whitespace is split only once."""
    chunks = split_words(texts)
    runs_per_chunk = pc.split_pattern_regex(
        pc.utf8_lower(chunks.vocabulary), r"[^\pL\pM\pN]+"
    )
    runs = runs_per_chunk.flatten()
    lengths = pc.utf8_length(runs).to_numpy()
    is_long = lengths > MAX_WORD_LENGTH
    # An empty run yields no token, a short run yields itself, and a long run yields one n-gram per character.
    token_counts = np.where(is_long, lengths, lengths > 0)
    ids = np.repeat(np.arange(len(runs)), token_counts)
    is_ngram = np.repeat(is_long, token_counts)
    ids[is_ngram] = len(runs) + np.arange(is_ngram.sum())
    encoded = (
        pa.concat_arrays([runs, _char_ngrams(runs.filter(is_long))])
        .take(ids)
        .dictionary_encode()
    )

    chunk_tokens = pa.ListArray.from_arrays(
        lengths_to_offsets(token_counts)[runs_per_chunk.offsets.to_numpy()],
        encoded.indices,
    ).take(chunks.ids)
    text_ids = chunks.owners[pc.list_parent_indices(chunk_tokens).to_numpy()]
    return TokenizedWords(
        encoded.dictionary,
        chunk_tokens.flatten().to_numpy(),
        text_ids,
        np.bincount(text_ids, minlength=len(texts)),
    )


def _char_ngrams(runs: pa.Array) -> pa.Array:
    """Return the n-gram starting at each character of each run, up to ``TERM_LENGTHS[-2]`` characters long."""
    data, offsets = to_utf8_buffer(runs)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    ends = np.append(starts, len(data)).take(
        np.arange(len(starts)) + TERM_LENGTHS[-2], mode="clip"
    )
    byte_lengths = (
        np.minimum(ends, offsets[np.searchsorted(offsets, starts, side="right")])
        - starts
    )
    ngram_offsets = lengths_to_offsets(byte_lengths)
    return binary_array(
        data[
            np.arange(ngram_offsets[-1])
            + np.repeat(starts - ngram_offsets[:-1], byte_lengths)
        ],
        ngram_offsets,
    ).cast(runs.type)


def _match_prefix_terms(
    words: pa.Array, known_terms: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Return ``known_terms`` (by default, all observed terms) and each word's term id per prefix length, or -1."""
    space_terminated = pc.binary_join_element_wise(
        words, *(pa.scalar(text, words.type) for text in ("", " "))
    )
    prefixes = pa.concat_arrays(
        [
            pc.utf8_slice_codeunits(space_terminated, 0, length)
            for length in TERM_LENGTHS
        ]
    )
    if known_terms is None:
        encoded = prefixes.dictionary_encode()
        known_terms = encoded.dictionary
        term_ids = encoded.indices
    else:
        term_ids = pc.index_in(prefixes, known_terms).fill_null(-1)
    term_ids = term_ids.to_numpy().reshape(len(TERM_LENGTHS), -1).copy()
    term_ids[1:][term_ids[1:] == term_ids[:-1]] = -1
    return known_terms, term_ids
