"""Tests for token counting and sequence packing against full-text encoding by the tokenizers library."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from staymart.llm.packing import (
    ID_TYPE,
    SequencePacker,
    DocumentPiece,
    assemble_sequences,
    pack_documents,
)
from staymart.llm.token_counts import TokenCounter, count_tokens
from staymart.llm.tokenizer import (
    Encoder,
    build_merge_ranks,
    read_tokenizer,
    find_single_token_strings,
)
from tests.llm.support import EDGE_CASE_TEXTS, frame, random_text
from tests.support import multiset, collect_dicts, collect_multiset

FRAGMENTS = [*" \t\n\r\x1c\x85  　᠎'1.é😀", "  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def by_words(library):
    tokenizer_json = read_tokenizer()
    rank_options = (build_merge_ranks(tokenizer_json), None)
    single_tokens = find_single_token_strings(library)
    return [Encoder(tokenizer_json, ranks) for ranks in rank_options], [
        TokenCounter(library, single_tokens, ranks) for ranks in rank_options
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_splitting_on_word_boundaries_preserves_tokens(library, by_words, texts):
    encoders, counters = by_words
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected
    for counter in counters:
        assert counter.count(pa.array(texts)).tolist() == list(map(len, expected))


def test_token_counts_match_library_across_letters_whitespace_and_punctuation(
    library, by_words
):
    stems = [
        "the",
        "theatre",
        "zzqx",
        "a" * 100,
        "a" * 101,
        *(f"{chr(code)}a{chr(code)}" for code in range(0x460)),
    ]
    texts = [
        f"x{separator}{stem}{suffix}"
        for stem in stems
        for separator in (" ", "\n", " \n")
        for suffix in ("", ".", "?!", "'s")
    ]
    for counter in by_words[1]:
        assert counter.count(pa.array(texts)).tolist() == [
            len(ids) for ids in library.encode_batch_fast(texts)
        ]


def test_rank_based_merging_matches_library_for_all_supported_characters(
    library, by_words
):
    assert build_merge_ranks(read_tokenizer())
    texts = [
        f"x a{chr(code)}b 1{chr(code)}2 !{chr(code)}! {chr(code) * 3}'s"
        for code in range(0x600)
    ]
    assert [ids.tolist() for ids in by_words[0][0].encode(pa.array(texts))] == [
        library.encode(t).ids for t in texts
    ]


def test_unreachable_vocabulary_entry_is_excluded_from_fast_path():
    # "b c" merges first and there is no merge for "a bc", so the entry "abc" is unreachable.
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    assert build_merge_ranks(tokenizer.to_str()) is None
    assert TokenCounter(tokenizer, find_single_token_strings(tokenizer)).count(
        pa.array(["abc", "ab"])
    ).tolist() == [2, 1]


def test_rejects_tokenizer_with_normalizer(tmp_path):
    path = tmp_path / "lowering.json"
    path.write_text(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer(str(path))


def test_token_counts_match_library_on_edge_cases(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(random.Random(6), 50_000),
        "z" * 20_000,
    ]
    docs = frame(spark, [(None, text) for text in texts]).selectExpr(
        "*", "'stale' AS n_tokens"
    )
    assert collect_multiset(count_tokens(docs), "text", "n_tokens") == multiset(
        *((t, len(library.encode(t or ""))) for t in texts)
    )
    assert collect_dicts(count_tokens(frame(spark, []))) == []


def pack_windows(packer: SequencePacker, lengths: list[int]) -> list[list[int]]:
    pieces = (
        DocumentPiece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in window.pieces] for window in packer.pack(pieces)
    ]


def test_packer_uses_best_fit_and_emits_fullest_window():
    assert pack_windows(SequencePacker(10, 2, max_padding=9), [5, 7, 2, 6, 4]) == [
        [7, 2],
        [6, 4],
        [5],
    ]


def test_packer_fills_windows_exceeding_max_padding_and_splits_long_documents():
    assert pack_windows(SequencePacker(10, 1, max_padding=2), [7, 6, 23]) == [
        [7, 3],
        [10],
        [10],
        [3, 3],
    ]


def brute_force_best_fit(
    lengths: list[int], capacity: int, open_windows: int, max_padding: int
) -> list[list[int]]:
    """Pack by best fit, scanning every open window. Break ties by choosing the least recently updated window."""
    emitted, pending = [], []
    for remaining in lengths:
        while remaining:
            candidates = [
                window for window in pending if sum(window) + remaining <= capacity
            ]
            if not candidates and (
                len(pending) < open_windows or remaining >= capacity
            ):
                window = []
            else:
                pending.remove(window := max(candidates or pending, key=sum))
            if window and not candidates and capacity - sum(window) <= max_padding:
                emitted.append(window)
                continue
            window.append(min(remaining, capacity - sum(window)))
            remaining -= window[-1]
            (emitted if sum(window) == capacity else pending).append(window)
    return emitted + sorted(pending, key=sum, reverse=True)


@given(st.lists(st.integers(1, 70), min_size=10), st.integers(1, 5), st.integers(0, 31))
def test_packer_matches_brute_force_best_fit(lengths, open_windows, max_padding):
    limits = (32, open_windows, max_padding)
    assert pack_windows(SequencePacker(*limits), lengths) == brute_force_best_fit(
        lengths, *limits
    )


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 8))
def test_underfilled_window_count_is_bounded_and_merge_leaves_at_most_one(
    lengths, open_windows, max_padding
):
    packer = SequencePacker(32, open_windows, max_padding)
    windows = list(
        packer.pack(
            DocumentPiece(None, length, 0, np.arange(length)) for length in lengths
        )
    )
    underfilled = [window for window in windows if window.room > max_padding]
    merged = list(
        packer.merge(piece for window in underfilled for piece in window.pieces)
    )
    assert sum(32 - window.room for window in windows) == sum(lengths)
    assert sum(32 - window.room for window in merged) == sum(
        32 - window.room for window in underfilled
    )
    assert len(merged) <= len(underfilled) <= open_windows
    assert sum(window.room > max_padding for window in merged) <= 1


def test_packed_pieces_reconstruct_every_document(spark, library):
    rng = random.Random(7)
    packer = SequencePacker(length=96, open_windows=4, max_padding=3)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 5000),
        *(random_text(rng, rng.randint(1, 40)) for _ in range(200)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    pieces = pack_documents(
        frame(spark, rows, 5).selectExpr("*", "0 AS offset", "0 AS ids"), packer
    )

    actual_tokens = Counter()
    sequences = defaultdict(list)
    for piece in collect_dicts(pieces, "sequence_id", "offset"):
        ids = np.frombuffer(piece["ids"], ID_TYPE).tolist()
        assert (piece["offset"], piece["length"]) == (
            len(sequences[piece["sequence_id"]]),
            len(ids),
        )
        sequences[piece["sequence_id"]] += ids
        actual_tokens.update(
            (piece["doc_id"], piece["doc_tokens"], *token)
            for token in enumerate(ids, piece["start"])
        )
    encoded = [(doc_id, [*library.encode(text or "").ids, 1]) for doc_id, text in rows]
    assert actual_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    lengths = sorted(map(len, sequences.values()))
    assert 93 <= lengths[1] and lengths[-1] <= 96

    for row in collect_dicts(assemble_sequences(pieces, 96, pad_id=7)):
        ids = sequences[row["sequence_id"]]
        assert np.frombuffer(row["ids"], ID_TYPE).tolist() == ids + [7] * (
            96 - len(ids)
        ) * (len(ids).bit_count() > 1)


def test_packing_empty_input_returns_no_pieces(spark):
    assert collect_dicts(pack_documents(frame(spark, []))) == []
