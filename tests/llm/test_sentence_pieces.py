"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staymart.llm import sentence_pieces
from staymart.llm.agenda import MergeTable
from staymart.llm.sentence_pieces import (
    SentencePieceCodec,
    decode_pieces,
    encode_pieces,
    read_piece_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, frame, random_text
from tests.support import collect_dicts

EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from(
        [
            " ",
            "   ",
            "▁",
            "a",
            "the",
            "ing",
            "=",
            "-" * 30,
            "\n",
            "<s>",
            "<0x41>",
            "�",
            "𠜎",
        ]
    )
)


@pytest.fixture(scope="module")
def codec() -> SentencePieceCodec:
    return SentencePieceCodec(read_piece_model())


@given(st.lists(st.text() | EDGE_CASE_FRAGMENTS.map("".join), max_size=6))
def test_encode_matches_library(codec, texts):
    expected = [
        codec.library.encode(text, add_bos=True, add_eos=True) for text in texts
    ]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


@given(
    st.lists(
        st.lists(
            st.integers(0, 31_999)
            | st.integers(0, 262)
            | st.sampled_from([0, 1, 35, 172, 198, 28_705])
        )
    )
)
def test_decode_matches_library(codec, sequences):
    expected = [codec.library.decode(ids) for ids in sequences]
    assert (
        codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == expected
    )


def test_encode_matches_library_for_entire_vocabulary(codec):
    pieces = codec.library.id_to_piece(list(range(len(codec.library))))
    assert codec.encode(
        pa.array(pieces), with_ends=False
    ).to_pylist() == codec.library.encode(pieces)


def test_merges_best_scoring_pair_first_and_leftmost_on_ties():
    merges = MergeTable(
        np.array([1 << 32 | 1, 1 << 32 | 2]), np.array([11, 12]), np.array([1, 0])
    )
    words = [[1, 1, 1], [1, 1, 2], [], [2], [1] * 101]
    merged = merges.apply(
        np.concatenate(words).astype(np.int32), np.cumsum([0, *map(len, words)])
    )
    assert (
        merged.to_pylist()
        == [[11, 1], [1, 12], [], [2], [11] * 50 + [1]]
        == list(map(merges.merge_word, words))
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_and_long_texts_round_trip(spark, codec, packed):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(rng, 30_000),
        random_text(rng, 3_000).replace(" ", ""),
        " " * 1_000,
    ]
    rows = [(None, text, "clash", 0) for text in texts]
    docs = frame(
        spark,
        rows,
        doc_id=pa.int64(),
        text=pa.string(),
        ids=pa.string(),
        decoded=pa.int32(),
    )
    decoded_rows = collect_dicts(
        decode_pieces(encode_pieces(docs, packed=packed, check_every=1), check_every=1)
    )
    assert len(decoded_rows) == len(texts)
    for row in decoded_rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist() if packed else row["ids"]
        assert ids == codec.library.encode(
            row["text"] or "", add_bos=True, add_eos=True
        )
        assert row["decoded"] == (row["text"] or "")


def test_decode_handles_null_and_out_of_range_ids(spark, codec):
    rows = [(0, None), (1, []), (2, [272, None, -5, 2**40, 32_000])]
    decoded = collect_dicts(
        decode_pieces(frame(spark, rows, row=pa.int32(), ids=pa.list_(pa.int64()))),
        "row",
    )
    assert [row["decoded"] for row in decoded] == [
        "",
        "",
        codec.library.decode([272, 0, 0, 0, 0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert decode_pieces(encode_pieces(frame(spark, []))).collect() == []


def test_encoding_mismatch_with_library_fails_job(spark, monkeypatch):
    model = read_piece_model()
    # Drop most of the model's merges to force a mismatch.
    truncated_model = model._replace(
        merges=tuple(column[:10] for column in model.merges)
    )
    monkeypatch.setattr(
        sentence_pieces, "read_piece_model", lambda path: truncated_model
    )
    with pytest.raises(Exception, match="library disagrees"):
        encode_pieces(frame(spark, [(1, "something")])).collect()
