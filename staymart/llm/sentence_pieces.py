"""Encode and decode text with a SentencePiece BPE model, matching the ``sentencepiece`` library exactly.

No piece spans a non-space character and the space that follows it. Texts are therefore split at those boundaries,
BPE runs once per distinct word in a slice of texts, and each text is reassembled from its words' token ids. The
library supplies the vocabulary and validates a sample of every Arrow batch, for both encoding and decoding.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staymart.llm.agenda import MergeTable
from staymart.llm.arrays import lengths_to_offsets, find_run_boundaries, segment_sums
from staymart.llm.text import (
    binary_array,
    to_code_points,
    sanitize_text,
    iter_text_slices,
    to_utf8_buffer,
)

DEFAULT_FILE = "piece_bpe_32k.model"

# Larger slices contain more repeated words, so deduplication saves more work.
SLICE_BYTES = 4 << 20

# Validate every Nth row of a slice against the library, starting with the first.
CHECK_EVERY = 16

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}"
_PROBE = "  Unbelievably,\tthe \N{LATIN SMALL LIGATURE FI}rst  \N{FULLWIDTH DIGIT ONE}2 \U000e0001\n "
_STRAY_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieceModel(NamedTuple):
    """A serialized model and its lookup tables. Out-of-vocabulary characters map to symbol ``size`` + code point."""

    file: bytes
    size: int
    characters: dict[int, int]
    merges: tuple[np.ndarray, np.ndarray, np.ndarray]
    byte_ids: np.ndarray
    surfaces: list[bytes]


def read_piece_model(path: str | None = None) -> SentencePieceModel:
    """Load a model from ``path``, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` unless the model is BPE with byte fallback, adds a leading space and does no other normalization.
    """
    model_proto = Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE
    ).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    vocab_size = len(processor)
    piece_to_id = {}
    byte_ids = {}
    surfaces = []
    for piece_id in range(vocab_size):
        piece = processor.id_to_piece(piece_id).replace(_SPACE, " ")
        if processor.is_byte(piece_id):
            byte_ids[byte := int(piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([byte]))
        elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
            surfaces.append(processor.decode([piece_id]).encode())
        else:
            piece_to_id[piece] = piece_id
            surfaces.append(piece.encode())
    if (
        len(byte_ids) < 256
        or " " not in piece_to_id
        or any(" " in piece.lstrip(" ") for piece in piece_to_id)
    ):
        raise ValueError(
            "Only models with byte fallback, whose pieces stay within words, are supported."
        )

    def get_symbol_id(part: str) -> int | None:
        return piece_to_id.get(part, vocab_size + ord(part) if len(part) == 1 else None)

    splits = (
        (piece[:i], piece[i:], piece_to_id[piece])
        for piece in piece_to_id
        for i in range(1, len(piece))
    )
    merge_rules = (
        (get_symbol_id(left), get_symbol_id(right), piece_id)
        for left, right, piece_id in splits
    )
    left, right, merged = np.array([rule for rule in merge_rules if None not in rule]).T
    _, ranks = np.unique(
        -np.array(processor.get_score(merged.tolist())), return_inverse=True
    )
    merges = (left << 32 | right, merged.astype(np.int32), ranks.astype(np.int32))
    char_to_id = {
        ord(piece): piece_id
        for piece, piece_id in piece_to_id.items()
        if len(piece) == 1
    }
    model = SentencePieceModel(
        model_proto,
        vocab_size,
        char_to_id,
        merges,
        np.array([byte_ids[byte] for byte in range(256)]),
        surfaces,
    )
    if SentencePieceCodec(model).encode(
        pa.array([_PROBE]), with_ends=False
    ).to_pylist() != [processor.encode(_PROBE)]:
        raise ValueError(
            "Only merge-type models that do not normalise text are supported."
        )
    return model


class SentencePieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: SentencePieceModel):
        self.library = SentencePieceProcessor(model_proto=model.file)
        self._size = model.size
        self._byte_ids = model.byte_ids
        self._merges = MergeTable(*model.merges)
        self._symbols = np.arange(model.size, model.size + 0x110000, dtype=np.int32)
        self._symbols[list(model.characters)] = list(model.characters.values())
        self._is_byte = np.isin(np.arange(model.size), model.byte_ids)
        self._is_silent = np.array([not surface for surface in model.surfaces])
        # Store all surface forms, followed by their start-of-text variants without the space that encoding prepends.
        literal_ids = {*model.byte_ids.tolist(), self.library.unk_id()}
        start_surfaces = [
            text if piece_id in literal_ids else text.removeprefix(b" ")
            for piece_id, text in enumerate(model.surfaces)
        ]
        self._surfaces = pa.array(model.surfaces + start_surfaces, pa.large_binary())

    def encode(self, texts: pa.Array, with_ends: bool = True) -> pa.ListArray:
        """Return the token ids of each text, wrapped in BOS and EOS ids if ``with_ends`` is set."""
        data, offsets = to_utf8_buffer(pc.replace_substring(texts, _SPACE, " "))
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], 0x20)
        offsets = offsets + lengths_to_offsets(is_non_empty)
        word_boundaries = np.zeros(len(data) + 1, bool)
        word_boundaries[1:-1] = (data[1:] == 0x20) & (data[:-1] != 0x20)
        word_boundaries[offsets] = True
        word_boundaries = np.flatnonzero(word_boundaries)

        words = binary_array(data, word_boundaries).dictionary_encode()
        code_points, char_offsets = to_code_points(words.dictionary.cast(pa.string()))
        word_tokens = self._with_bytes(
            self._merges.apply(self._symbols[code_points], char_offsets)
        ).take(words.indices)
        ids = word_tokens.flatten().to_numpy()
        offsets = word_tokens.offsets.to_numpy()[
            np.searchsorted(word_boundaries, offsets)
        ]
        if with_ends:
            bos_eos_ids = np.tile(
                [self.library.bos_id(), self.library.eos_id()], len(texts)
            )
            ids = np.insert(ids, offsets.repeat(2)[1:-1], bos_eos_ids)
            offsets = offsets + 2 * np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Return the text of each sequence. Null and out-of-vocabulary ids decode as the unknown piece."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(sequences.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < self._size), ids, self.library.unk_id())
        has_empty_surface = self._is_silent[ids]
        surface_ids = ids.copy()
        non_empty_positions = np.append(np.flatnonzero(~has_empty_surface), len(ids))
        first_non_empty = non_empty_positions[
            np.searchsorted(non_empty_positions, offsets[:-1])
        ]
        surface_ids[first_non_empty[first_non_empty < offsets[1:]]] += self._size

        surfaces = self._surfaces.take(surface_ids)
        data, byte_offsets = to_utf8_buffer(surfaces)
        # A piece with an empty surface form still terminates a run of byte pieces.
        has_split_byte_run = (
            segment_sums(self._is_byte[ids] & np.roll(has_empty_surface, 1), offsets)
            > 0
        )
        texts = []
        for row, (start, end) in enumerate(pairwise(offsets)):
            text = str(
                data[byte_offsets[start] : byte_offsets[end]], "utf-8", "replace"
            )
            if has_split_byte_run[row] or _REPLACEMENT in text:
                text = self._decode_runs(
                    surfaces[start:end].to_pylist(), self._is_byte[ids[start:end]]
                )
            texts.append(text)
        return pa.array(texts, pa.string())

    def _with_bytes(self, words: pa.LargeListArray) -> pa.LargeListArray:
        """Apply byte fallback: replace out-of-vocabulary characters with the ids of their UTF-8 bytes."""
        symbols = words.flatten().to_numpy()
        is_oov = symbols >= self._size
        token_counts = np.ones(len(symbols), np.int64)
        code_points = (symbols[is_oov] - self._size).astype("<u4")
        token_counts[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = symbols.repeat(token_counts)
        ids[is_oov.repeat(token_counts)] = self._byte_ids[
            np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
        ]
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(token_counts)[words.offsets.to_numpy()], ids
        )

    @staticmethod
    def _decode_runs(surfaces: list[bytes], is_byte: np.ndarray) -> str:
        """Decode each run of byte pieces separately, emitting one replacement character per invalid UTF-8 byte."""
        runs = (
            b"".join(surfaces[start:end])
            for start, end in pairwise(find_run_boundaries(is_byte))
        )
        return _STRAY_BYTE.sub(
            _REPLACEMENT, "".join(run.decode(errors="surrogateescape") for run in runs)
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    with_ends: bool = True,
    packed: bool = False,
    check_every: int = CHECK_EVERY,
    text_column: str = "text",
) -> DataFrame:
    """Add ``ids``, the token ids of each text, as an array or, if ``packed``, as little-endian 32-bit integers.

    Does not shuffle. A null text is treated as empty and gets only the BOS and EOS ids added by ``with_ends``. Texts
    and words may be of any length, duplicate rows are each encoded, and empty input gives empty output. Other columns
    are preserved, but an existing ``ids`` is overwritten. The job fails if a sampled row differs from the library's output.
    """

    def encode_batch(codec: SentencePieceCodec, texts: pa.Array) -> Iterator[pa.Array]:
        for text_slice in iter_text_slices(texts, SLICE_BYTES):
            ids = codec.encode(text_slice, with_ends)
            sample = text_slice[::check_every].to_pylist()
            expected = codec.library.encode(
                sample, add_bos=with_ends, add_eos=with_ends, num_threads=1
            )
            _check_matches_library(ids[::check_every], expected)
            yield (
                binary_array(
                    ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
                )
                if packed
                else ids
            )

    return_type = "BINARY" if packed else "ARRAY<INT>"
    return docs.withColumn(
        "ids",
        _make_codec_udf(docs, model_path, encode_batch, return_type)(
            sanitize_text(text_column)
        ),
    )


def decode_pieces(
    rows: DataFrame,
    model_path: str | None = None,
    check_every: int = CHECK_EVERY,
    ids_column: str = "ids",
) -> DataFrame:
    """Add ``decoded``, the text for token ids in either output format of ``encode_pieces``. Does not shuffle.

    Null and empty sequences decode to an empty string. BOS and EOS ids are skipped, and null or out-of-vocabulary ids
    decode as the unknown piece. Rows, other columns and validation are handled as in ``encode_pieces``.
    """

    def decode_batch(
        codec: SentencePieceCodec, sequences: pa.Array
    ) -> Iterator[pa.Array]:
        if is_packed:
            data, offsets = to_utf8_buffer(sequences)
            sequences = pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))
        for start, end in pairwise(
            find_run_boundaries(sequences.offsets.to_numpy()[:-1] // (SLICE_BYTES // 4))
        ):
            texts, processor = codec.decode(sequences[start:end]), codec.library
            sample = (
                ids.values.fill_null(-1).to_numpy()
                for ids in sequences[start:end:check_every]
            )
            sanitized_sample = (
                np.where((ids >= 0) & (ids < len(processor)), ids, processor.unk_id())
                for ids in sample
            )
            _check_matches_library(
                texts[::check_every],
                [processor.decode(ids.tolist()) for ids in sanitized_sample],
            )
            yield texts

    is_packed = rows.select(ids_column).dtypes[0][1] == "binary"
    ids = (
        F.coalesce(ids_column, F.lit(b""))
        if is_packed
        else F.coalesce(ids_column, F.array()).try_cast("ARRAY<INT>")
    )
    return rows.withColumn(
        "decoded", _make_codec_udf(rows, model_path, decode_batch, "STRING")(ids)
    )


def _make_codec_udf(
    frame: DataFrame,
    model_path: str | None,
    batch_fn: Callable[..., Iterator[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    broadcast_model = frame.sparkSession.sparkContext.broadcast(
        tuple(read_piece_model(model_path))
    )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = SentencePieceCodec(SentencePieceModel(*broadcast_model.value))
        for batch in batches:
            yield pa.concat_arrays(list(batch_fn(codec, batch)))

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it in every expression that uses its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def _check_matches_library(actual: pa.Array, expected: list) -> None:
    if not actual.equals(pa.array(expected, actual.type)):
        raise RuntimeError(
            "The sentencepiece library disagrees: the model uses a feature that is not supported."
        )
