"""Whole texts as Arrow arrays, for the work that operators do inside a task.

Throughout this package a word is a run of characters other than ASCII white space, and a null text is empty.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from staymart.llm.arrays import lengths_to_offsets, find_run_boundaries, segment_sums

WORD_CHARACTER = r"[^\x20\x09-\x0D]"

SLICE_BYTES = 2 << 20


def sanitize_text(text: Column | str) -> Column:
    """The text as tasks see it: never null, and with malformed bytes replaced."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def fingerprint(text: Column | str) -> Column:
    """Sixteen bytes that stand for a text in joins and groupings."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``size`` bytes, so that working arrays stay small whatever the batch."""
    texts = texts.cast(pa.large_string())
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    for start, end in pairwise(find_run_boundaries(starts // size)):
        yield texts[start:end]


def map_texts(
    text: Column | str,
    measure: Callable[[pa.Array], pa.Array | np.ndarray],
    returns: str,
    size: int = SLICE_BYTES,
) -> Column:
    """A column with one value per text, which ``measure`` computes for a slice of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        measured = map(measure, iter_text_slices(texts, size))
        return pa.concat_arrays(
            [
                part if isinstance(part, pa.Array) else pa.array(part)
                for part in measured
            ]
        )

    return F.arrow_udf(apply, returns)(sanitize_text(text))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between the texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts end to end, and the offsets between the texts."""
    wide = str(to_utf8_buffer(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of a contiguous array between byte ``offsets`` as binary values, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffer(texts)
    space = is_space(data)
    after_break = np.concatenate([[True], space])
    after_break[offsets] = True
    return segment_sums(after_break[:-1] & ~space, offsets)


def word_count(text: Column | str) -> Column:
    return map_texts(text, count_words, "BIGINT")


class TokenizedWords(NamedTuple):
    """Every word of some texts in order, as an index into their vocabulary and the index of its text."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedWords:
    split = pc.ascii_split_whitespace(texts)
    encoded = split.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    # White space at either end of a text leaves an empty string.
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[ids] > 0
    owners = pc.list_parent_indices(split).to_numpy()[is_word]
    return TokenizedWords(
        encoded.dictionary,
        ids[is_word],
        owners,
        np.bincount(owners, minlength=len(texts)),
    )
