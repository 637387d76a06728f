"""Pack tokenized documents into training sequences with bounded-space online bin packing.

Each partition keeps a bounded number of open windows (bins). A piece goes to the best-fit window, and when none
fits, the fullest is emitted (Csirik and Johnson, "Bounded Space On-Line Bin Packing", 2001). Windows that are
still open at the end are merged across partitions, and only those are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymart.llm.frames import checkpoint
from staymart.llm.memory import releasing_memory
from staymart.llm.text import sanitize_text, iter_text_slices
from staymart.llm.tokenizer import Encoder, build_merge_ranks, read_tokenizer
from staymart.operators.frames import aggregate, project, union_all

ID_TYPE = np.dtype("<u4")
PARTITIONS_PER_MERGE = 8

_PARTITION_SHIFT = 32
_WINDOWS_PER_BATCH = 512
_PIECE_SCHEMA = "start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY, room BIGINT"


class DocumentPiece(NamedTuple):
    """A contiguous slice of a document's token ``ids``, beginning at offset ``start``."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass
class Window:
    """A sequence being packed, where ``room`` is the remaining capacity in tokens."""

    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def take(self, piece: DocumentPiece) -> DocumentPiece:
        """Append as much of ``piece`` as fits and return the remainder."""
        packed_ids = piece.ids[: self.room].copy()
        self.pieces.append(piece._replace(ids=packed_ids))
        self.room -= len(packed_ids)
        return piece._replace(
            start=piece.start + len(packed_ids), ids=piece.ids[len(packed_ids) :]
        )


@dataclass(frozen=True)
class SequencePacker:
    """Packs sequences of ``length`` tokens, keeping at most ``open_windows`` open at a time.

    A document is split if it is longer than a sequence, or to fill a window that would otherwise be
    emitted with more than ``max_padding`` tokens of padding.
    """

    length: int = 2048
    open_windows: int = 64
    max_padding: int = 16

    def pack(self, pieces: Iterable[DocumentPiece]) -> Iterator[Window]:
        """Yield windows as they close, then those still open. Only the latter can exceed ``max_padding``."""
        windows, get_capacity = [], attrgetter("room")
        for piece in pieces:
            while len(piece.ids):
                best_fit_index = bisect_left(windows, len(piece.ids), key=get_capacity)
                if best_fit_index < len(windows):
                    window = windows.pop(best_fit_index)
                elif len(windows) < self.open_windows or len(piece.ids) >= self.length:
                    window = Window(self.length)
                elif (window := windows.pop(0)).room <= self.max_padding:
                    yield window
                    continue
                piece = window.take(piece)
                if window.room:
                    insort(windows, window, key=get_capacity)
                else:
                    yield window
        yield from windows

    def merge(self, pieces: Iterable[DocumentPiece]) -> Iterator[Window]:
        """Repack leftovers longest first, then combine underfilled windows so at most one exceeds ``max_padding``."""
        remaining_pieces = []
        for window in self.pack(sorted(pieces, key=lambda piece: -len(piece.ids))):
            if window.room <= self.max_padding:
                yield window
            else:
                remaining_pieces += window.pieces
        yield from SequencePacker(self.length, 1, self.max_padding).pack(
            remaining_pieces
        )


def pack_documents(
    docs: DataFrame,
    packer: SequencePacker = SequencePacker(),
    tokenizer_path: str | None = None,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and return one row per packed piece.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens, an
    ``offset`` within sequence ``sequence_id``, and token ``ids`` as little-endian unsigned 32-bit integers.
    Every row is a separate document, even if its id is null or duplicated; a null text yields only ``end_id``.
    Other columns are ignored. Which pieces share a sequence depends on the input partitioning.
    Texts are never truncated and span as many sequences as needed. Empty input produces empty output.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_definition, build_merge_ranks(tokenizer_definition))
    )
    texts = docs.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    schema = StructType.fromDDL(
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE_SCHEMA}"
    )
    arrow_schema = to_arrow_schema(schema)
    end_token = np.array([end_id], ID_TYPE)

    def tokenize_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[DocumentPiece]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(*tokenizer_broadcast.value)
            encoded = (
                ids
                for text_slice in iter_text_slices(batch["text"])
                for ids in encoder.encode(text_slice)
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield DocumentPiece(
                    doc_id,
                    len(ids) + 1,
                    0,
                    np.concatenate([ids, end_token], dtype=ID_TYPE),
                )

    @releasing_memory
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() << _PARTITION_SHIFT)
        for window_batch in batched(
            zip(sequence_ids, packer.pack(tokenize_documents(batches))),
            _WINDOWS_PER_BATCH,
        ):
            yield _windows_to_record_batch(window_batch, arrow_schema)

    def merge_leftovers(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pieces = (
            DocumentPiece(
                row["doc_id"],
                row["doc_tokens"],
                row["start"],
                np.frombuffer(row["ids"], ID_TYPE),
            )
            for row in rows.to_pylist()
        )
        # Merged windows are fuller than the leftovers, so there are enough existing sequence ids to reuse.
        merged_windows = zip(
            rows["sequence_id"].unique().to_pylist(), packer.merge(pieces)
        )
        return pa.Table.from_batches(
            [_windows_to_record_batch(merged_windows, arrow_schema)]
        )

    packed_pieces = checkpoint(texts.mapInArrow(pack_partition, schema))
    is_leftover = F.col("room") > packer.max_padding
    merge_group = F.expr(
        f"shiftright(sequence_id, {_PARTITION_SHIFT}) DIV {PARTITIONS_PER_MERGE}"
    )
    merged_pieces = (
        packed_pieces.where(is_leftover)
        .groupBy(merge_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return union_all([packed_pieces.where(~is_leftover), merged_pieces]).drop("room")


def assemble_sequences(
    pieces: DataFrame, length: int = SequencePacker.length, pad_id: int = 0
) -> DataFrame:
    """Return one training row per ``sequence_id``, with ``n_tokens``, ``doc_ids``, their ``offsets`` and all ``ids``.

    The ids are padded to ``length``, unless the token count is a power of two, which batches well without padding.
    """
    sorted_pieces = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    sequences = aggregate(
        pieces, ["sequence_id"], n_tokens="sum(length)", parts=sorted_pieces
    )
    padded_bytes = (
        f"int({ID_TYPE.itemsize} * if(bit_count(n_tokens) = 1, n_tokens, {length:d}))"
    )
    concatenated_ids = (
        "aggregate(parts.ids, X'', (before, next) -> concat(before, next))"
    )
    padded_ids = f"rpad({concatenated_ids}, {padded_bytes}, X'{np.array(pad_id, ID_TYPE).tobytes().hex()}')"
    return project(
        sequences,
        "sequence_id",
        "n_tokens",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
        ids=padded_ids,
    )


def _windows_to_record_batch(
    windows: Iterable[tuple[int, Window]], schema: pa.Schema
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for doc_id, doc_tokens, start, ids in window.pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                    window.room,
                )
            )
            offset += len(ids)
    return pa.record_batch(
        [
            pa.array(values, data_type)
            for values, data_type in zip(zip(*rows), schema.types)
        ],
        schema,
    )
