"""Corpus-wide exact and near-duplicate line removal with MinHash LSH.

Each line gets a MinHash signature of its character shingles. Lines that match on an LSH band are grouped
into tiles and verified by exact Jaccard similarity. Union-find merges the matching pairs into connected
components, and the first line of each component is kept.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.arrays import GOLDEN_RATIO_64, mix_bits, shingle_hashes, sorted_sets
from staymart.llm.candidates import BLOCK_ITEMS, CandidatePairs
from staymart.llm.frames import (
    checkpoint,
    sieve,
    prefilter_by_key,
    unwrap_original_columns,
    wrap_original_columns,
)
from staymart.llm.overlap import SortedSets
from staymart.llm.postings import find_shared_postings, build_text_postings
from staymart.llm.text import WORD_CHARACTER, fingerprint, to_utf8_buffer
from staymart.llm.union_find import with_component_leaders
from staymart.operators.frames import aggregate, extend, project, union_all
from staymart.operators.joins import null_safe_join, lookup_join

# A bin stores the probe number in its high bits and the hash in its low bits, so min() picks the earliest probe.
_HASH_BITS = 24
_EMPTY_BIN = np.uint32(0xFFFFFFFF)
_PROBE_STAGES = (range(1, 4), range(4, 16), range(16, 64))

# Sized so that a slice fits in the CPU cache at eight bytes per character.
_SLICE_BYTES = 1 << 16
_SMALL_PAIR_BYTES = 1500


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose shingles of ``width`` code points have a Jaccard similarity of at least ``percent``.

    A pair with similarity s becomes a candidate with probability ``1 - (1 - s ** rows) ** bands``: by default
    0.9996 at the threshold. Shorter shingles would make unrelated paragraphs collide in a large corpus.
    """

    width: int = 8
    percent: int = 80
    bands: int = 20
    rows: int = 5

    def shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, _ = to_utf8_buffer(lines)
        code_points = np.frombuffer(
            str(data, "utf-8").encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        return shingle_hashes(
            code_points + 1, pc.utf8_length(lines).to_numpy(), self.width
        )

    def signatures(self, lines: pa.Array) -> np.ndarray:
        """Compute one-permutation MinHash with optimal densification (Shrivastava, 2017), one column per line.

        Each shingle is hashed to one bin, which keeps the minimum hash. An empty bin probes other bins, in the
        same order for all lines, and copies the first non-empty one.
        """
        num_bins = self.bands * self.rows
        hashes, counts = self.shingles(lines)
        flat_indices = (((hashes >> 32) * num_bins >> 32) * len(lines)).view(
            np.int64
        ) + np.repeat(np.arange(len(lines)), counts)
        min_hashes = np.full((num_bins, len(lines)), _EMPTY_BIN)
        np.minimum.at(
            min_hashes.reshape(-1),
            flat_indices,
            hashes.astype(np.uint32) >> (32 - _HASH_BITS),
        )

        signatures = min_hashes.copy()
        for probes in _PROBE_STAGES:
            sparse_lines = np.flatnonzero(signatures.max(axis=0) == _EMPTY_BIN)
            probe_bins = (
                mix_bits(
                    np.arange(
                        probes.start * num_bins, probes.stop * num_bins, dtype=np.uint64
                    )
                )
                % num_bins
            )
            probe_values = min_hashes.take(sparse_lines, axis=1)[
                probe_bins.reshape(-1, num_bins)
            ]
            probe_values |= np.array(probes, np.uint32)[:, None, None] << _HASH_BITS
            signatures[:, sparse_lines] = np.minimum(
                signatures.take(sparse_lines, axis=1), probe_values.min(axis=0)
            )
        return signatures

    def band_keys(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hash each non-empty band of each line to an LSH key. Return the keys and the key count per line."""
        bands = self.signatures(lines).reshape(self.rows, self.bands, -1)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None]
        for row in bands:
            keys = keys * GOLDEN_RATIO_64 + row
        is_filled = bands.min(axis=0).T != _EMPTY_BIN
        return mix_bits(keys.T[is_filled]), is_filled.sum(axis=1)

    def postings(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build postings in which odd keys map LSH bands to distinct lines and even keys map lines to occurrences."""
        band_postings = build_text_postings(batch, self.band_keys, _SLICE_BYTES)
        band_postings[:, 0] |= 1
        return np.concatenate(
            [band_postings, np.column_stack([batch["item"], batch["occurrence"]])]
        )

    def links(
        self, lines: pa.Array, left_range: range, right_range: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs in a tile that pass the exact Jaccard check, skipping pairs that are already connected."""
        if len(lines) == 2 and lines.nbytes < _SMALL_PAIR_BYTES:
            # Fast path: most tiles are one short pair, where Python sets give the same result without the array setup.
            left_shingles, right_shingles = map(self._shingle_set, lines.to_pylist())
            overlap = len(left_shingles & right_shingles)
            if 100 * overlap >= self.percent * (
                len(left_shingles) + len(right_shingles) - overlap
            ):
                yield np.array([0]), np.array([1])
            return
        shingle_sets = SortedSets(sorted_sets(*self.shingles(lines)))
        component_ids = np.arange(len(lines))
        for index in left_range:
            start = max(right_range.start, index + 1)
            matches = shingle_sets.similar(
                index,
                start + np.flatnonzero(component_ids[start:] != component_ids[index]),
                self.percent,
            )
            if len(matches):
                is_merged = np.zeros(len(lines), bool)
                is_merged[component_ids[matches]] = True
                component_ids[is_merged[component_ids]] = component_ids[index]
                yield np.full(len(matches), index), matches

    def _shingle_set(self, line: str) -> set[str]:
        return {
            line[start : start + self.width]
            for start in range(max(len(line) - self.width, 0) + 1)
        }


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Remove duplicate lines, adding the original count ``n_lines`` and the zero-based indices ``removed_lines``.

    Lines are split on ``\\n`` and compared without normalization. Each component keeps its first line, ordered by
    document id, then line number; null ids sort last and different texts with the same id are ordered by hash.
    Lines with no words are always kept, a null text stays null with 0 lines, and a text with every line removed
    becomes empty. Rows with the same id and text count as one document and get the same result. Other columns
    pass through, unless their names collide with the two added columns.
    Texts are never truncated, and empty input produces empty output.
    """
    keyed_docs = wrap_original_columns(
        docs,
        id=F.col(id_column),
        text=F.col(text_column),
        text_hash=F.xxhash64(text_column),
    )
    candidate_lines, postings = _find_candidate_lines(keyed_docs, similarity)
    nodes = checkpoint(
        aggregate(
            candidate_lines,
            ["node", "item"],
            leader="min(place)",
            copies="count(*)",
            size="max(size)",
        )
    )
    candidate_pairs = CandidatePairs(
        postings, extend(nodes.drop("leader"), band="0"), candidate_lines, block_items
    )
    leaders = with_component_leaders(
        nodes.select("node", "leader"), candidate_pairs.connect(similarity.links)
    )

    duplicates = (
        lookup_join(candidate_lines, leaders, ["node"], "inner")
        .where("NOT place <=> leader")
        .select("place.*")
    )
    removals = checkpoint(
        aggregate(
            duplicates,
            ["id", "text_hash"],
            removed_lines="sort_array(collect_set(line_no))",
        )
    )
    # Prefilter so that only documents that may have lines to remove are shuffled for the join.
    rows = keyed_docs.drop("text")
    may_have_duplicates = sieve(removals, "xxhash64(id, text_hash)")
    affected_docs = null_safe_join(
        rows.where(may_have_duplicates), removals, ["id", "text_hash"], "left"
    )
    return _remove_duplicate_lines(
        union_all([affected_docs, rows.where(~may_have_duplicates)]), text_column
    )


def _find_candidate_lines(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return all occurrences of lines that repeat or share an LSH band, and the postings of the shared bands."""
    lines = docs.select(
        "id",
        "text_hash",
        F.posexplode(F.split("text", "\n")).alias("line_no", "payload"),
    )
    # Checking the first character short-circuits the regex for nearly every line.
    has_word = (F.ascii("payload") > ord(" ")) | F.col("payload").rlike(WORD_CHARACTER)
    lines = extend(lines.where(has_word), item="xxhash64(payload) & -2")
    [line_count] = docs.selectExpr(
        r"coalesce(sum(1 + octet_length(text) - octet_length(replace(text, '\n'))), 0)"
    ).first()

    occurrences = project(
        lines, "item", "payload", occurrence="xxhash64(id, text_hash, line_no)"
    )
    shared_postings = find_shared_postings(
        occurrences, similarity.postings, line_count * (similarity.bands + 1)
    )
    candidate_keys = checkpoint(
        project(shared_postings, item="if(key % 2 = 0, key, item)").distinct()
    )
    candidate_lines = project(
        lookup_join(
            prefilter_by_key(lines, candidate_keys, "item"),
            candidate_keys,
            ["item"],
            "left_semi",
        ),
        "item",
        "payload",
        place="struct(id IS NULL AS unnamed, id, text_hash, line_no)",
        size="octet_length(payload)",
    )
    return checkpoint(
        candidate_lines.withColumn("node", fingerprint("payload"))
    ), shared_postings.where("key % 2 <> 0")


def _remove_duplicate_lines(docs: DataFrame, text_column: str) -> DataFrame:
    text = F.col("original")[text_column]
    split_docs = docs.withColumn("lines", F.split(text, "\n"))
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed_lines), line_no -> lines[line_no])"
    )
    cleaned_text = F.when(F.isnull("removed_lines"), text).otherwise(
        F.array_join(retained_lines, "\n")
    )
    cleaned_docs = split_docs.withColumn(
        "original", F.col("original").withField(text_column, cleaned_text)
    )
    result = extend(
        cleaned_docs,
        n_lines="bigint(coalesce(array_size(lines), 0))",
        removed_lines="coalesce(removed_lines, array())",
    )
    return unwrap_original_columns(result, "n_lines", "removed_lines")
