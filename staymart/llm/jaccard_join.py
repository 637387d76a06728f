"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Sets are bucketed into bands by size, and only blocks in equal or adjacent bands form a tile. Within a tile, hashed
bitmaps give an upper bound on each overlap, and only the pairs that pass are intersected as sorted arrays.

Prefix filtering skips tiles whose blocks share no prefix shingle, as they cannot contain a link (Chaudhuri et al.,
2006). This keeps the number of tiles from growing quadratically with the corpus. Prefixes are extended beyond the
minimum length, so a text that only quotes a passage shares too few prefix shingles to become a candidate
(Wang et al., 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymart.llm.arrays import (
    lengths_to_offsets,
    find_run_boundaries,
    mix_bits,
    shingle_hashes,
    sorted_sets,
)
from staymart.llm.candidates import BLOCK_ITEMS, CandidatePairs
from staymart.llm.frames import (
    checkpoint,
    prefilter_by_key,
    unwrap_original_columns,
    wrap_original_columns,
)
from staymart.llm.memory import releasing_memory
from staymart.llm.overlap import SortedSets
from staymart.llm.postings import find_shared_postings, build_text_postings
from staymart.llm.text import (
    WORD_CHARACTER,
    fingerprint,
    sanitize_text,
    split_words,
    iter_text_slices,
)
from staymart.llm.tiles import with_component_stats
from staymart.llm.union_find import with_component_leaders
from staymart.operators.frames import aggregate, extend, project, union_all
from staymart.operators.joins import lookup_join
from staymart.operators.ranking import first_per_key

# Frequent shingles are counted in a hash table with this many slots, one slice of texts at a time.
_HASH_SLOTS = 1 << 22
_SHINGLE_STATS_BYTES = 8 << 20
_COMMON_IN_SLICE = 3

# A prefix is extended by one shingle per this many shingles in its set.
_EXTRA_EVERY = 10


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over distinct shingles of ``width`` words, with a match threshold of ``percent``.

    ASCII letters are lowercased first, and a text with fewer than ``width`` words is a single shingle. Shingles are
    represented as 64-bit hashes.
    """

    width: int = 5
    percent: int = 80

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted set of shingle hashes for each text.

        The top byte of a hash decreases with shingle length, so longer shingles, which are rarer, sort first.
        """
        words = split_words(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        shingles, counts = shingle_hashes(hashes[words.ids], words.counts, self.width)

        offsets = lengths_to_offsets(
            pc.binary_length(words.vocabulary).to_numpy()[words.ids]
        )
        starts = np.arange(len(shingles)) + np.repeat(
            lengths_to_offsets(words.counts - counts)[:-1], counts
        )
        lengths = (
            offsets[starts + np.repeat(np.minimum(words.counts, self.width), counts)]
            - offsets[starts]
        )
        return sorted_sets(
            (255 - lengths.clip(max=255)).astype(np.uint64) << 56 | shingles >> 8,
            counts,
        )

    def prefixes(
        self, texts: pa.Array, frequencies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefixes of the texts and the length of each.

        A prefix holds a text's rarest shingles: one more than a similar text can be missing, plus the extension.
        """
        prefixes = []
        for shingles in self.sets(texts):
            rarest_first = np.argsort(
                frequencies[shingles & (_HASH_SLOTS - 1)], kind="stable"
            )
            length = (
                len(shingles) * (100 - self.percent) // 100
                + 1
                + len(shingles) // _EXTRA_EVERY
            )
            prefixes.append(shingles[rarest_first[:length]])
        return mix_bits(np.concatenate(prefixes)), np.array(
            [len(prefix) for prefix in prefixes]
        )

    def least_shared(self, size_column: str) -> str:
        """Return a SQL expression for the minimum prefix overlap required with even the smallest similar set."""
        return f"1 + ({size_column} * {self.percent} DIV 100) DIV {_EXTRA_EVERY}"

    def band(self, size_column: str) -> str:
        """Return a SQL expression for a set's size band.

        Bands are slightly wider than the size ratio of similar sets, so rounding cannot put them two bands apart.
        """
        return f"floor(log({100 / self.percent + 0.001}, {size_column}))"

    def links(
        self, texts: pa.Array, lower: range, upper: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all similar pairs in a tile."""
        sets = SortedSets(self.sets(texts))
        for idx in lower:
            matches = sets.similar(
                idx, np.arange(max(upper.start, idx + 1), upper.stop), self.percent
            )
            yield np.full(len(matches), idx), matches


def jaccard_join(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_items: int = BLOCK_ITEMS,
    count_links: bool = True,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (number of directly linked rows) and ``component_id`` (smallest reachable id).

    Counting links compares all pairs in a near-duplicate cluster. With ``count_links=False``, ``n_links`` is omitted
    and the same components are found in time linear in the cluster size.

    Identical texts, including duplicate rows, are compared once and count as links of each other. Texts are never
    truncated; a text that is null or has no words has no shingles and is never linked. Links depend only on the text,
    so rows with the same id may be in different components. ``component_id`` is null only if every id in the component
    is null. Other columns pass through, unless their names collide with the added ones. Empty input gives empty output.
    """
    rows, nodes, candidates = _prepare_candidates(
        docs, similarity, id_column, text_column, block_items
    )
    result_exprs = {"n_shingles": "coalesce(size, 0)"}
    if count_links:
        nodes, result_exprs["n_links"] = (
            with_component_stats(nodes, candidates.count_links(similarity.links)),
            "coalesce(n_links, 0)",
        )
    else:
        nodes = with_component_leaders(nodes, candidates.connect(similarity.links))
    annotated = extend(
        lookup_join(rows, checkpoint(nodes), ["node"]),
        **result_exprs,
        component_id="coalesce(leader.id, id)",
    )
    return unwrap_original_columns(annotated, *result_exprs, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``jaccard_join`` component. Rows without words are kept.

    Links are not counted, so the cost of a large near-duplicate cluster is linear in its size rather than quadratic.
    """
    rows, nodes, candidates = _prepare_candidates(
        docs, similarity, id_column, text_column, BLOCK_ITEMS
    )
    nodes = with_component_leaders(nodes, candidates.connect(similarity.links))
    distinct_rows = first_per_key(
        rows.where("node IS NOT NULL"), ["node"], "id NULLS LAST"
    )
    representatives = distinct_rows.join(
        nodes.where("node <> leader.node"), "node", "left_anti"
    )
    return unwrap_original_columns(
        union_all([representatives, rows.where("node IS NULL")])
    )


def _prepare_candidates(
    docs: DataFrame,
    similarity: ShingleSimilarity,
    id_column: str,
    text_column: str,
    block_items: int,
) -> tuple[DataFrame, DataFrame, CandidatePairs]:
    """Return the rows with their text's ``node``, the nodes with their size and smallest id, and candidate pairs."""
    node = F.when(F.col(text_column).rlike(WORD_CHARACTER), fingerprint(text_column))
    rows = wrap_original_columns(
        docs, id=F.col(id_column), node=node, payload=sanitize_text(text_column)
    )
    texts = rows.where(F.col("original")[text_column].rlike(WORD_CHARACTER)).drop(
        "original"
    )

    sizes, frequencies = _compute_shingle_stats(texts, similarity)
    leader_expr = "struct(min(id) IS NULL AS unnamed, min(id) AS id, node)"
    nodes = checkpoint(
        aggregate(
            sizes, ["node"], leader=leader_expr, copies="count(*)", size="max(size)"
        )
    )
    prefix_percent = 100 - similarity.percent + 100 // _EXTRA_EVERY
    [expected_postings] = nodes.selectExpr(
        f"sum(copies * (size * {prefix_percent} DIV 100 + 1))"
    ).first()

    item_expr = "xxhash64(node)"
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(frequencies)

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        return build_text_postings(
            batch, lambda chunk: similarity.prefixes(chunk, broadcast_frequencies.value)
        )

    postings = find_shared_postings(
        project(texts, "payload", item=item_expr),
        build_postings,
        expected_postings or 0,
    )
    items = extend(nodes.drop("leader"), item=item_expr, band=similarity.band("size"))
    shared_counts = aggregate(postings, ["item"], shared="count(*)").join(items, "item")
    eligible = checkpoint(
        shared_counts.where(f"shared >= {similarity.least_shared('size')}")
    )
    postings = checkpoint(postings.join(eligible, "item", "left_semi"))
    return (
        rows.drop("payload"),
        nodes,
        CandidatePairs(
            postings, eligible, prefilter_by_key(texts, eligible, "node"), block_items
        ),
    )


def _compute_shingle_stats(
    texts: DataFrame, similarity: ShingleSimilarity
) -> tuple[DataFrame, np.ndarray]:
    """Compute each text's shingle set ``size`` and the approximate log frequency of each hash slot in one pass.

    Any fixed shingle order gives the same links. Sorting frequent shingles last keeps boilerplate out of prefixes.
    """

    @releasing_memory
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in iter_text_slices(batch["payload"], _SHINGLE_STATS_BYTES):
                sets = [
                    shingles
                    for subchunk in iter_text_slices(chunk)
                    for shingles in similarity.sets(subchunk)
                ]
                shingles = np.sort(np.concatenate(sets))
                bounds = find_run_boundaries(shingles)
                frequent_runs = np.flatnonzero(np.diff(bounds) >= _COMMON_IN_SLICE)
                slots = (shingles[bounds[frequent_runs]] & (_HASH_SLOTS - 1)).astype(
                    np.int32
                )
                slot_counts = pa.StructArray.from_arrays(
                    [slots, np.diff(bounds)[frequent_runs]], ["slot", "texts"]
                )
                # Attach the slice's counts to its first row only.
                counts_by_row = pa.ListArray.from_arrays(
                    [0] + [len(slot_counts)] * len(chunk), slot_counts
                )
                rows = batch.slice(offset, len(chunk)).select(["id", "node"])
                yield rows.append_column(
                    "size", pa.array(map(len, sets))
                ).append_column("tally", counts_by_row)
                offset += len(chunk)

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, node BINARY, size BIGINT, tally ARRAY<STRUCT<slot INT, texts BIGINT>>"
    stats = checkpoint(texts.mapInArrow(count_shingles, schema))
    log_counts = aggregate(
        stats.selectExpr("inline(tally)"), ["slot"], level="tinyint(log2(sum(texts)))"
    ).toArrow()
    frequencies = np.zeros(_HASH_SLOTS, np.int8)
    frequencies[log_counts["slot"].to_numpy()] = log_counts["level"].to_numpy()
    return stats.drop("tally"), frequencies
