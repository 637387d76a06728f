"""Generate candidate pairs by blocking on shared keys, and build the tiles (block pairs) that compare them.

Each item is assigned to its most frequent key (``home``), so a group of similar items occupies few blocks no matter
how many keys it shares. A home key with too many items for one block is salted into several. Small home keys with
the same frequent neighbour share blocks; otherwise that neighbour's items would be shuffled to a separate tile for
each of them.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from staymart.llm.frames import checkpoint
from staymart.llm.tiles import TileComparator, compare_tiles
from staymart.llm.union_find import union_find
from staymart.operators.frames import aggregate, extend, project, union_all
from staymart.operators.joins import lookup_join, semi_join

# Target number of items per block. A block holds fewer if their total size reaches BLOCK_SIZE.
BLOCK_ITEMS = 256
BLOCK_SIZE = 1 << 18

# A home key that spans more blocks than this is treated as a hot key.
HOT_KEY_BLOCKS = 4

# Blocks with the same non-zero ``joined`` are known to be connected.
_CAN_LINK_CONDITION = (
    "abs(band - other_band) <= 1 AND (joined = 0 OR joined <> other_joined)"
)


@dataclass(frozen=True)
class CandidatePairs:
    """The pairs of items that share a key and lie in equal or adjacent bands.

    ``postings`` has ``key`` and ``item``. ``items`` has ``item``, ``node``, ``copies``, ``size`` and ``band``.
    ``payloads`` has ``node`` and ``payload``, and may contain duplicate rows.
    """

    postings: DataFrame
    items: DataFrame
    payloads: DataFrame
    block_items: int = BLOCK_ITEMS

    def count_links(self, comparator: TileComparator) -> DataFrame:
        """Run ``compare_tiles`` with every candidate pair in exactly one tile."""
        members, key_blocks = self._blocks(joined="0L")
        return compare_tiles(
            self._with_payloads(members),
            _build_block_pairs(members, key_blocks),
            comparator,
        )

    def connect(self, comparator: TileComparator) -> DataFrame:
        """Return edges spanning the components of ``count_links``, at linear cost for large near-duplicate clusters.

        The first pass compares each block of a hot key with only two earlier blocks, which merges most of the cluster
        into one component. The second pass compares the skipped candidate pairs, except those within such a component.
        """
        members, key_blocks = self._blocks(joined="0L")
        member_payloads = checkpoint(self._with_payloads(members))
        hot_members = members.where(f"salt >= {HOT_KEY_BLOCKS}")
        hot_pairs = extend(
            hot_members,
            earlier=f"explode(array({_block_id_expr('salt DIV 2')}, {_block_id_expr('salt DIV 3')}))",
        )
        hot_pairs = project(
            hot_pairs,
            lower_block="least(block, earlier)",
            upper_block="greatest(block, earlier)",
        ).distinct()
        regular_pairs = _build_block_pairs(
            members, key_blocks.where(f"salt < {HOT_KEY_BLOCKS}")
        )
        links = compare_tiles(
            member_payloads, union_all([regular_pairs, hot_pairs]), comparator
        )
        if hot_members.isEmpty():
            return links

        roots = checkpoint(union_find(links))
        large_components = aggregate(roots, ["root"], held="count(*)").where(
            f"held > {HOT_KEY_BLOCKS}"
        )
        remaining = replace(
            self,
            postings=checkpoint(
                semi_join(
                    self.postings,
                    key_blocks.where(f"salt >= {HOT_KEY_BLOCKS}"),
                    ["key"],
                )
            ),
            items=self.items.join(
                semi_join(roots, large_components, ["root"]), "node", "left"
            ),
        )
        members, key_blocks = remaining._blocks(
            joined="if(root IS NULL, 0, xxhash64(root))"
        )
        member_payloads = members.join(
            member_payloads.select("node", "payload"), "node"
        )
        return union_all(
            [
                roots,
                compare_tiles(
                    member_payloads, _build_block_pairs(members, key_blocks), comparator
                ),
            ]
        )

    def _blocks(self, joined: str) -> tuple[DataFrame, DataFrame]:
        """Assign a ``block`` to each item with postings. Return those items and the key-to-block mapping."""
        frequency_rank = (
            "shiftleft(ceil(log2(count(*))), 57) | shiftrightunsigned(key, 7)"
        )
        ranked = lookup_join(
            self.postings,
            aggregate(self.postings, ["key"], rank=frequency_rank),
            ["key"],
        )
        ranked = checkpoint(
            project(ranked, "item", "rank", home="max(rank) OVER (PARTITION BY item)")
        )
        assigned = extend(self.items, joined=joined).join(
            ranked.select("item", "home").distinct(), "item"
        )

        home_cols = ["home", "band", "joined"]
        area_cols = ["area", "band", "joined"]
        loads = aggregate(
            assigned,
            home_cols,
            load=f"sum(greatest(size / {BLOCK_SIZE}, 1 / {self.block_items:d}))",
        )
        neighbours = aggregate(
            ranked, ["rank"], neighbour="max(home)"
        ).withColumnRenamed("rank", "home")
        areas = extend(
            loads.join(neighbours, "home"), area="if(load > 0.5, home, ~neighbour)"
        )
        areas = lookup_join(
            areas, aggregate(areas, area_cols, salts="ceil(sum(load))"), area_cols
        )
        salted = extend(
            lookup_join(assigned, areas, home_cols),
            salt="pmod(xxhash64(if(area = home, item, home)), salts)",
        )
        members = checkpoint(
            project(
                salted,
                "item",
                "node",
                "copies",
                "salt",
                *area_cols,
                block=_block_id_expr("salt"),
            )
        )
        key_blocks = self.postings.join(members, "item").select(
            "key", "block", "salt", "band", "joined"
        )
        return members, checkpoint(key_blocks.distinct())

    def _with_payloads(self, members: DataFrame) -> DataFrame:
        node_blocks = members.select("node", "block", "copies")
        return lookup_join(
            self.payloads.select("node", "payload"), node_blocks, ["node"], "inner"
        ).dropDuplicates(["node"])


def _block_id_expr(salt_expr: str) -> str:
    return f"xxhash64(area, band, joined, {salt_expr})"


def _build_block_pairs(members: DataFrame, key_blocks: DataFrame) -> DataFrame:
    """Pair each block with itself and with blocks that share a key, keeping only pairs that may yield a new link."""
    # Match (band, joined) groups first, so block pairs within an already connected cluster are never generated.
    groups = project(
        key_blocks, "key", other_band="band", other_joined="joined"
    ).distinct()
    linkable = key_blocks.join(groups, "key").where(_CAN_LINK_CONDITION)
    linkable = project(
        linkable, "key", lower_block="block", band="other_band", joined="other_joined"
    )
    cross_pairs = linkable.join(key_blocks, ["key", "band", "joined"]).where(
        "lower_block < block"
    )
    self_pairs = aggregate(
        members.where("joined = 0"), ["block"], held="count(*)"
    ).where("held > 1")
    pairs = union_all([cross_pairs, extend(self_pairs, lower_block="block")])
    return project(pairs, "lower_block", upper_block="block").distinct()
