"""Small test corpora and brute-force reference implementations of the operators.

All generated text is synthetic, built from random syllables.
"""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa

SYLLABLES = "ba ke li mo nu pra ste tri vo wü xé zan dor fel gim hol".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    " two  words\n",
    "nul\x00byte here",
    "no break   em　 wide\u0085 \u0085  next",
    "ÉCOLE École école 😀😀 漢字かな",
    "it's we'll they'RE 'd '' 12,345.6",
    "a<|endoftext|>b <|endoftext|> <|endoftext|><|endoftext|>  <|endoftext",
    "dos\r\ndos\r\ndos",
]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def frame(spark, rows: Sequence[tuple], partitions: int = 3, **columns: pa.DataType):
    """Create a repartitioned DataFrame from rows. The schema is ``(doc_id, text)`` unless ``columns`` is given."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def brute_force_links(
    items: Sequence, is_linked: Callable
) -> tuple[list[int], list[int]]:
    """Compare all pairs and return each item's link count and the lowest index in its connected component."""
    neighbours = [[] for _ in items]
    for i, j in combinations(range(len(items)), 2):
        if is_linked(items[i], items[j]):
            neighbours[i].append(j)
            neighbours[j].append(i)
    component_ids = [None] * len(items)
    for start in range(len(items)):
        stack = [start]
        while stack:
            if component_ids[node := stack.pop()] is None:
                component_ids[node] = start
                stack += neighbours[node]
    return list(map(len, neighbours)), component_ids


def shingles(symbols: Sequence, width: int) -> set[tuple]:
    return {
        tuple(symbols[start : start + width])
        for start in range(max(len(symbols) - width + 1, 1))
        if symbols
    }


def are_similar(one: set, other: set, percent: int = 80) -> bool:
    return bool(one and other) and 100 * len(one & other) >= percent * len(one | other)
