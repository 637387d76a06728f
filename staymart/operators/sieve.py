"""Pre-filter a large table against a batch of keys without shuffling it.

The keys populate a Bloom filter of bounded size, which every task holds. It has no false negatives, and its few
false positives are removed by the exact join that follows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymart.operators.frames import aggregate, project, union_all
from staymart.sources.scratch import materialize

# Gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4

# Maximum filter size in 64-bit words. Past this limit, the false positive rate rises instead.
MAX_WORDS = 1 << 20


def bloom_filter_condition(df: DataFrame, keys: DataFrame, key_count: int) -> Column:
    """Return a predicate true for all ``df`` rows that match a row of ``keys`` (null-safe), plus a few false positives."""
    word_count = min(key_count // KEYS_PER_WORD + 1, MAX_WORDS)
    dtypes = dict(df.dtypes)
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"int(shiftrightunsigned({key_hash}, 24) % {word_count:d})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )

    typed_keys = project(
        keys,
        **{
            column: f"try_cast({column} AS {dtypes[column]})" for column in keys.columns
        },
    )
    zero_words = project(
        keys.sparkSession.range(0, word_count, 1, 1), word="int(id)", bits="0L"
    )
    words = aggregate(
        union_all([zero_words, project(typed_keys, word=word_index, bits=bit_mask)]),
        ["word"],
        bits="bit_or(bits)",
    )
    bloom_filter = materialize(
        aggregate(words, [], words="sort_array(collect_list(struct(word, bits))).bits")
    )
    return (
        F.bitwise_not(F.get(bloom_filter.scalar(), F.expr(word_index))).bitwiseAND(
            F.expr(bit_mask)
        )
        == 0
    )
