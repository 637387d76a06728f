"""Exact token counting with a fast path for single-token strings.

A vocabulary string does not necessarily encode to one token, because the BPE merge order may split it differently.
Each vocabulary string is therefore encoded on its own once, before the job runs. Pre-tokens verified to be a
single token are counted by lookup, and only the rest go through BPE merging.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from staymart.llm.arrays import segment_sums
from staymart.llm.text import sanitize_text, iter_text_slices, to_utf8_buffer
from staymart.llm.tokenizer import (
    SLICE_BYTES,
    pretokenize,
    build_merge_ranks,
    read_tokenizer,
    find_single_token_strings,
)

# Simple words can skip the pre-tokenizer: the letters and any leading space form one pre-token, and a leading
# newline or trailing punctuation mark is a single byte and therefore one token.
_PUNCTUATION = ".,;:!?"
_SIMPLE_WORD_PATTERN = rf"\A[ \n][A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]{{1,100}}[{_PUNCTUATION}]?\z"


class TokenCounter:
    """Counts tokens exactly as the tokenizer would, using ``whole``, its set of verified single-token strings.

    Simple words are looked up with vectorized Arrow operations. Given ``ranks`` from ``build_merge_ranks``, those that
    are not a single token are encoded in one ``tiktoken`` call. All other words fall back to the tokenizer itself.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        whole: frozenset[str],
        ranks: dict[bytes, int] | None = None,
    ):
        self._specials = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._around_specials = re.compile(
            "|".join(map(re.escape, reversed(self._specials))) or "(?!)"
        ).split
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = whole
        decode = decoders.ByteLevel().decode
        self._whole_texts = pa.array([decode([token]) for token in whole], pa.string())
        self._by_rank = None
        if ranks:
            self._by_rank = tiktoken.Encoding(
                "plain",
                pat_str="\n| ?[^ \n]+",
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._opens_word = np.zeros(max(ranks.values()) + 1, bool)
            self._opens_word[
                [rank for token, rank in ranks.items() if token[0] in b" \n"]
            ] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        words, word_indices, offsets = pretokenize(texts)
        is_simple = pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
        for special_token in self._specials:
            is_simple = pc.and_not(is_simple, pc.match_substring(words, special_token))
        is_simple = np.asarray(is_simple)
        counts = np.empty(len(words), np.int32)
        counts[is_simple] = self._count_plain(words.filter(is_simple))
        counts[~is_simple] = self._count_each(words.filter(~is_simple))
        return segment_sums(counts[word_indices], offsets)

    def _count_plain(self, words: pa.Array) -> np.ndarray:
        stripped = pc.ascii_rtrim(words, _PUNCTUATION)
        encoded = stripped.dictionary_encode()
        needs_merge = ~np.asarray(
            pc.is_in(pc.ascii_ltrim(encoded.dictionary, "\n"), self._whole_texts)
        )
        counts = 1 + np.asarray(pc.starts_with(encoded.dictionary, "\n"))
        if needs_merge.any():
            count_fn = self._count_by_rank if self._by_rank else self._count_each
            counts[needs_merge] = count_fn(encoded.dictionary.filter(needs_merge))
        return counts[encoded.indices.to_numpy()] + np.asarray(
            pc.not_equal(words, stripped)
        )

    def _count_by_rank(self, words: pa.Array) -> np.ndarray:
        """Count tokens per word in one call. Only a word's first token starts with whitespace, marking the boundary."""
        ids = self._by_rank.encode_to_numpy(str(to_utf8_buffer(words)[0], "utf-8"))
        return np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))

    def _count_each(self, words: pa.Array) -> np.ndarray:
        return np.fromiter(
            map(self._count_word, words.to_numpy(zero_copy_only=False)),
            np.int32,
            len(words),
        )

    def _count_word(self, word: str) -> int:
        parts = self._around_specials(word)
        count = len(parts) - 1
        for part in parts:
            for pre_token, _ in self._pre_tokenize(part):
                count += 1 if pre_token in self._whole else len(self._merge(pre_token))
        return count


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, text_column: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each text. Requires no shuffle.

    No special tokens are added, but one that appears literally in a text counts as that token. Null texts have
    zero tokens, and duplicate rows are each counted. Other columns pass through, and an existing ``n_tokens`` is
    overwritten. Texts are never truncated, and empty input produces empty output.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    single_tokens = find_single_token_strings(Tokenizer.from_str(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, single_tokens, build_merge_ranks(tokenizer_json))
    )

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        serialized_tokenizer, *lookup_tables = tokenizer_broadcast.value
        counter = TokenCounter(Tokenizer.from_str(serialized_tokenizer), *lookup_tables)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        counter.count(chunk)
                        for chunk in iter_text_slices(texts, SLICE_BYTES)
                    ]
                )
            )

    return docs.withColumn(
        "n_tokens", F.arrow_udf(count_batches, "BIGINT")(sanitize_text(text_column))
    )
