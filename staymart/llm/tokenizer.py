"""Byte-level BPE tokenization that encodes each distinct word only once per slice of texts.

A pre-token never spans the boundary between a non-whitespace character and the whitespace after it, and
tokenization after that boundary is independent of the preceding text. Texts can therefore be split at these
boundaries without changing any token.
"""

import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from staymart.llm.arrays import lengths_to_offsets
from staymart.llm.text import binary_array, is_space, to_utf8_buffer

DEFAULT_FILE = "byte_bpe_50k.json"

# Larger slices contain more repeated words, so deduplication saves more work.
SLICE_BYTES = 16 << 20

# The byte-level pre-tokenizer's split pattern, without its rule for whitespace runs.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)

# One space followed by a short run of Latin, Greek or Cyrillic, where all regex engines agree on character classes.
_TIKTOKEN_WORD_PATTERN = r"\A [!-~\x{A1}-\x{52F}]{1,100}\z"

_WORDS_PER_CALL = 512
_UNICODE_SPACES = [
    chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
]


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a ``tokenizers`` file and return its JSON. Defaults to ``DEFAULT_FILE`` in ``TOKENIZER_DIR``.

    Raises ``ValueError`` if the tokenizer does not support splitting texts at word boundaries.
    """
    config = json.loads(
        Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE).read_bytes()
    )
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    has_simple_added_tokens = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    preserves_text = not config["normalizer"] and not pre_tokenizer.get(
        "add_prefix_space"
    )
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_standard_bpe = model.get("type") == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    if not (
        has_simple_added_tokens and is_byte_level and preserves_text and is_standard_bpe
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, prefix space or dropout is supported."
        )
    if not model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet()):
        raise ValueError("The vocabulary lacks a token for some byte.")
    return json.dumps(config | {"truncation": None, "padding": None})


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (with leading whitespace), each occurrence's word index, and per-text offsets."""
    data, offsets = to_utf8_buffer(texts)
    is_whitespace = is_space(data)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]
    # Never split a whitespace run, even if it starts with a non-ASCII whitespace character.
    after_non_ascii = np.flatnonzero(boundaries[1:] & (data >= 0x80)) + 1
    prev_bytes = sum(
        data.take(after_non_ascii - 1 - lag, mode="clip").astype(np.int32) << 8 * lag
        for lag in range(3)
    )
    space_codes = [int.from_bytes(encoded) for encoded in _UNICODE_SPACES]
    boundaries[
        after_non_ascii[
            np.isin(prev_bytes, space_codes) | np.isin(prev_bytes & 0xFFFF, space_codes)
        ]
    ] = False
    boundaries[offsets] = True

    boundaries = np.flatnonzero(boundaries)
    words = binary_array(data, boundaries).dictionary_encode()
    return (
        words.dictionary.cast(pa.string()),
        words.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        token
        for token in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(token)) == 1
    )


def build_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Convert the vocabulary to ``tiktoken`` ranks, or return None if identical token ids cannot be guaranteed.

    The ids are identical if they follow the merge order and every token encodes to itself: any two adjacent tokens
    that concatenate to a vocabulary token are then exactly the pair in its merge rule.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = json.loads(tokenizer_json)["model"]
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != sorted(set(merge_ids)) or len(
        find_single_token_strings(tokenizer)
    ) < len(model["vocab"]):
        return None
    # The byte-level alphabet maps printable bytes to themselves and all other bytes to code points from 256 up.
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    unicode_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
    }


class Encoder:
    """Encodes texts to token ids without adding special tokens.

    Given ``ranks`` from ``build_merge_ranks``, eligible words go through ``tiktoken``, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Disable the word cache: it outlives the model, so every task would leak one in its worker.
        self._tokenizer.model._resize_cache(0)
        self._by_rank = ranks and tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._specials = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        byte_lengths = {
            token_id: len(token)
            for token, token_id in (ranks or self._tokenizer.get_vocab()).items()
        }
        byte_lengths |= {
            token_id: len(content.encode())
            for token_id, content in self._specials.items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int32)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words, word_indices, offsets = pretokenize(texts)
        use_tiktoken = self._is_ordinary(words)
        order = np.argsort(~use_tiktoken, kind="stable")
        words = words.take(order)
        n_tiktoken_words = use_tiktoken.sum()

        ids = [np.empty(0, np.uint32)]
        if n_tiktoken_words:
            ids.append(
                self._by_rank.encode_to_numpy(
                    str(to_utf8_buffer(words[:n_tiktoken_words])[0], "utf-8")
                )
            )
        for word_batch in batched(
            words[n_tiktoken_words:].to_pylist(), _WORDS_PER_CALL
        ):
            [encoding] = self._tokenizer.encode_batch_fast(
                [word_batch], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(ids)

        # Tokens cover their words byte for byte, so cumulative byte lengths locate each word's first token.
        word_starts = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_utf8_buffer(words)[1]
        )
        ids_per_word = pa.ListArray.from_arrays(word_starts, ids).take(
            np.argsort(order)[word_indices]
        )
        return np.split(
            ids_per_word.flatten().to_numpy(),
            ids_per_word.offsets.to_numpy()[offsets[1:-1]],
        )

    def _is_ordinary(self, words: pa.Array) -> np.ndarray:
        is_eligible = pc.and_(
            pc.match_substring_regex(words, _TIKTOKEN_WORD_PATTERN),
            self._by_rank is not None,
        )
        for special_token in self._specials.values():
            is_eligible = pc.and_not(
                is_eligible, pc.match_substring(words, special_token)
            )
        return is_eligible.to_numpy(zero_copy_only=False)
