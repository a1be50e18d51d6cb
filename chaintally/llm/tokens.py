"""A tokenizer shared across Spark tasks through broadcast variables."""

from __future__ import annotations

import json
import os
from typing import Any

import numpy as np
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Printable bytes map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_LONG_RUN_CHARS = 2048


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    """Return whether the tokenizer is byte-level BPE with no extra options and token ids increasing in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return False
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return merged_ids == sorted(set(merged_ids))


def _build_tiktoken_encoding(config: dict[str, Any]) -> tiktoken.Encoding:
    """Convert the vocabulary to a `tiktoken` encoding, which produces the same ids about five times as fast."""
    non_printable_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    to_latin1 = {0x100 + index: byte for index, byte in enumerate(non_printable_bytes)}
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(to_latin1).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _has_long_run(text: str) -> bool:
    """Check for runs of thousands of characters without a word boundary, on which `tiktoken` is slow or fails."""
    block_ends = range(_LONG_RUN_CHARS, len(text) + 1, _LONG_RUN_CHARS)
    return any(
        len(text[end - _LONG_RUN_CHARS : end].split(None, 1)) < 2 for end in block_ends
    )


class Tokenizer:
    """A tokenizer loaded once from a `tokenizers` JSON file and broadcast. Its size scales with the vocabulary.

    `path` defaults to `DEFAULT_TOKENIZER_FILE` in the directory set by the TOKENIZER_DIR environment variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        hf_tokenizer = tokenizers.Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        config = json.loads(hf_tokenizer.to_str())
        tiktoken_encoding = (
            _build_tiktoken_encoding(config) if _is_plain_byte_level(config) else None
        )
        self._general = spark.sparkContext.broadcast(hf_tokenizer)
        self._fast = spark.sparkContext.broadcast(tiktoken_encoding)

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids without adding special tokens."""
        if self._fast.value is None or _has_long_run(text):
            return np.array(
                self._general.value.encode(text, add_special_tokens=False).ids,
                np.uint32,
            )
        return self._fast.value.encode_to_numpy(text, allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including special tokens."""
        if self._fast.value is None:
            return self._general.value.decode(ids.tolist(), skip_special_tokens=False)
        return self._fast.value.decode(ids.tolist())
