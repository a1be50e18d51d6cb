"""Find license notices by an exact set-similarity join of text blocks with templates (Xiao et al., 2008).

A *token* is a word bigram. A block matches a template if it contains enough of the template's distinct tokens.
Both sides sort their tokens by ascending corpus frequency. The first token shared by a matching pair must then
fall within a short prefix of each list (prefix filter) and be followed by enough tokens in both (positional
filter). Only candidate pairs that pass these filters are verified, and the filters produce no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    posexplode,
    size,
    sort_array,
    struct,
)

from chaintally.llm import arrays
from chaintally.llm.frames import KEY, keyed, utf8
from chaintally.llm.license_templates import PHRASES, TEMPLATES, Template
from chaintally.llm.texts import TextBatch, iter_text_chunks
from chaintally.scratch import ScratchTables

# Limit on the total word count of all templates, because they are sent to every task.
MAX_TEMPLATE_WORDS = 500_000

# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_PARSED_TEXT_SCHEMA = """n_words long, places array<struct<word: long, label: string>>,
    blocks array<struct<start: long, end: long, tokens: array<int>>>"""
_PREFILTER_BITS = 20


def _normalize_texts(texts: Sequence[bytes]) -> TextBatch:
    return TextBatch([text.translate(_NORMALIZATION_TABLE) for text in texts])


def _hash_words(template: Template) -> np.ndarray:
    return _normalize_texts([template.text.encode()]).word_hashes


def _hash_bigrams(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes[:-1] * arrays.GOLDEN_RATIO_64 + word_hashes[1:]


def _build_struct_lists(
    parent_indices: np.ndarray, num_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build `num_lists` lists of structs. Items must be sorted by the index of their parent list."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


@dataclass(frozen=True)
class LicenseScanConfig:
    """License scan settings. A block matches a template if it has at least the `containment` fraction of its tokens.

    Blocks have `block_words` words and overlap by half, so any passage of half that length fits entirely in
    one block. `templates` must not be longer, so split full licenses into sentences. `phrases` must match
    word for word.
    """

    templates: Sequence[Template] = TEMPLATES
    phrases: Sequence[Template] = PHRASES
    containment: float = 0.8
    block_words: int = 128

    def __post_init__(self) -> None:
        lengths = [len(_hash_words(template)) for template in self.templates]
        if not 0 < self.containment <= 1 or self.block_words % 2:
            raise ValueError(
                "the containment must lie above 0 and at most at 1, and blocks need an even length"
            )
        if not lengths or not all(
            2 <= length <= self.block_words // 2 for length in lengths
        ):
            raise ValueError(
                f"there must be templates, each of 2 to {self.block_words // 2} words"
            )
        if sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates have over {MAX_TEMPLATE_WORDS} words; scan for them in several runs"
            )
        if not self.phrases or not all(len(words) for words in self.phrase_words):
            raise ValueError("there must be phrases, each with a word")

    @cached_property
    def phrase_words(self) -> list[np.ndarray]:
        """The hashes of each phrase's words."""
        return [_hash_words(phrase) for phrase in self.phrases]

    @cached_property
    def template_tokens(self) -> list[np.ndarray]:
        """The hashes of each template's distinct tokens."""
        return [
            np.unique(_hash_bigrams(_hash_words(template)))
            for template in self.templates
        ]

    @cached_property
    def vocabulary(self) -> np.ndarray:
        """The sorted hashes of all template tokens, indexed by token id. Out-of-vocabulary tokens cannot match."""
        return np.unique(np.concatenate(self.template_tokens))

    def overlap_needed(self, num_tokens: int) -> int:
        """Return the minimum number of tokens a block must share with a template of `num_tokens` tokens."""
        return math.ceil(Fraction(str(self.containment)) * num_tokens)


class _TextParser:
    """Extracts each text's word count, phrase positions, and blocks with enough tokens to match a template."""

    def __init__(self, config: LicenseScanConfig):
        self._phrases = config.phrase_words
        self._vocabulary = config.vocabulary
        self._labels = pa.array(phrase.label for phrase in config.phrases)
        self._block_words = config.block_words
        self._fewest_tokens = config.overlap_needed(
            min(map(len, config.template_tokens))
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the leading bits of the vocabulary hashes, which lets most tokens skip the binary search."""
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self._vocabulary >> (64 - _PREFILTER_BITS)] = True
        return prefilter

    def read(self, column: pa.Array) -> pa.Array:
        """Parse each text into a struct matching `_PARSED_TEXT_SCHEMA`."""
        batches = []
        for _, chunk in iter_text_chunks(column):
            texts = _normalize_texts(chunk)
            parsed_columns = [
                np.diff(texts.words.bounds),
                self._places(texts),
                self._blocks(texts),
            ]
            batches.append(
                pa.record_batch(parsed_columns, ["n_words", "places", "blocks"])
            )
        return pa.concat_batches(batches).to_struct_array()

    def _places(self, texts: TextBatch) -> pa.Array:
        words = texts.words
        hashes = texts.word_hashes
        encoded_matches = []
        for phrase_id, phrase in enumerate(self._phrases):
            starts = np.flatnonzero(hashes == phrase[0])
            starts = starts[
                starts + len(phrase) <= words.bounds[words.text[starts] + 1]
            ]
            is_match = (hashes[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                axis=1
            )
            encoded_matches.append(starts[is_match] * len(self._phrases) + phrase_id)
        starts, phrase_ids = np.divmod(
            np.sort(np.concatenate(encoded_matches)), len(self._phrases)
        )
        text_ids = words.text[starts]
        return _build_struct_lists(
            text_ids,
            len(texts),
            word=starts - words.bounds[text_ids],
            label=self._labels.take(phrase_ids),
        )

    def _known_tokens(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and token id of each in-vocabulary token."""
        bigrams = _hash_bigrams(texts.word_hashes)
        text_ids = texts.words.text
        positions = np.flatnonzero(self._sieve[bigrams >> (64 - _PREFILTER_BITS)])
        token_ids = np.searchsorted(self._vocabulary, bigrams[positions])
        is_known = (
            self._vocabulary.take(token_ids, mode="clip") == bigrams[positions]
        ) & (text_ids[positions] == text_ids[positions + 1])
        return positions[is_known], token_ids[is_known]

    def _blocks(self, texts: TextBatch) -> pa.Array:
        words = texts.words
        stride = self._block_words // 2
        vocab_size = len(self._vocabulary)
        positions, token_ids = self._known_tokens(texts)
        # Blocks are keyed by start position. A token is in the most recent block, and usually in the previous one too.
        text_starts = words.bounds[words.text[positions]]
        block_starts = positions - (positions - text_starts) % stride
        in_overlap = (block_starts > text_starts) & (
            positions + 1 < block_starts + stride
        )
        encoded_pairs = np.concatenate(
            [
                block_starts * vocab_size + token_ids,
                (block_starts[in_overlap] - stride) * vocab_size
                + token_ids[in_overlap],
            ]
        )
        block_ids, token_ids = np.divmod(np.unique(encoded_pairs), vocab_size)
        first_words, counts = np.unique(block_ids, return_counts=True)
        has_min_tokens = counts >= self._fewest_tokens
        token_ids = token_ids[np.repeat(has_min_tokens, counts)]
        first_words = first_words[has_min_tokens]
        counts = counts[has_min_tokens]
        text_ids = words.text[first_words]
        last_words = (
            np.minimum(first_words + self._block_words, words.bounds[text_ids + 1]) - 1
        )
        starts = words.starts[first_words] - texts.bounds[text_ids]
        ends = words.ends[last_words] - texts.bounds[text_ids]
        tokens = pa.ListArray.from_arrays(
            arrays.offsets(counts), token_ids.astype(np.int32)
        )
        return _build_struct_lists(
            text_ids, len(texts), start=starts, end=ends, tokens=tokens
        )


def _rank_tokens_by_frequency(blocks: DataFrame, vocab_size: int) -> np.ndarray:
    """Rank tokens by ascending block frequency. Collects at most one count per vocabulary token to the driver."""
    token_counts = (
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[token_counts["token"].to_numpy()] = token_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)


def _build_prefix_index(config: LicenseScanConfig, ranks: np.ndarray) -> pa.Table:
    """Build an index with one row for each token that can be the first a template shares with a matching block."""
    rows = []
    for template_id, (template, hashes) in enumerate(
        zip(config.templates, config.template_tokens, strict=True)
    ):
        token_ranks = np.sort(ranks[np.searchsorted(config.vocabulary, hashes)])
        min_overlap = config.overlap_needed(len(token_ranks))
        template_fields = {
            "label": template.label,
            "template": template_id,
            "wanted": token_ranks,
            "needed": min_overlap,
        }
        rows += [
            template_fields | {"token": token}
            for token in token_ranks[: len(token_ranks) - min_overlap + 1]
        ]
    return pa.Table.from_pylist(rows)


def _find_matching_blocks(blocks: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Return one row for each (block, template) pair that meets the containment threshold."""
    ranks = _rank_tokens_by_frequency(blocks, len(config.vocabulary))

    def map_to_ranks(tokens: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(tokens.offsets, ranks[tokens.values.to_numpy()])

    prefix_index = broadcast(
        blocks.sparkSession.createDataFrame(_build_prefix_index(config, ranks))
    )
    min_overlap = config.overlap_needed(min(map(len, config.template_tokens)))
    prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    length_filter = size("tokens") >= col("needed")
    positional_filter = size("tokens") - col("position") >= col("needed")
    return (
        blocks.withColumn(
            "tokens", sort_array(arrow_udf(map_to_ranks, "array<int>")("tokens"))
        )
        .select("*", posexplode(prefix).alias("position", "token"))
        .join(prefix_index, "token")
        .filter(length_filter & positional_filter)
        .withColumn("shared", array_intersect("tokens", "wanted"))
        .filter("size(shared) >= needed AND array_min(shared) = token")
        .withColumn("containment", size("shared") / size("wanted"))
    )


def scan_licenses(
    documents: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Return one row of license findings per document. Texts are read once, in full, and never shuffled.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased; words are
    compared by 64-bit hashes. The output columns are `doc_id`, `n_words`, `places` (phrase matches, with
    the zero-based `word` position and `label`), `matches` (block matches, with the byte range `start` to
    `end`, `label`, `template` index and `containment`), the sorted `labels` from both, and `score`: 1 if
    a phrase matches, otherwise the highest containment of any match, or 0 if there is none. A notice in
    the overlap of two blocks matches in both.

    The containment threshold is inclusive, and token frequency ties are broken by hash. A null text is
    treated as empty and has no findings. Null ids are treated like any other id, and duplicate input rows
    produce duplicate output rows. Empty input returns no rows, and extra columns are ignored.
    """
    parser = _TextParser(config)

    def parse_texts(texts: pa.Array) -> pa.Array:
        return parser.read(texts)

    parsed_text = arrow_udf(parse_texts, _PARSED_TEXT_SCHEMA)(utf8("row.text")).alias(
        "reading"
    )
    match_struct = struct("start", "end", "label", "template", "containment")
    with ScratchTables(documents.sparkSession) as scratch:
        parsed_docs = scratch.store(
            keyed(documents).select(*KEY, "row.doc_id", parsed_text)
        )
        matched_blocks = _find_matching_blocks(
            parsed_docs.select(*KEY, inline("reading.blocks")), config
        )
        matches = scratch.store(
            matched_blocks.groupBy(*KEY).agg(
                sort_array(collect_set(match_struct)).alias("matches")
            )
        )
        findings = parsed_docs.join(matches, KEY, "left").select(
            "doc_id",
            "reading.n_words",
            "reading.places",
            coalesce("matches", array()).alias("matches"),
        )
        labels_expr = "sort_array(array_union(places.label, matches.label)) AS labels"
        score_expr = "IF(size(places) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score"
        return scratch.result(findings.selectExpr("*", labels_expr, score_expr))
