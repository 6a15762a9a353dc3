"""Exact token counts for a byte-level BPE tokenizer, using vectorised merges on ragged arrays.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each pass merges the lowest-ranked pair
of every pre-token at once and drops the pre-tokens that have no merges left. The remaining symbols are counted
without building a token sequence per document.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ratemart.llm.corpus import map_texts, sanitize_text
from ratemart.llm.tokens import Characters, RaggedArray, Tokens

_LETTER, _NUMBER, _OTHER, _WHITESPACE = range(4)
# Contraction suffixes that the byte-level pre-tokenizer recognises after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each `text`, matching the `tokenizers` library's counts.

    No tokens are added, truncated or padded, and a special token in the text counts as one token. Null and empty
    texts count as 0. All rows are kept, including duplicates and null ids; existing columns with either name are
    overwritten. There is no shuffle, and the broadcast merge table is bounded by the vocabulary size.
    """
    spark = docs.sparkSession
    broadcast_merges = spark.sparkContext.broadcast(
        MergeTable.from_file(tokenizer_file)
    )
    n_tokens = map_texts(
        spark, lambda texts: pa.array(broadcast_merges.value.count(texts)), "long"
    )
    return docs.withColumns(
        {"n_bytes": F.octet_length(sanitize_text()).cast("long"), "n_tokens": n_tokens}
    )


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: `pairs[r]` has rank r and merges into the symbol `merged[r]`."""

    byte_symbols: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    special_strings: tuple[str, ...]

    @classmethod
    def from_file(cls, path: str) -> MergeTable:
        """Load a plain byte-level BPE `tokenizer.json`. Raise `ValueError` for any other tokenizer type."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int32
        ).T
        return cls(
            byte_symbols=np.array([vocab[char] for char in _byte_alphabet()], np.int32),
            pairs=pd.Index(_pair_keys(left, right)),
            merged=merged.copy(),
            special_strings=tuple(token["content"] for token in config["added_tokens"]),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        segments = [
            self._between_special_strings(text)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        pre_tokens = pre_tokenize(
            [segment for text_segments in segments for segment in text_segments]
        )
        vocab_bytes = RaggedArray.from_strings(pre_tokens.vocabulary)
        counts = self.count_survivors(
            vocab_bytes.with_values(self.byte_symbols[vocab_bytes.values])
        )
        segment_counts = RaggedArray.from_lengths(
            pre_tokens.look_up(counts).reduce(np.add), list(map(len, segments))
        )
        return segment_counts.reduce(np.add) + segment_counts.lengths - 1

    def count_survivors(self, sequences: RaggedArray) -> np.ndarray:
        """Return the number of symbols left in each non-empty sequence after all merges are applied."""
        counts = np.zeros(len(sequences), np.int64)
        active_rows = np.arange(len(sequences))
        ranks = self._ranks_at(sequences, np.arange(len(sequences.values)))
        while len(active_rows):
            ranks[sequences.offsets[1:] - 1] = _NO_MERGE
            lengths = counts[active_rows] = sequences.lengths
            min_ranks = np.minimum.reduceat(ranks, sequences.offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep = target_ranks != _NO_MERGE
            left_idx = _drop_overlapping_merges(
                np.flatnonzero(keep & (ranks == target_ranks))
            )
            keep[left_idx + 1] = False

            keep_idx = np.flatnonzero(keep)
            has_merge = min_ranks != _NO_MERGE
            symbols = sequences.values[keep_idx]
            merged_idx = np.searchsorted(keep_idx, left_idx)
            symbols[merged_idx] = self.merged[ranks[left_idx]]
            sequences = RaggedArray(
                symbols,
                np.searchsorted(
                    keep_idx, sequences.offsets[np.append(has_merge, True)]
                ),
            )
            active_rows = active_rows[has_merge]
            ranks = ranks[keep_idx]
            changed_idx = np.concatenate([merged_idx - 1, merged_idx])
            ranks[changed_idx] = self._ranks_at(sequences, changed_idx)
        return counts

    def _ranks_at(self, sequences: RaggedArray, left_idx: np.ndarray) -> np.ndarray:
        symbols = sequences.values
        ranks = self.pairs.get_indexer(
            _pair_keys(symbols[left_idx], symbols.take(left_idx + 1, mode="clip"))
        )
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)

    def _between_special_strings(self, text: str) -> list[str]:
        delimiters = sorted(
            (token for token in self.special_strings if token in text),
            key=len,
            reverse=True,
        )
        return (
            re.split("|".join(map(re.escape, delimiters)), text)
            if delimiters
            else [text]
        )


def pre_tokenize(texts: list[str]) -> Tokens:
    """Split texts the same way as the byte-level pre-tokenizer.

    A pre-token is a run of letters, of numbers or of other symbols, with an optional leading space; a contraction;
    or a run of whitespace, excluding its last character if more text follows.
    """
    characters = Characters.of(texts)
    code_points = characters.code_points
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    for code_point in pd.unique(code_points).tolist():
        class_lookup[code_point] = _classify_code_point(code_point)
    classes = class_lookup[code_points]

    is_text_start = characters.text_begins()
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _WHITESPACE)
        & (classes[1:] != _WHITESPACE)
        & ~is_text_start[1:-1]
    )
    is_token_start = is_text_start.copy()
    is_token_start[1:-1] |= classes[1:] != classes[:-1]
    is_token_start[last_whitespace] = True
    is_token_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_token_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True
    return characters.cut(is_token_start)


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point by probing `tokenizers`, whose Unicode version differs from other libraries'."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return _WHITESPACE


def _drop_overlapping_merges(left_idx: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of equal symbols, starting from the left."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
    )
    return left_idx[(left_idx - run_start) % 2 == 0]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible Latin-1 maps to itself, the rest to U+0100 and up."""
    fallbacks = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(fallbacks))
        for byte in range(256)
    ]


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefixes or dropout is supported"
        )
