"""Vectorised tokenization of text batches into flat arrays with offsets. These helpers run on executors."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2**21

_SPACE, _LETTER, _IDEOGRAPH, _MARK = range(4)
# Kana and Han, which are written without spaces.
_IDEOGRAPH_BLOCKS = (
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x32400),
)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        return cls.from_lengths(
            pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def from_strings(cls, strings: pa.LargeStringArray) -> RaggedArray:
        """Build one row of UTF-8 bytes per string. The input must not be a sliced array."""
        lengths = pc.binary_length(strings).to_numpy()
        return cls.from_lengths(
            np.frombuffer(strings.buffers()[2], np.uint8, lengths.sum()), lengths
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def row_numbers(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def filter(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each row to a single value, or 0 if the row is empty."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), self.values.dtype)
        result[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return result

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        rows = self.with_values(self.values.copy())
        for row in rows:
            row.sort()
        is_first = np.ones(len(rows.values) + 1, bool)
        is_first[1:-1] = rows.values[1:] != rows.values[:-1]
        is_first[rows.offsets] = True
        return rows.filter(is_first[:-1])


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens: one row of `ids` per text, indexing a `vocabulary` of distinct raw tokens."""

    vocabulary: pa.Array
    ids: RaggedArray

    @property
    def lower_vocabulary(self) -> pa.Array:
        return pc.utf8_lower(self.vocabulary)

    def look_up(self, table: np.ndarray) -> RaggedArray:
        """Map each token to its entry in a lookup table indexed by token id."""
        return self.ids.with_values(table[self.ids.values])


@dataclass(frozen=True)
class Characters:
    """Concatenated texts, stored as both code points and UTF-8. `offsets` are measured in characters."""

    code_points: np.ndarray
    utf8: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Characters:
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        return cls(code_points, joined.encode(), np.cumsum([0, *map(len, texts)]))

    def text_begins(self) -> np.ndarray:
        """Return a mask of text start positions, with one entry per character plus an end sentinel."""
        is_text_start = np.zeros(len(self.code_points) + 1, bool)
        is_text_start[self.offsets] = True
        return is_text_start

    def cut(
        self, is_token_start: np.ndarray, wanted: np.ndarray | None = None
    ) -> Tokens:
        """Split at each token start, optionally keeping only tokens whose first character is set in `wanted`."""
        is_start_byte = np.frombuffer(self.utf8 + b" ", np.uint8) & 0xC0 != 0x80
        is_start_byte[is_start_byte.copy()] = is_token_start
        starts = np.flatnonzero(is_token_start[:-1])
        tokens = pa.LargeStringArray.from_buffers(
            len(starts),
            pa.py_buffer(np.flatnonzero(is_start_byte)),
            pa.py_buffer(self.utf8),
        )
        if wanted is not None:
            keep = wanted[starts]
            tokens = tokens.filter(pa.array(keep))
            starts = starts[keep]
        encoded = tokens.dictionary_encode()
        return Tokens(
            encoded.dictionary,
            RaggedArray(
                encoded.indices.to_numpy(), np.searchsorted(starts, self.offsets)
            ),
        )


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch between texts into slices of about `SLICE_BYTES` to bound memory. Nulls become empty strings."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    return (
        texts[start:end]
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


def tokenize(texts: pa.Array, marks: bool = True) -> Tokens:
    """Split texts into words: runs of letters and digits, or single ideographs.

    If `marks` is true, newlines and all remaining visible characters also become individual tokens.
    """
    characters = Characters.of(texts.to_numpy(zero_copy_only=False))
    classes = _character_kinds()[characters.code_points]
    is_token_start = characters.text_begins()
    is_token_start[1:-1] |= (classes[1:] != classes[:-1]) | (classes[1:] > _LETTER)
    return characters.cut(
        is_token_start,
        wanted=(
            classes != _SPACE
            if marks
            else (classes == _LETTER) | (classes == _IDEOGRAPH)
        ),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ngrams(hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash the n-gram starting at each token. N-grams are truncated at the end of a row."""
    combined = hashes.values.copy()
    ends, lengths = hashes.offsets[1:], hashes.lengths
    for shift in range(1, n):
        shifted = np.roll(hashes.values, -shift)
        for end_offset in range(1, shift + 1):
            shifted[ends[lengths >= end_offset] - end_offset] = 0
        combined = combined * 0x9E3779B97F4A7C15 + shifted
    return hashes.with_values(mix64(combined))


@cache
def _character_kinds() -> np.ndarray:
    class_by_category = {
        "L": _LETTER,
        "M": _LETTER,
        "N": _LETTER,
        "P": _MARK,
        "S": _MARK,
        "Z": _SPACE,
        "C": _SPACE,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.array(
        [class_by_category[category[0]] for category in categories], np.uint8
    )
    for start, end in _IDEOGRAPH_BLOCKS:
        classes[start:end] = _IDEOGRAPH
    classes[ord("\n")] = _MARK
    return classes
