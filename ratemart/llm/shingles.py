"""Sets of word shingles and their sketches. These helpers run inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from ratemart.llm.tokens import RaggedArray, hash_ngrams, hash_strings, mix64, tokenize

_MAX_MATRIX_CELLS = 2**22


def shingle_sets(texts: pa.Array, words: int = 5) -> RaggedArray:
    """The distinct 64-bit hashes of each text's runs of `words` words, without case and punctuation.

    A shorter text has one shingle of all its words, and a text without words has none.
    """
    tokens = tokenize(texts, marks=False)
    runs = hash_ngrams(tokens.look_up(hash_strings(tokens.lower_vocabulary)), words)
    complete = np.ones(len(runs.values), bool)
    for back in range(1, words):
        complete[runs.offsets[1:][runs.lengths > back] - back] = False
    return runs.filter(complete).distinct()


def min_hashes(sets: RaggedArray, count: int) -> np.ndarray:
    """`count` 32-bit values per set. Two sets agree in each with a probability equal to their Jaccard similarity."""
    elements = sets.values.astype(np.uint32)
    minima = np.empty((len(sets), count), np.uint32)
    for column, multiplier in enumerate(
        mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ):
        elements *= multiplier
        minima[:, column] = sets.with_values(elements).reduce(np.minimum)
    return minima


def intersection_sizes(
    sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """The exact overlap of every set in `left` with every other set in `right`, as products of incidence matrices."""
    codes = pd.factorize(sets.values)[0]
    is_shared = np.bincount(codes) > 1
    entries = is_shared[codes]
    rows = sets.row_numbers[entries]
    columns = (np.cumsum(is_shared) - 1)[codes[entries]]

    sizes = np.zeros((len(left), len(right)))
    shared = int(is_shared.sum())
    width = max(1, _MAX_MATRIX_CELLS // len(sets))
    for first in range(0, shared, width):
        inside = (columns >= first) & (columns < first + width)
        incidence = np.zeros((len(sets), min(width, shared - first)), np.float32)
        incidence[rows[inside], columns[inside] - first] = 1
        sizes += incidence[left] @ incidence[right].T
    return sizes


def component_roots(linked: np.ndarray) -> np.ndarray:
    """For each node of a small symmetric adjacency matrix, the lowest node that it is connected with."""
    roots = np.arange(len(linked), dtype=np.int32)
    while True:
        lowest = np.where(linked, roots, roots[:, None]).min(axis=1)
        if (lowest == roots).all():
            return roots
        np.minimum.at(lowest, roots, lowest.copy())
        roots = lowest[lowest]
