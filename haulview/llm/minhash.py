"""Shingle sets, circulant MinHash signatures, and exact comparison of small groups of sets.

Standard MinHash needs one permutation per signature coordinate. Circulant MinHash (Li and Li,
2022) needs only two: the first permutes the input set, and the second is reused for every
coordinate, circularly shifted by one more position each time.
"""

import itertools
import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from haulview.llm.arrays import (
    combine_hashes,
    list_sums,
    mix64,
    offsets_from_parent_indices,
    offsets_from_lengths,
    parent_indices_from_offsets,
    concat_ranges,
    find_run_offsets,
)
from haulview.llm.words import Words, window_hashes

# Shingles are hashed into this many positions, which is also the size of each permutation.
NUM_POSITIONS = 2**20

# Chunk sizes that bound memory use for very long texts and for very many shared shingles.
_SHINGLES_PER_STEP = 1024
_COLUMNS_PER_STEP = 1024


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, as 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build shingles of ``width`` lowercased words. A shorter non-empty text is one shingle."""
        words = Words.split(texts, lower=True)
        # Zero-pad short texts so that each yields one window.
        padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
        starts = offsets_from_lengths(padded_counts)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()

        sizes = np.maximum(padded_counts - width + 1, 0)
        hashes = window_hashes(padded_hashes, width)[concat_ranges(starts[:-1], sizes)]
        for start, stop in itertools.pairwise(offsets_from_lengths(sizes).tolist()):
            hashes[start:stop].sort()
        text_indices = parent_indices_from_offsets(offsets_from_lengths(sizes))
        distinct = find_run_offsets(hashes, text_indices)[:-1]
        return cls(
            hashes[distinct],
            offsets_from_parent_indices(text_indices[distinct], len(texts)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def part(self, start: int, stop: int) -> Self:
        """Return the slice of sets in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return type(self)(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> np.ndarray:
        """Return a fingerprint of each set as two 64-bit integers."""
        sums = [
            list_sums(hashes, self.offsets)
            for hashes in (self.hashes, mix64(self.hashes))
        ]
        return np.stack(sums, axis=1)

    def overlaps(self) -> np.ndarray:
        """Return the matrix of exact pairwise intersection sizes.

        Computed as a product of incidence matrices. Shingles that occur in exactly the same sets
        are merged into one weighted column, so near duplicates need few columns.
        """
        order = np.argsort(self.hashes)
        set_indices = parent_indices_from_offsets(self.offsets)[order]
        run_offsets = find_run_offsets(self.hashes[order])
        doc_freqs = np.diff(run_offsets)
        shared_shingles = np.flatnonzero(doc_freqs > 1)
        membership_hashes = list_sums(mix64(set_indices), run_offsets)[shared_shingles]
        _, first_indices, weights = np.unique(
            membership_hashes, return_index=True, return_counts=True
        )

        overlaps = np.zeros((len(self.sizes), len(self.sizes)))
        for start in range(0, len(first_indices), _COLUMNS_PER_STEP):
            chunk = slice(start, start + _COLUMNS_PER_STEP)
            columns = shared_shingles[first_indices[chunk]]
            incidence = np.zeros((len(overlaps), len(columns)))
            rows = set_indices[concat_ranges(run_offsets[columns], doc_freqs[columns])]
            incidence[
                rows,
                parent_indices_from_offsets(offsets_from_lengths(doc_freqs[columns])),
            ] = 1
            overlaps += (incidence * weights[chunk]) @ incidence.T
        np.fill_diagonal(overlaps, self.sizes)
        return overlaps.astype(np.int64)


class CirculantMinHash:
    """Computes signatures whose fraction of matching coordinates estimates Jaccard similarity."""

    def __init__(self, length: int, seed: int = 0, places: int = NUM_POSITIONS):
        rng = np.random.default_rng(seed)
        self.scatter = rng.permutation(places).astype(np.int32)
        self.circle = rng.permutation(places).astype(np.int32)
        # Row p holds the permuted value of position p for each shift, contiguous in memory.
        self._shifted = sliding_window_view(
            np.resize(self.circle, places + length - 1), length
        )

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature per set: the minimum permuted shingle value for each shift."""
        num_positions, length = self._shifted.shape
        positions = self.scatter.take(
            (sets.hashes % num_positions).view(np.int64)
        ).astype(np.int64)
        signatures = np.full((len(sets.sizes), length), num_positions, np.int32)
        for row, (start, stop) in zip(
            signatures, itertools.pairwise(sets.offsets), strict=True
        ):
            for offset in range(start, stop, _SHINGLES_PER_STEP):
                values = self._shifted[
                    positions[offset : min(stop, offset + _SHINGLES_PER_STEP)]
                ]
                np.minimum(row, values.min(axis=0), out=row)
        return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band's index and coordinates into a key. Bands use strided coordinates."""
    keys = np.arange(num_bands)
    for coordinates in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = combine_hashes(keys, coordinates)
    return keys.view(np.int64)


def bands_needed(
    similarity: float, band_size: int, min_matches: int, max_miss_prob: float
) -> int:
    """Return the minimum number of bands with a false negative rate of at most ``max_miss_prob``.

    A pair with the given similarity is missed if fewer than ``min_matches`` of its bands match.
    """
    match_prob = similarity**band_size

    def miss_probability(num_bands: int) -> float:
        match_counts = range(min_matches)
        return sum(
            math.comb(num_bands, k)
            * match_prob**k
            * (1 - match_prob) ** (num_bands - k)
            for k in match_counts
        )

    return next(
        num_bands
        for num_bands in itertools.count(min_matches)
        if miss_probability(num_bands) <= max_miss_prob
    )
