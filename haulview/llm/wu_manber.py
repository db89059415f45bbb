"""Word-level multi-pattern matching (Wu and Manber, 1994).

A cursor reads the last block of words in a pattern-length window. The shift table gives how far the
window can advance before that block aligns with any pattern, so most words are skipped. Where the
shift is zero, the block's hash bucket lists the patterns that end in it. Candidates whose prefix
block also matches are verified against the text word by word.
"""

import numpy as np
import pyarrow.compute as pc

from haulview.llm.arrays import combine_hashes, concat_ranges, find_run_offsets
from haulview.llm.words import Words, leading_bytes

# Each cursor scans this many words. Cursors advance together so NumPy can vectorize the scan.
WORDS_PER_CURSOR = 128

_MAX_BLOCK_WORDS = 3
_SLOTS_PER_BLOCK = 16

# Bounds the memory used to verify candidates, regardless of how many patterns share a bucket.
_COMPARISONS_PER_STEP = 2**18


class WuManber:
    """A matcher for patterns of ``length`` words, which begin at indices ``starts`` in ``words``.

    Identical patterns are deduplicated before searching.
    """

    def __init__(self, words: Words, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(_MAX_BLOCK_WORDS, (length + 1) // 2)
        self._spellings = words.spellings()
        word_ids = self._spellings.dictionary_encode().indices.to_numpy()
        columns = [word_ids[starts + offset] for offset in range(length)]
        order = np.lexsort(columns)
        self._twins = starts[order]
        self._twin_offsets = find_run_offsets(*(column[order] for column in columns))
        self._starts = self._twins[self._twin_offsets[:-1]]

        max_shift = length - self._block + 1
        n_blocks = min(len(starts) * max_shift, len(words.starts))
        self._shifts = np.full(
            _SLOTS_PER_BLOCK * n_blocks, max_shift, np.min_scalar_type(max_shift)
        )
        ends = self._starts + length - 1
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(words, ends - shift)] = shift

        keys = self._keys(words, ends)
        self._by_key = np.argsort(keys)
        self._sorted_keys = keys[self._by_key]

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern ID of each match contained in a single text."""
        ends = self._unshiftable(words)
        starts = ends - self.length + 1
        in_same_text = words.text_of(starts) == words.text_of(ends)
        starts = starts[in_same_text]
        keys = self._keys(words, ends[in_same_text])
        bucket_starts = np.searchsorted(self._sorted_keys, keys)
        counts = np.searchsorted(self._sorted_keys, keys, side="right") - bucket_starts

        matches = [np.empty((2, 0), np.int64)]
        tokens = words.spellings()
        chunk_offsets = find_run_offsets(np.cumsum(counts) // _COMPARISONS_PER_STEP)
        for chunk in map(slice, chunk_offsets[:-1], chunk_offsets[1:]):
            positions = np.repeat(starts[chunk], counts[chunk])
            pattern_ids = self._by_key[
                concat_ranges(bucket_starts[chunk], counts[chunk])
            ]
            for offset in range(self.length):
                expected = self._spellings.take(self._starts[pattern_ids] + offset)
                is_match = pc.equal(tokens.take(positions + offset), expected).to_numpy(
                    zero_copy_only=False
                )
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([positions, pattern_ids]))
        return tuple(np.concatenate(matches, axis=1))

    def origins(self, pattern_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's count and start indices in the input, before deduplication."""
        counts = np.diff(self._twin_offsets)[pattern_ids]
        return (
            counts,
            self._twins[concat_ranges(self._twin_offsets[pattern_ids], counts)],
        )

    def _unshiftable(self, words: Words) -> np.ndarray:
        """Return the word indices where a cursor finds a zero shift. Matches can only end there."""
        cursors = np.arange(self.length - 1, len(words.starts), WORDS_PER_CURSOR)
        limits = np.minimum(cursors + WORDS_PER_CURSOR, len(words.starts))
        candidate_ends = [np.empty(0, np.int64)]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def _keys(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Build each window's composite key from its suffix bucket and its prefix hash."""
        prefixes = self._slots(words, ends - self.length + self._block)
        return self._slots(words, ends) * len(self._shifts) + prefixes

    def _slots(self, words: Words, ends: np.ndarray) -> np.ndarray:
        """Return the shift table index of the block that ends at each given word."""
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            starts = words.starts[ends - offset]
            lengths = words.stops[ends - offset] - starts
            hashes = combine_hashes(
                hashes, leading_bytes(words.content, starts, lengths)
            )
        return (hashes % len(self._shifts)).view(np.int64)
