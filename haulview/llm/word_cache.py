"""Per-task caches that avoid recomputing results for previously seen words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from haulview.llm.arrays import combine_hashes
from haulview.llm.words import to_padded_buffer, leading_bytes

# A task resets its cache after this many distinct words, to bound memory usage.
MAX_WORDS = 2**19

# A key packs a word's bytes and length into two uint64s, so only shorter words are cached.
_KEY_BYTES = 16
_ENTRY_DTYPE = np.dtype(
    [("front", np.uint64), ("back", np.uint64), ("number", np.int64)]
)


class WordIdCache:
    """Assigns sequential IDs to words, such that equal IDs always mean equal words.

    The cache is direct-mapped: each word hashes to one slot. A word that is too long to cache, or
    that was evicted by a collision, gets a new ID in a later batch.
    """

    def __init__(self):
        self._table = np.zeros(MAX_WORDS, _ENTRY_DTYPE)
        self.count = 0

    def assign(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.BinaryArray]:
        """Return the ID of each non-empty word, and the words that got new IDs, in ID order."""
        buffer, starts, lengths = to_padded_buffer(words)
        key_front = leading_bytes(buffer, starts, lengths)
        key_back = leading_bytes(buffer, starts + 8, lengths - 8) << 8
        key_back |= np.minimum(lengths, _KEY_BYTES).view(np.uint64)
        slots = (combine_hashes(key_front, key_back) & (len(self._table) - 1)).view(
            np.int64
        )

        entries = self._table.take(slots)
        word_ids = entries["number"].copy()
        misses = np.flatnonzero(
            (entries["front"] != key_front) | (entries["back"] != key_back)
        )
        new_words = words.take(misses).dictionary_encode()
        word_ids[misses] = new_words.indices.to_numpy() + self.count
        self.count += len(new_words.dictionary)

        cacheable = misses[lengths[misses] < _KEY_BYTES]
        columns = [key_front[cacheable], key_back[cacheable], word_ids[cacheable]]
        self._table.put(slots[cacheable], np.rec.fromarrays(columns, _ENTRY_DTYPE))
        return word_ids, new_words.dictionary

    def is_full(self) -> bool:
        """Return whether the cache has assigned more IDs than it has slots and should be reset."""
        return self.count > len(self._table)


class MemoizedWordFunction:
    """Memoizes a vectorized per-word function within a task, evaluating it only on cache misses."""

    def __init__(self, func: Callable[[pa.BinaryArray], pa.Array]):
        self._compute = func
        self._numbers = WordIdCache()
        self._results: list[pa.Array] = []

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        if self._numbers.is_full():
            self._numbers, self._results = WordIdCache(), []
        word_ids, new_words = self._numbers.assign(words)
        self._results = [pa.concat_arrays([*self._results, self._compute(new_words)])]
        return self._results[0].take(word_ids)
