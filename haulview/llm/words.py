"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from haulview.llm.arrays import (
    binary_array,
    combine_hashes,
    list_sums,
    offsets_from_lengths,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"

# Bitmasks that keep the first 0 to 8 bytes of a little-endian integer.
_LEADING_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Bytes are read eight at a time, so padding keeps reads of the last word in bounds.
_PADDING = b" " * 16


def build_byte_classes(separators: bytes, *groups: bytes) -> bytes:
    """Build a byte-to-class lookup table. A word is a run of non-separator bytes of one class.

    Each of ``groups`` gets its own class, and all remaining non-separator bytes share one class.
    """
    classes = {
        byte: class_id
        for class_id, group in enumerate(groups, start=2)
        for byte in group
    }
    return bytes(
        0 if byte in separators else classes.get(byte, 1) for byte in range(256)
    )


WHITESPACE_BYTE_CLASSES = build_byte_classes(WHITESPACE)


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, concatenated into one buffer.

    Word ``i`` is ``content[starts[i]:stops[i]]``. Text ``t`` contains the words from ``offsets[t]``
    up to ``offsets[t + 1]``, and starts at byte ``origins[t]`` of ``content``.
    """

    content: bytes
    kinds: bytes
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(
        cls,
        texts: pa.Array,
        byte_classes: bytes = WHITESPACE_BYTE_CLASSES,
        lower: bool = False,
    ) -> Self:
        """Split texts into words. ``lower`` lowercases ASCII letters only."""
        encoded = encode_utf8(texts)
        content = b" ".join([b"", *encoded, _PADDING])
        text_starts = (
            offsets_from_lengths(
                np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
            )
            + 1
        )
        class_ids = np.frombuffer(content.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
        start_indices = np.flatnonzero(class_ids[boundaries] != 0)
        starts = boundaries[start_indices]
        stops = boundaries[start_indices + 1]
        content = content.lower() if lower else content
        return cls(
            content,
            byte_classes,
            starts,
            stops,
            np.searchsorted(starts, text_starts),
            text_starts,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        separators = bytes(
            byte for byte, class_id in enumerate(self.kinds) if not class_id
        )
        word_bytes = self.content.translate(None, separators)
        return binary_array(offsets_from_lengths(self.stops - self.starts), word_bytes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        return _hashes(self.content, self.starts, self.stops - self.starts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and start indices of all ``width``-word sliding windows."""
        counts = np.maximum(self.counts - width + 1, 0)
        return offsets_from_lengths(counts), concat_ranges(self.offsets[:-1], counts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.offsets, word_indices, side="right") - 1


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by recursively combining two half windows."""
    if width == 1:
        return hashes
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    shift = width // 2
    return combine_hashes(half_hashes[:-shift], half_hashes[shift:])


def hash_words(words: pa.BinaryArray) -> np.ndarray:
    """Hash an array of words, producing the same values as ``Words.hashes``."""
    return _hashes(*to_padded_buffer(words))


def to_padded_buffer(words: pa.BinaryArray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the padded data buffer of a null-free array, and each value's start and length."""
    _, offsets, buffer = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(
        np.int64
    )
    return b"".join([buffer or b"", _PADDING]), offsets[:-1], np.diff(offsets)


def leading_bytes(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to eight bytes at each start offset of a padded buffer as a uint64."""
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    return uint64_view[starts] & _LEADING_BYTE_MASKS.take(lengths, mode="clip")


def _hashes(buffer: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = leading_bytes(buffer, starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_indices] - 1) // 8
    word_indices = np.repeat(long_indices, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = leading_bytes(
        buffer, starts[word_indices] + offsets, lengths[word_indices] - offsets
    )
    hashes[long_indices] += list_sums(
        combine_hashes(blocks, offsets), offsets_from_lengths(n_extra_blocks)
    )
    return combine_hashes(hashes, lengths)
