"""Merkle tree fingerprints of documents, with a root, section, paragraph and sentence level.

Equal roots imply equal texts. When roots differ, edits are located by descending only into the
differing subtrees. This needs only the trees, so texts do not have to be stored for comparison.

A paragraph ends at a line break. A section ends at a blank line, before a line that starts with
``#``, or after a paragraph selected by its digest (content-defined chunking), so an edit only moves
adjacent boundaries. Digests are 128-bit and non-cryptographic: they do not detect tampering.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from haulview.functions.columns import ColumnOrName, as_column
from haulview.llm.arrays import (
    binary_array,
    combine_hashes,
    flatten_lists,
    list_array,
    offsets_from_lengths,
    parent_indices_from_offsets,
    concat_ranges,
    find_run_offsets,
    struct_array,
)
from haulview.llm.spans import SPANS_TYPE, Spans
from haulview.llm.tasks import apply_batch_udf
from haulview.llm.words import encode_utf8

LEVELS = ("sections", "paragraphs", "sentences")

# Average number of paragraphs per section when a text has no explicit section breaks.
PARAGRAPHS_PER_SECTION = 8

DIGEST_BYTES = 16

_LEVEL_TYPE = "struct<lengths: array<int>, digests: binary>"
_TREE_SCHEMA = ", ".join(
    ["root string", *(f"{level} {_LEVEL_TYPE}" for level in LEVELS)]
)
_COMPARISON_SCHEMA = f"likeness double, removed {SPANS_TYPE}, added {SPANS_TYPE}"


def merkle_tree(text: ColumnOrName) -> Column:
    """Build a text's Merkle tree: a hex ``root`` plus the nodes of each of ``LEVELS``, in order.

    Each level holds its nodes' ``lengths`` in code points and their concatenated ``digests``. Null
    is treated as an empty text, whose tree has no nodes. The result depends only on the text.
    """
    return apply_batch_udf(_build_trees, _TREE_SCHEMA, as_column(text).cast("string"))


def compare_trees(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Diff two texts using only their Merkle trees. A null tree is treated as an empty text.

    ``removed`` holds the code point spans of old sentences that are missing from the new text, and
    ``added`` the reverse. ``likeness`` is the fraction of both texts outside these spans, or 1 if
    both are empty. Moved content is not reported as an edit, although it changes the root.
    """
    pair = F.struct(as_column(old).alias("old"), as_column(new).alias("new"))
    return apply_batch_udf(_compare_batch, _COMPARISON_SCHEMA, pair)


def _build_trees(texts: pa.Array) -> pa.StructArray:
    encoded = encode_utf8(texts)
    content = b"".join(encoded)
    text_offsets = offsets_from_lengths(list(map(len, encoded)))
    byte_values = np.frombuffer(content, np.uint8)
    is_newline = byte_values == ord("\n")
    is_terminator = (
        (byte_values == ord("."))
        | (byte_values == ord("!"))
        | (byte_values == ord("?"))
    )

    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-1] = is_newline[:-1] & ~is_newline[1:]
    is_boundary[text_offsets] = True
    paragraph_offsets = np.flatnonzero(is_boundary)
    # A sentence terminator at the end of one text must not create a boundary in the next.
    is_boundary[2:] |= (
        is_terminator[:-1] & (byte_values[1:] == ord(" ")) & ~is_boundary[1:-1]
    )
    sentence_offsets = np.flatnonzero(is_boundary)

    sentence_digests = _hash_segments(content, sentence_offsets, 0)
    paragraph_digests = _hash_parents(
        sentence_digests, sentence_offsets, paragraph_offsets, 1
    )
    starts = paragraph_offsets[:-1]
    stops = paragraph_offsets[1:]
    is_hash_boundary = (
        np.frombuffer(paragraph_digests, np.uint8)[::DIGEST_BYTES]
        % PARAGRAPHS_PER_SECTION
        == 0
    )
    has_blank_line = (
        (stops - starts > 1)
        & is_newline[stops - 1]
        & is_newline[np.maximum(stops - 2, 0)]
    )
    heading_offsets = starts[byte_values[starts] == ord("#")]
    section_offsets = np.unique(
        np.concatenate(
            [text_offsets, heading_offsets, stops[is_hash_boundary | has_blank_line]]
        )
    )
    section_digests = _hash_parents(
        paragraph_digests, paragraph_offsets, section_offsets, 2
    )
    roots = (
        _hash_parents(section_digests, section_offsets, text_offsets, 3).hex().encode()
    )

    continuation_offsets = np.flatnonzero(byte_values >> 6 == 2)

    def build_level(byte_offsets: np.ndarray, digests: bytes) -> pa.StructArray:
        node_offsets = np.searchsorted(byte_offsets, text_offsets)
        lengths = np.diff(
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        ).astype(np.int32)
        packed_digests = binary_array(DIGEST_BYTES * node_offsets, digests)
        return struct_array(
            lengths=list_array(node_offsets, lengths), digests=packed_digests
        )

    return struct_array(
        root=binary_array(2 * DIGEST_BYTES * np.arange(len(texts) + 1), roots).view(
            pa.string()
        ),
        sections=build_level(section_offsets, section_digests),
        paragraphs=build_level(paragraph_offsets, paragraph_digests),
        sentences=build_level(sentence_offsets, sentence_digests),
    )


def _hash_segments(content: bytes, offsets: np.ndarray, height: int) -> bytes:
    """Hash each segment between offsets, seeding with the tree height to keep levels distinct."""
    return b"".join(
        [xxh3_128_digest(content[a:b], height) for a, b in pairwise(offsets.tolist())]
    )


def _hash_parents(
    child_digests: bytes, child_offsets: np.ndarray, offsets: np.ndarray, height: int
) -> bytes:
    return _hash_segments(
        child_digests, DIGEST_BYTES * np.searchsorted(child_offsets, offsets), height
    )


@dataclass(frozen=True)
class _Nodes:
    """The nodes at one level of a batch of trees. Offsets are cumulative across the batch."""

    origins: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, level: pa.StructArray) -> Self:
        offsets, lengths = flatten_lists(level.field("lengths"))
        text_indices = parent_indices_from_offsets(offsets)
        boundaries = offsets_from_lengths(lengths.to_numpy())
        digests = np.frombuffer(
            b"".join(encode_utf8(level.field("digests"))), np.uint64
        )
        return cls(
            boundaries[offsets],
            text_indices,
            boundaries[:-1],
            boundaries[1:],
            combine_hashes(text_indices, digests[::2]),
        )

    def below(self, parents: Self) -> Self:
        """Return the nodes that are children of ``parents``."""
        started_counts = np.searchsorted(parents.starts, self.starts, side="right")
        return self._only(
            started_counts > np.searchsorted(parents.stops, self.starts, side="right")
        )

    def without(self, other: Self) -> Self:
        """Return the multiset difference with ``other``, matching equal nodes left to right."""
        order = np.argsort(self.keys, kind="stable")
        other_keys = np.sort(other.keys)
        keys = self.keys[order]
        match_counts = np.searchsorted(
            other_keys, keys, side="right"
        ) - np.searchsorted(other_keys, keys)
        is_unmatched = np.zeros(len(keys), bool)
        is_unmatched[order] = (
            concat_ranges(0, np.diff(find_run_offsets(keys))) >= match_counts
        )
        return self._only(is_unmatched)

    def spans(self) -> Spans:
        """Return the merged spans that the nodes cover, relative to the start of each text."""
        text_starts = self.origins[self.owners]
        num_texts = len(self.origins) - 1
        return Spans(
            num_texts, self.owners, self.starts - text_starts, self.stops - text_starts
        ).merged()

    def _only(self, mask: np.ndarray) -> Self:
        columns = (self.owners, self.starts, self.stops, self.keys)
        return type(self)(self.origins, *(column[mask] for column in columns))


def _compare_batch(pairs: pa.StructArray) -> pa.StructArray:
    removed = added = None
    for level in LEVELS:
        old, new = (
            _Nodes.of(pairs.field(side).field(level)) for side in ("old", "new")
        )
        if removed:
            old, new = old.below(removed), new.below(added)
        removed = old.without(new)
        added = new.without(old)

    total_length = np.diff(removed.origins) + np.diff(added.origins)
    removed, added = removed.spans(), added.spans()
    similarity = 1 - (removed.covered() + added.covered()) / np.maximum(total_length, 1)
    return struct_array(
        likeness=similarity, removed=removed.to_arrow(), added=added.to_arrow()
    )
