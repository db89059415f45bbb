"""Word spans within a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from haulview.llm.arrays import (
    flatten_lists,
    list_array,
    list_sums,
    offsets_from_parent_indices,
    parent_indices_from_offsets,
    struct_array,
)

# Positions are zero-based and ``stop`` is exclusive.
SPANS_TYPE = "array<struct<start: long, stop: long>>"


@dataclass(frozen=True)
class Spans:
    """Spans in a batch of ``text_count`` texts. Span ``i`` belongs to text ``owners[i]``."""

    text_count: int
    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def from_arrow(cls, span_lists: pa.ListArray) -> Self:
        """Read spans from a ``SPANS_TYPE`` column, treating null lists as empty."""
        offsets, spans = flatten_lists(span_lists)
        starts, stops = (spans.field(name).to_numpy() for name in ("start", "stop"))
        return cls(len(span_lists), parent_indices_from_offsets(offsets), starts, stops)

    def merged(self, *others: Self) -> Self:
        """Return the sorted union with ``others``, merging overlapping and adjacent spans."""
        # Pack the text index into the upper 32 bits so spans from different texts never merge.
        span_sets = (self, *others)
        starts = np.sort(
            np.concatenate([spans.owners << 32 | spans.starts for spans in span_sets])
        )
        stops = np.sort(
            np.concatenate([spans.owners << 32 | spans.stops for spans in span_sets])
        )
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = starts[1:] > stops[:-1]
        starts = starts[is_boundary[:-1]]
        stops = stops[is_boundary[1:]]
        return type(self)(self.text_count, starts >> 32, starts % 2**32, stops % 2**32)

    @property
    def offsets(self) -> np.ndarray:
        """List offsets of each text's spans. Assumes the spans are merged."""
        return offsets_from_parent_indices(self.owners, self.text_count)

    def covered(self) -> np.ndarray:
        """Count the covered positions in each text. Assumes the spans are merged."""
        return list_sums(self.stops - self.starts, self.offsets)

    def to_arrow(self) -> pa.ListArray:
        """Convert to a ``SPANS_TYPE`` column. Assumes the spans are merged."""
        return list_array(
            self.offsets, struct_array(start=self.starts, stop=self.stops)
        )
