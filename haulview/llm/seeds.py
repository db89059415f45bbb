"""Seed selection by winnowing, and extension of seed occurrences into matches.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the n-gram with the minimum hash in each
word window as that window's seed. Identical windows select the same seed at the same offset, and
adjacent windows usually share a seed, so a small number of seeds covers all windows.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from haulview.llm.arrays import (
    offsets_from_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from haulview.llm.words import Words, window_hashes

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class MatchLengths:
    """Minimum match length and seed length, in words. The seed length only affects performance."""

    window: int
    seed: int

    def __post_init__(self) -> None:
        if not 0 < self.seed <= self.window:
            raise ValueError(
                f"a seed must have between one word and a whole window: {self}"
            )


@dataclass(frozen=True)
class Anchors:
    """Seed occurrences in a batch of texts. Positions are word indices into the whole batch.

    An anchor's seed starts at ``position`` and was selected by the windows starting at ``first``
    through ``last``. The anchors of text ``t`` are the slice ``offsets[t]:offsets[t + 1]``.
    """

    seed: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    offsets: np.ndarray

    @classmethod
    def winnow(cls, words: Words, hashes: np.ndarray, lengths: MatchLengths) -> Self:
        """Select the anchors for all windows in the batch. Hash ties go to the leftmost seed."""
        seeds = window_hashes(hashes, lengths.seed)
        sort_keys = seeds & ~_POSITION_MASK | np.arange(len(seeds), dtype=np.uint64)
        _, window_starts = words.windows(lengths.window)
        min_keys = _sliding_minimum(sort_keys, lengths.window - lengths.seed + 1)[
            window_starts
        ]
        run_offsets = find_run_offsets(min_keys)
        position = (min_keys[run_offsets[:-1]] & _POSITION_MASK).view(np.int64)
        offsets = offsets_from_parent_indices(
            words.text_of(position), len(words.counts)
        )
        first = window_starts[run_offsets[:-1]]
        last = window_starts[run_offsets[1:] - 1]
        return cls(seeds[position].view(np.int64), position, first, last, offsets)


def extend(
    excerpts: Words,
    seed_offsets: np.ndarray,
    group_ids: np.ndarray,
    lengths: MatchLengths,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index, start and stop of each excerpt sharing a window with another in its group.

    ``seed_offsets`` is the number of words before the seed in each excerpt. Groups are extended by
    partition refinement instead of pairwise comparison: each step adds one word on the left or
    right and splits the group where those words differ. Excerpts match if they remain in the same
    group after some left steps and enough right steps to fill a window. Each returned span runs
    from the excerpt's leftmost to its rightmost matched word, relative to its first word.
    """
    encoded = excerpts.spellings().dictionary_encode()
    num_excerpts = len(seed_offsets)
    max_steps = lengths.window - lengths.seed
    # Row ``max_steps`` holds the first word of each seed. Missing words are padded with a sentinel
    # unique to the excerpt, so padding never matches.
    grid = np.tile(
        len(encoded.dictionary) + np.arange(num_excerpts),
        (lengths.window + max_steps, 1),
    )
    columns = np.repeat(np.arange(num_excerpts), excerpts.counts)
    grid[concat_ranges(max_steps - seed_offsets, excerpts.counts), columns] = (
        encoded.indices
    )

    left_groups = _refine_groups_by_step(group_ids, grid[:max_steps][::-1])
    right_groups = _refine_groups_by_step(group_ids, grid[max_steps:])
    window_groups = (
        _refine_groups(left_groups[steps], right_groups[lengths.window - steps])
        for steps in range(max_steps + 1)
    )
    matches = np.array([np.bincount(labels)[labels] > 1 for labels in window_groups])
    matched = np.flatnonzero(matches.any(axis=0))
    min_left = matches.argmax(axis=0)
    max_left = max_steps - matches[::-1].argmax(axis=0)
    return (
        matched,
        (seed_offsets - max_left)[matched],
        (seed_offsets - min_left + lengths.window)[matched],
    )


def _refine_groups_by_step(
    group_ids: np.ndarray, codes_by_step: np.ndarray
) -> list[np.ndarray]:
    """Return the initial group ids followed by the group ids after each refinement step."""
    history = [group_ids]
    for word_codes in codes_by_step:
        history.append(_refine_groups(history[-1], word_codes))
    return history


def _refine_groups(group_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return pd.factorize(group_ids * (keys.max() + 1) + keys)[0]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_minima = _sliding_minimum(values, (width + 1) // 2)
    shift = width // 2
    return np.minimum(half_minima[:-shift], half_minima[shift:])
