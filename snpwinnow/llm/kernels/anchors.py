"""Anchor selection by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the minimum hash of the shorter n-grams it contains. It depends only on the window's content, so
identical windows have identical anchors, and adjacent windows usually share one.

Periodic text is the exception, because every period starts a new run. A *periodic run* has the same content as the
previous run. All its windows are known duplicates, so consecutive periodic runs can be collapsed into the first one.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from snpwinnow.llm.kernels.arrays import (
    flag_group_starts,
    group_sizes,
    lengths_to_offsets,
    parent_index_at,
    concat_ranges,
    slice_by_weight,
)

# Number of windows hashed at a time, chosen so that the arrays fit in the CPU cache.
_TILE = 1 << 14

# Periodic runs are collapsed after this many windows, which bounds the runs held in memory for a long periodic text.
_SLAB = 1 << 20

_POSITION_MASK = np.uint64((1 << 24) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, with each run's text index and the span of units it covers."""

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def find_anchor_runs(
    units: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> AnchorRuns:
    """Group the windows of concatenated texts by anchor position, breaking ties by the leftmost n-gram.

    Identical windows at different positions have different anchor positions, so they never belong to the same run.
    """
    n_windows = len(units) - window + 1
    run_chunks = [np.empty((3, 0), np.int64)]
    for tile_start in range(0, n_windows, _TILE):
        tile = units[tile_start : tile_start + _TILE + window - 1].astype(np.uint64)
        hashes = _mix_hash(
            _sliding_reduce(lambda left, right: _mix_hash(left) + right, tile, gram)
        )
        sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_reduce(np.minimum, sort_keys, window - gram + 1)
        run_starts = np.flatnonzero(flag_group_starts(min_keys))
        positions = (min_keys[run_starts] & _POSITION_MASK).astype(np.int64)
        run_chunks.append(
            np.stack(
                [
                    run_starts + tile_start,
                    positions + tile_start,
                    hashes[positions].view(np.int64),
                ]
            )
        )
    runs = np.concatenate(run_chunks, axis=1)
    run_starts, positions, anchors = runs[:, flag_group_starts(runs[1])]

    # Keep only the windows that lie entirely within the text containing their anchor.
    text_idx = parent_index_at(offsets, positions)
    start = np.maximum(run_starts, offsets[text_idx])
    end = np.minimum(
        np.append(run_starts, n_windows)[1:] + window - 1, offsets[text_idx + 1]
    )
    has_full_window = end - start >= window
    return AnchorRuns(
        text_idx[has_full_window],
        anchors[has_full_window],
        start[has_full_window],
        end[has_full_window],
    )


def _flag_periodic_runs(units: np.ndarray, runs: AnchorRuns) -> np.ndarray:
    """Flag the runs that have the same content as the previous run.

    Each group of consecutive runs with the same text, anchor and length is compared to itself once, one period apart.
    """
    candidates = np.flatnonzero(
        ~flag_group_starts(runs.text, runs.anchor, runs.end - runs.start)
    )
    start = runs.start[candidates]
    end = runs.end[candidates]
    period = runs.start[candidates] - runs.start[candidates - 1]
    is_group_start = flag_group_starts(candidates - np.arange(len(candidates)))
    lengths = end[np.roll(is_group_start, -1)] - start[is_group_start]
    positions = concat_ranges(start[is_group_start], lengths)
    cum_mismatches = lengths_to_offsets(
        units[positions]
        != units[positions - np.repeat(period[is_group_start], lengths)]
    )
    shift = np.repeat(
        lengths_to_offsets(lengths)[:-1] - start[is_group_start],
        group_sizes(is_group_start),
    )
    is_periodic = np.zeros(len(runs.start), bool)
    is_periodic[candidates] = (
        cum_mismatches[start + shift] == cum_mismatches[end + shift]
    )
    return is_periodic


def collapse_periodic_runs(
    units: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> tuple[AnchorRuns, np.ndarray]:
    """Apply :func:`find_anchor_runs` to the unit ``hashes``, keeping only the first of consecutive periodic runs.

    Also returns, for each retained periodic run, the number of units its whole group covers, and 0 for other runs.
    How a text is split does not depend on the other texts in the batch.
    """
    run_chunks = [np.empty((5, 0), np.int64)]
    for text_slice in slice_by_weight(np.diff(offsets), _SLAB):
        boundaries = offsets[text_slice.start : text_slice.stop + 1]
        for low in range(boundaries[0], boundaries[-1], _SLAB):
            high = min(low + _SLAB + window - 1, boundaries[-1])
            runs = find_anchor_runs(
                hashes[low:high], boundaries.clip(low, high) - low, window, gram
            )
            is_periodic = _flag_periodic_runs(units[low:high], runs)
            keep_mask = ~is_periodic | flag_group_starts(is_periodic)
            text_idx, anchor, start, end = (field[keep_mask] for field in runs)
            periodic_lengths = (runs.end[np.roll(keep_mask, -1)] - start) * is_periodic[
                keep_mask
            ]
            run_chunks.append(
                np.stack(
                    [
                        text_idx + text_slice.start,
                        anchor,
                        start + low,
                        end + low,
                        periodic_lengths,
                    ]
                )
            )
    *fields, periodic_lengths = np.concatenate(run_chunks, axis=1)
    return AnchorRuns(*fields), periodic_lengths
