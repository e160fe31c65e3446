"""NumPy helpers for ragged arrays and spans. Spans are half-open intervals ``[start, end)``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def group_sizes(is_group_start: np.ndarray) -> np.ndarray:
    """Return the sizes of consecutive groups, given a mask of the first row of each group."""
    return np.diff(np.flatnonzero(is_group_start), append=len(is_group_start))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total weight of at most ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(start + 1, int(parent_index_at(offsets, offsets[start] + limit)))
        yield slice(start, end)
        start = end


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start."""
    shift = rows.astype(np.int64) << 32
    order = np.argsort(shift + starts, kind="stable")
    shift, starts = shift[order], starts[order]
    max_end = np.maximum.accumulate(shift + ends[order])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (shift + starts)[1:] > max_end[:-1]
    return (
        shift[is_group_start] >> 32,
        starts[is_group_start],
        (max_end - shift)[np.roll(is_group_start, -1)],
    )


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the given sorted, disjoint spans."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def make_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Build one list of ``start, end`` structs per row. The spans must be sorted by row."""
    spans = make_struct_array(start=starts.astype(np.int32), end=ends.astype(np.int32))
    return make_list_array(spans, np.bincount(rows, minlength=n_rows))


def merge_span_lists(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply :func:`merge_spans` to one list of ``start, end`` structs per row. Null lists are treated as empty."""
    spans = span_lists.flatten()
    rows = parent_indices(span_lists.value_lengths().fill_null(0).to_numpy())
    return merge_spans(
        rows, spans.field("start").to_numpy(), spans.field("end").to_numpy()
    )
