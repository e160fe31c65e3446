"""Find word pairs at edit distance 1 by dense comparison of padded code point matrices.

Two distinct words differ by one insertion, deletion or substitution if and only if the lengths of their common prefix
and common suffix sum to at least the longer word's length minus one.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snpwinnow.llm.kernels.arrays import lengths_to_offsets
from snpwinnow.llm.kernels.texts import TextBatch

# Approximate number of code points compared per batch.
_MAX_BATCH_CELLS = 1 << 21

# Padding values for the left and right sides. They differ and are not code points, so a match stops at the word's end.
_PADDING = (-1, -2)


class CodePoints(NamedTuple):
    """Words stored as a flat array of code points. Word ``i`` is ``values[starts[i]:starts[i] + lengths[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        lengths = pc.utf8_length(words).to_numpy()
        values = np.frombuffer(
            TextBatch.of(words).raw.decode().encode("utf-32-le"), "<i4"
        )
        return cls(values, lengths_to_offsets(lengths)[:-1], lengths)

    def padded(
        self, word_ids: np.ndarray, width: int, pad_value: int
    ) -> list[np.ndarray]:
        """Return the words' padded code points along a new last axis, forward and reversed. ID -1 is all padding."""
        column = np.arange(width)
        start = self.starts[word_ids][..., None]
        length = np.where(word_ids < 0, 0, self.lengths[word_ids])[..., None]
        indices = (start + column, start + length - 1 - column)
        return [
            np.where(column < length, self.values.take(index, mode="clip"), pad_value)
            for index in indices
        ]


class Tiles(NamedTuple):
    """Pairs of blocks of consecutive words to compare. ``length`` is the maximum word length in each tile."""

    left_start: np.ndarray
    left_size: np.ndarray
    right_start: np.ndarray
    right_size: np.ndarray
    length: np.ndarray


def _round_up_sizes(sizes: np.ndarray) -> np.ndarray:
    """Round up to the next power of sqrt(2), which limits the number of tile shapes while adding little padding."""
    return np.maximum(
        sizes, np.exp2(np.ceil(2 * np.log2(np.maximum(sizes, 1))) / 2).astype(np.int64)
    )


def _block_word_indices(
    starts: np.ndarray, sizes: np.ndarray, padded_size: int
) -> np.ndarray:
    row = np.arange(padded_size)
    return np.where(row < sizes[:, None], starts[:, None] + row, -1)


def _compare_word_blocks(
    words: CodePoints, left: np.ndarray, right: np.ndarray, length: int
) -> np.ndarray:
    padded_blocks = (
        words.padded(block, length + 1, pad_value)
        for block, pad_value in zip((left, right), _PADDING)
    )
    prefix_len, suffix_len = (
        (lhs[:, :, None] != rhs[:, None]).argmax(axis=-1)
        for lhs, rhs in zip(*padded_blocks)
    )
    tile, row, column = np.nonzero(prefix_len + suffix_len >= length - 1)
    first = left[tile, row]
    second = right[tile, column]
    is_valid = (
        (0 <= first)
        & (first < second)
        & (np.maximum(words.lengths[first], words.lengths[second]) == length)
    )
    return np.stack([first, second, prefix_len[tile, row, column]])[:, is_valid]


def find_single_edit_pairs(words: CodePoints, tiles: Tiles) -> Iterator[np.ndarray]:
    """Yield ``first, second, position`` for each tile's word pairs at edit distance 1, with ``first < second``.

    At least one word of each pair has the tile's ``length``, and ``position`` is the index of the first mismatch. Tiles
    of similar shape are compared in batches to avoid per-call overhead on small tiles.
    """
    shapes = np.column_stack(
        [
            _round_up_sizes(tiles.left_size),
            _round_up_sizes(tiles.right_size),
            tiles.length,
        ]
    )
    unique_shapes, shape_ids = np.unique(shapes, axis=0, return_inverse=True)
    for shape_id, (n_left, n_right, length) in enumerate(unique_shapes.tolist()):
        tile_ids = np.flatnonzero(shape_ids == shape_id)
        batch_size = max(1, _MAX_BATCH_CELLS // (n_left * n_right * length))
        for batch in np.split(tile_ids, range(batch_size, len(tile_ids), batch_size)):
            left = _block_word_indices(
                tiles.left_start[batch], tiles.left_size[batch], n_left
            )
            right = _block_word_indices(
                tiles.right_start[batch], tiles.right_size[batch], n_right
            )
            yield _compare_word_blocks(words, left, right, length)
