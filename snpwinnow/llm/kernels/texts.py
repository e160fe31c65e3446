"""Text and word batches backed by a single UTF-8 buffer, avoiding a Python object per word."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from snpwinnow.llm.kernels.arrays import lengths_to_offsets, span_mask

# Default word separators: tab, line feed, vertical tab, form feed, carriage return and space.
WHITE_SPACE = b"\t\n\v\f\r "


class TextBatch(NamedTuple):
    """Texts concatenated into one byte buffer. Text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary array, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Self:
        """Lowercase ASCII letters only."""
        return self._replace(raw=self.raw.lower())

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.raw)]
        return pa.Array.from_buffers(pa.large_binary(), self.n_texts, buffers)

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract sorted, disjoint spans of ``raw`` as an Arrow binary array."""
        span_offsets = np.append(np.column_stack([starts, ends]).ravel(), len(self.raw))
        return (
            self._replace(offsets=span_offsets)
            .to_arrow()
            .take(np.arange(0, 2 * len(starts), 2))
        )

    def without(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Remove sorted, disjoint spans from ``raw``. ``rows`` gives the index of the text containing each span."""
        remaining_bytes = self.data[~span_mask(starts, ends, len(self.raw))]
        removed_lengths = np.bincount(rows, ends - starts, self.n_texts).astype(
            np.int64
        )
        return self._replace(
            raw=remaining_bytes.tobytes(),
            offsets=lengths_to_offsets(self.lengths - removed_lengths),
        )


class WordBatch(NamedTuple):
    """Word spans in a text batch.

    Word ``j`` is ``texts.raw[starts[j]:ends[j]]``, and the words of text ``i`` start at index ``offsets[i]``.
    """

    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, separators: bytes = WHITE_SPACE) -> Self:
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        is_word_byte = np.frombuffer(
            texts.raw.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's ID and the vocabulary indexed by ID."""
        encoded = self.texts.pieces(self.starts, self.ends).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def single_spaced(self) -> Self:
        """Normalize separators so that each word is followed by exactly one space."""
        lengths = self.ends - self.starts
        word_offsets = lengths_to_offsets(lengths + 1)
        normalized = np.full(word_offsets[-1], ord(" "), np.uint8)
        is_word_byte = np.ones(word_offsets[-1], bool)
        is_word_byte[word_offsets[1:] - 1] = False
        normalized[is_word_byte] = TextBatch.of(
            self.texts.pieces(self.starts, self.ends)
        ).data
        texts = TextBatch(normalized.tobytes(), word_offsets[self.offsets])
        return self._replace(
            texts=texts, starts=word_offsets[:-1], ends=word_offsets[1:] - 1
        )
