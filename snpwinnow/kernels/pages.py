"""Aggregation kernels for genotype pages. A page holds one sample's genotypes for a contiguous range of variants."""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MISSING_ALLELE = "0"

# Dosage matrix codes for a call with no dosage and for a sample with no call.
NO_DOSAGE, NO_CALL = ".", "-"

# Decode this many pages at a time so that the arrays fit in the CPU cache.
_PAGES_PER_SLICE = 256


class Calls(NamedTuple):
    """Dictionary-encoded genotype calls. ``codes`` indexes into ``alleles`` and has shape (samples, variants, 2)."""

    alleles: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, pages: pa.Array) -> "Calls":
        text = np.frombuffer(" ".join(pages.to_pylist()).encode(), np.uint8)
        if (text[1::2] == ord(" ")).all():
            tokens = pa.array(text[::2].copy()).dictionary_encode()
            alleles = pa.array(map(chr, tokens.dictionary.to_pylist()), pa.string())
        else:
            tokens = pc.split_pattern(pages, " ").flatten().dictionary_encode()
            alleles = tokens.dictionary
        return cls(alleles, tokens.indices.to_numpy().reshape(len(pages), -1, 2))

    def complete(self) -> np.ndarray:
        """Return a (samples, variants) mask of the calls in which neither allele is missing."""
        is_called = self.codes != self.alleles.index(MISSING_ALLELE).as_py()
        return is_called[..., 0] & is_called[..., 1]


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into size-limited slices of consecutive rows with the same values in the key columns."""
    for batch in batches:
        start = 0
        for _, rows in groupby(zip(*(batch[key].to_pylist() for key in keys))):
            group = batch.slice(start, sum(1 for _ in rows))
            yield from (
                group.slice(offset, _PAGES_PER_SLICE)
                for offset in range(0, len(group), _PAGES_PER_SLICE)
            )
            start += len(group)


def _build_variant_batch(
    batch: pa.RecordBatch, offsets: np.ndarray, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    keys = {
        "shard": pa.repeat(batch["shard"][0], len(offsets)),
        "ordinal": batch["first_ordinal"][0].as_py() + offsets,
    }
    return pa.record_batch({**keys, **columns})


def find_carriers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the copies of each allele per variant in complete calls, and build a carrier bitset indexed by ``bit_no``."""
    for batch in _split_batches_by_key(
        batches, "shard", "first_ordinal", "cohort_part"
    ):
        alleles, codes = calls = Calls.of(batch["page"])
        # Group by (variant, allele). Incomplete calls get the sentinel key -1.
        keys = np.where(
            calls.complete()[..., None],
            np.arange(codes.shape[1])[:, None] * len(alleles) + codes,
            -1,
        )
        groups = pa.array(keys.ravel()).dictionary_encode()
        group_keys = groups.dictionary.to_numpy()
        group_ids = groups.indices.to_numpy().reshape(len(batch), -1)

        bit_no = batch["bit_no"].to_numpy()
        word_numbers, word_indices = np.unique(bit_no // 64, return_inverse=True)
        bits = np.zeros((len(group_keys), 64 * len(word_numbers)), bool)
        bits[group_ids, (64 * word_indices + bit_no % 64)[:, None]] = True
        words = np.packbits(bits, axis=1).view(np.int64)
        bitsets = np.stack(np.broadcast_arrays(word_numbers, words), axis=2)

        is_valid = group_keys >= 0
        yield _build_variant_batch(
            batch,
            group_keys[is_valid] // len(alleles),
            cohort_part=pa.repeat(batch["cohort_part"][0], int(is_valid.sum())),
            allele=alleles.take(group_keys[is_valid] % len(alleles)),
            copies=np.bincount(group_ids.ravel())[is_valid],
            carriers=pa.array(
                [bitset.tobytes() for bitset in bitsets[is_valid]], pa.binary()
            ),
        )


def transpose_to_dosage_codes(
    pages: pa.Table, variants: pa.Table, n_columns: int, additive: bool
) -> pa.Array:
    """Transpose ``column, page`` rows into one string per ``place, allele`` row, with one dosage code per column."""
    matrix = np.full((len(variants), n_columns), ord(NO_CALL), np.uint8)
    for batch in pages.to_batches(_PAGES_PER_SLICE) if len(pages) else ():
        alleles, codes = Calls.of(batch["page"])
        calls = Calls(alleles, codes[:, variants["place"].to_numpy()])
        counted_alleles = (
            pc.index_in(variants["allele"], alleles).fill_null(-1).to_numpy()
        )
        first, second = (
            (calls.codes[..., copy] == counted_alleles).view(np.uint8)
            for copy in (0, 1)
        )
        if additive:
            dosage_codes = np.where(
                calls.complete(), first + second + ord("0"), ord(NO_DOSAGE)
            )
        else:
            dosage_codes = np.maximum(2 * first, second) + ord("0")
        matrix[:, batch["column"].to_numpy()] = dosage_codes.T
    return pa.array(matrix.view(f"S{n_columns}").ravel(), pa.string())
