"""Design matrix blocks: a subset of samples with all their variants and their values for one or more traits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Dosages are encoded as the digits 0 to 2; this code marks a missing dosage.
MISSING_CODE = 3

Row = dict[str, pa.Scalar]


def parse_digits(text: pa.Scalar) -> np.ndarray:
    """Parse a string of decimal digits into an array with one value per digit."""
    return np.frombuffer(text.as_buffer(), np.uint8) - ord("0")


def list_to_numpy(values: pa.Scalar) -> np.ndarray:
    """Convert a numeric Arrow list scalar to a NumPy array."""
    return values.values.to_numpy()


def _impute_missing(codes: np.ndarray, means: np.ndarray) -> np.ndarray:
    return np.where(codes == MISSING_CODE, means, codes)


class Block(NamedTuple):
    """The samples of a block that have a value for one trait, sorted by id in byte order.

    ``codes`` has shape (samples, variants); missing dosages are imputed from the per-variant ``means``. ``ranks`` gives
    each sample's rank in the original column order, which, unlike the id order, is independent of block boundaries.
    """

    sample_ids: pa.Array
    codes: np.ndarray
    means: np.ndarray
    y: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "Block":
        """Build a block from a row that contains a single trait."""
        return SharedBlock.of(row).of_trait(0)

    def features(self) -> np.ndarray:
        return _impute_missing(self.codes, self.means)


class SharedBlock(NamedTuple):
    """Like :class:`Block`, for samples with a value for any trait. ``y`` is (traits, samples), with NaN for missing."""

    sample_ids: pa.Array
    codes: np.ndarray
    means: np.ndarray
    y: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, row: Row) -> "SharedBlock":
        sample_ids = row["sample_ids"].values
        means = list_to_numpy(row["means"])
        y = (
            row["y"]
            .values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(sample_ids))
        )
        columns = pc.sort_indices(sample_ids).to_numpy()
        columns = columns[~np.isnan(y).all(axis=0)[columns]]
        codes = parse_digits(row["codes"]).reshape(len(means), -1).T[columns]
        return cls(sample_ids.take(columns), codes, means, y[:, columns], columns)

    @property
    def valued(self) -> np.ndarray:
        """Boolean mask of non-missing trait values, with shape (traits, samples)."""
        return ~np.isnan(self.y)

    def traits(self, row: Row) -> list[int]:
        """Return the traits with values in this block, split round-robin over ``n_lanes`` if the row has a ``lane``."""
        lane, n_lanes = (
            (row[name].as_py() for name in ("lane", "n_lanes"))
            if "lane" in row
            else (0, 1)
        )
        return np.flatnonzero(self.valued.any(axis=1))[lane::n_lanes].tolist()

    def sample_sets(self, row: Row) -> list[list[int]]:
        """Group the :meth:`traits` that have values for the same set of samples."""
        groups, has_value = {}, self.valued
        for trait in self.traits(row):
            groups.setdefault(has_value[trait].tobytes(), []).append(trait)
        return list(groups.values())

    def of_trait(self, trait: int) -> Block:
        indices = np.flatnonzero(~np.isnan(self.y[trait]))
        ranks = self.columns[indices].argsort().argsort()
        return Block(
            self.sample_ids.take(indices),
            self.codes[indices],
            self.means,
            self.y[trait, indices],
            ranks,
        )

    def features(self) -> np.ndarray:
        return _impute_missing(self.codes, self.means)

    def categories(self) -> np.ndarray:
        """Return categorical codes that are equal exactly when the imputed features are, as a mean can be 0, 1 or 2."""
        mean_codes = np.where(
            self.means == np.floor(self.means), self.means, MISSING_CODE
        ).astype(np.uint8)
        return np.where(self.codes == MISSING_CODE, mean_codes, self.codes)
