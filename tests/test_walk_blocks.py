"""Tests for the precision of rounded and compressed shuffle values in block-partitioned random walks."""

import numpy as np
import pytest

from snpwinnow.kernels.walk import (
    MANTISSA_BITS,
    RoundingTolerance,
    round_mantissa,
    compress_doubles,
    decompress_doubles,
)


@pytest.mark.parametrize("bits", [1, 20, MANTISSA_BITS])
def test_compression_round_trip_preserves_relative_precision_across_magnitudes(bits):
    values = (
        np.random.default_rng(1).normal(size=(2, 300))
        * 10.0 ** -np.arange(300)
        * (np.arange(300) % 7 > 0)
    )
    np.testing.assert_allclose(
        decompress_doubles(compress_doubles(round_mantissa(values, bits))),
        values,
        rtol=2.0 ** -(bits + 1),
        atol=0,
    )


@pytest.mark.parametrize(
    "precision",
    [
        RoundingTolerance(3e-9, 0.06),
        RoundingTolerance(1e-200, 1e-6),
        RoundingTolerance(0, 0),
    ],
)
def test_rounding_stays_within_absolute_and_relative_tolerance(precision):
    values = (
        np.random.default_rng(1).normal(size=(50, 300))
        * 10.0 ** -np.arange(300)
        * (np.arange(300) % 7 > 0)
    )
    assert (
        abs(precision.round(values) - values)
        <= np.minimum(precision.error, precision.share * abs(values))
    ).all()
