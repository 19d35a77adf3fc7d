"""Means, standard deviations and outlier bounds of weighted doubles, using exact integer arithmetic.

Precision matters because a value can lie exactly on a bound: nine identical readings from a stuck sensor put the
tenth at three standard deviations. This module is pickled by value for the executors, so it must not import from furrow.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_MANTISSA_BITS = 53

# Fixed-point scale: every double, and its mantissa's least significant bit, is a multiple of 2**-_UNIT_BITS.
_UNIT_BITS = 1074 + _MANTISSA_BITS


class Moments(NamedTuple):
    """The count, sum (in fixed-point units) and sum of squares (in squared units) of a set of values."""

    size: int
    total: int
    squares: int

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> "Moments":
        """Compute the moments of finite `values` with the given frequency `weights`."""
        fractions, exponents = np.frexp(values)
        min_exponent = int(exponents.min(initial=0))
        mantissas = np.ldexp(fractions, _MANTISSA_BITS).astype(np.int64)
        scaled = mantissas.astype(object) << (exponents - min_exponent).astype(object)
        weighted = scaled * weights.astype(object)
        shift = min_exponent - _MANTISSA_BITS + _UNIT_BITS
        return cls(
            int(weights.sum()),
            sum(weighted) << shift,
            sum(weighted * scaled) << 2 * shift,
        )

    def mean(self) -> float:
        return self.total / (self.size << _UNIT_BITS)

    def stddev(self) -> float:
        """Return the population standard deviation."""
        return self._reach(Fraction(1)) / (self.size << _UNIT_BITS)

    def limits(self, num_stddevs: float) -> tuple[float, float]:
        """Return the smallest and largest doubles within `num_stddevs` standard deviations of the mean, inclusive."""
        margin = self._reach(Fraction(num_stddevs))
        scale = self.size << _UNIT_BITS
        return -_divide_round_down(margin - self.total, scale), _divide_round_down(
            margin + self.total, scale
        )

    def _reach(self, num_stddevs: Fraction) -> int:
        """Return `num_stddevs * stddev * size` in fixed-point units, rounded down."""
        scaled_variance = self.size * self.squares - self.total**2
        return math.isqrt(
            scaled_variance * num_stddevs.numerator**2 // num_stddevs.denominator**2
        )


def _divide_round_down(numerator: int, denominator: int) -> float:
    nearest = numerator / denominator
    nearest_numerator, nearest_denominator = nearest.as_integer_ratio()
    return (
        nearest
        if nearest_numerator * denominator <= numerator * nearest_denominator
        else math.nextafter(nearest, -math.inf)
    )
