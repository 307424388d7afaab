"""NumPy helpers for a single daily time series, whose length is bounded by the number of days."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _count_inversions(permutation: np.ndarray) -> int:
    """Count the inversions in a permutation using a vectorized merge sort.

    In each merge, an element of the upper half moves forward by its number of inversions with
    the lower half. All merge levels are computed at once, one per row.
    """
    levels = np.arange((len(permutation) - 1).bit_length())[:, None]
    merged = permutation[np.argsort(permutation >> levels + 1, axis=1, kind="stable")]
    return int(((merged - np.arange(len(permutation))) * (merged >> levels & 1)).sum())


def _select_kth_slope(x: np.ndarray, y: np.ndarray, rank: int) -> float:
    """Return the pairwise slope at zero-based ``rank`` without materializing all pairs.

    A pair's slope is below ``s`` exactly when sorting by ``y - s * x`` swaps its points. The
    slope range is bisected until it contains one pair, or only pairs with numerically equal
    slopes. Such a pair is found at the first index where the sort orders at the two bounds differ.
    """
    adjacent_slopes = np.diff(y) / np.diff(x)
    low = adjacent_slopes.min()
    low_order = np.arange(len(x))
    low_rank = 0
    high = adjacent_slopes.max()
    high_order = low_order[::-1]
    high_rank = math.comb(len(x), 2)
    resolution = np.spacing(np.median(np.abs(y))) / x[-1]
    while (
        high_rank - low_rank > 1 and low + resolution < (mid := (low + high) / 2) < high
    ):
        order = np.argsort(y - mid * x, kind="stable")
        if (mid_rank := _count_inversions(order)) > rank:
            high, high_order, high_rank = mid, order, mid_rank
        else:
            low, low_order, low_rank = mid, order, mid_rank
    first_mismatch = np.argmax(low_order != high_order)
    i = low_order[first_mismatch]
    j = high_order[first_mismatch]
    return float((y[j] - y[i]) / (x[j] - x[i]))


def theil_sen_slope(x: np.ndarray, y: np.ndarray) -> float:
    """Return the median slope over all pairs of points. ``x`` must be strictly increasing."""
    x, n_pairs = np.asarray(x, dtype=float) - x[0], math.comb(len(x), 2)
    return float(
        np.mean(
            [
                _select_kth_slope(x, y, rank)
                for rank in {(n_pairs - 1) // 2, n_pairs // 2}
            ]
        )
    )


def sigma_clip(
    values: np.ndarray, sigmas: float, tolerance: float
) -> tuple[int, int, float, float]:
    """Remove outliers until none remain. Return (retained count, passes, mean, std deviation)."""
    passes = 0
    while True:
        mean, std = values.mean(), values.std()
        is_outlier = np.abs(values - mean) > sigmas * std + tolerance
        if not is_outlier.any():
            return len(values), passes, mean, std
        values, passes = values[~is_outlier], passes + 1


def anderson_extrapolate(
    iterates: np.ndarray, residuals: np.ndarray, max_leap: float
) -> np.ndarray:
    """Return the next fixed-point iterate using Anderson acceleration.

    Both inputs have one column per previous iteration. The iterates are combined to minimize
    the least-squares residual. The result stays within ``max_leap`` of the unaccelerated update,
    which is the latest iterate plus its residual.
    """
    updated = iterates + residuals
    correction = (
        np.diff(updated)
        @ np.linalg.lstsq(np.diff(residuals), residuals[:, -1], rcond=1e-10)[0]
    )
    return updated[:, -1] - correction * max_leap / max(
        np.abs(correction).max(), max_leap
    )


def median_slope(x: Column, y: Column) -> Column:
    """Apply :func:`theil_sen_slope` to two array columns."""

    @F.pandas_udf("double")
    def slope_udf(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(map(theil_sen_slope, xs, ys), dtype=float)

    return slope_udf(x, y)


def clipped_summary(values: Column, sigmas: float, tolerance: float) -> Column:
    """Apply :func:`sigma_clip` to an array column and return the result as a struct."""

    @F.pandas_udf("kept bigint, passes int, mean double, deviation double")
    def sigma_clip_udf(arrays: pd.Series) -> pd.DataFrame:
        results = [sigma_clip(array, sigmas, tolerance) for array in arrays]
        return pd.DataFrame(results, columns=["kept", "passes", "mean", "deviation"])

    return sigma_clip_udf(values)
