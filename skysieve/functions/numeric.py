"""Flags, thresholds and confidence scores. Missing values are null, never NaN or infinite."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    exp,
    greatest,
    least,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

# Threshold quantile for the rule-based and forest detectors. Assumes 2% of the data is spoofed.
THRESHOLD_QUANTILE = 0.98
# Steepness of the confidence sigmoid at the threshold.
SIGMOID_STEEPNESS = 10.0
# Number of standard deviations between a score's mean and its threshold.
THRESHOLD_SIGMAS = 2.0
# Added to the range of a score, so that a constant score scales to 0.
RANGE_EPSILON = 1e-8
# Sums of squares can overflow for values above ``HUGE``, so those are scaled by ``SHRINK`` first.
# The factor is a power of two, so scaling loses no precision.
HUGE, SHRINK = 2.0**400, 2.0**-600


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def threshold_flag(score: Column, threshold: Column | float) -> Column:
    """Return 1 if ``score`` is strictly above ``threshold``. A null on either side gives 0."""
    return flag(score > threshold)


def any_flag(*flags: Column | str) -> Column:
    """Return 1 if at least one of the flags is 1."""
    return greatest(*flags, lit(0))


def sigmoid_confidence(
    score: Column, threshold: Column | float, steepness: float = SIGMOID_STEEPNESS
) -> Column:
    """Map a score to [0, 1], with 0.5 at the threshold."""
    return 1 / (1 + exp((threshold - score) * steepness))


def min_max_scale(
    value: Column, low: Column, high: Column, epsilon: float = RANGE_EPSILON
) -> Column:
    """Scale [``low``, ``high``] to [0, 1]. A zero-width range gives null if ``epsilon`` is 0."""
    return try_divide(value - low, high - low + epsilon)


def safe_scale_factor(max_abs: Column) -> Column:
    """Return a scale factor that prevents sum-of-squares overflow for values up to ``max_abs``."""
    return when(max_abs > HUGE, SHRINK).otherwise(1.0)


def overflow_safe_moment(agg_fn: Callable[[Column], Column], value: Column) -> Column:
    """Aggregate finite values of any magnitude to a mean or standard deviation in one pass."""
    needs_scaling = F.max(F.abs(value)) > HUGE
    return when(needs_scaling, agg_fn(value * SHRINK) / SHRINK).otherwise(agg_fn(value))


def steady_mean(value: Column) -> Column:
    """Aggregate to the mean, clamped to [min, max] so that it is exact for constant input."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def sigma_threshold(
    score: Column, n_sigmas: float = THRESHOLD_SIGMAS, *, sample: bool
) -> Column:
    """Aggregate to the mean plus ``n_sigmas`` sample or population standard deviations."""
    stddev = stddev_samp(score) if sample else stddev_pop(score)
    return steady_mean(score) + stddev * n_sigmas
