"""Temporal features per channel or satellite across consecutive complete epochs.

Authentic ranges and Doppler shifts drift smoothly; a spoofing takeover appears as a step change.
Differences are not divided by the elapsed time, and are null if any required value is missing.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, sqrt, struct

from skysieve.functions.numeric import safe_scale_factor, threshold_flag
from skysieve.functions.signal import SIGNAL_FEATURES, signal_columns
from skysieve.operators.epochs import explode_channels
from skysieve.operators.features import (
    get_channel_columns,
    build_feature_vector,
    with_statistics,
)
from skysieve.operators.ordering import (
    drop_lookback_rows,
    with_lookback_rows,
    hourly_window,
)
from skysieve.schema import CHANNELS, EPOCH_KEYS, MEASURES, RECEIVER_KEYS

# Rolling window size in readings, and the jump threshold in rolling standard deviations.
ROLLING_WIDTH = 5
JUMP_FACTOR = 3.0

ROLLING_MEASURES = ("carrier_doppler_hz", "pseudorange_m")
TRACKED_MEASURES = (*ROLLING_MEASURES, "carrier_phase")
DIFFERENCES = ("doppler_diff", "doppler_diff2", "range_diff", "phase_diff")
ROLLING_STATISTICS = ("range_roll_mean", "range_roll_std", "doppler_roll_std")
JUMP_FLAG_COLUMNS = ("range_jump", "doppler_jump")
ENRICHED_MEASURES = (
    *MEASURES,
    *DIFFERENCES,
    *ROLLING_STATISTICS,
    *JUMP_FLAG_COLUMNS,
    *SIGNAL_FEATURES,
)


def difference(measure: str, window: WindowSpec) -> Column:
    """Return the first-order difference: the current value minus the previous row's."""
    return col(measure) - F.lag(measure).over(window)


def second_difference(measure: str, window: WindowSpec) -> Column:
    """Return the second-order difference: the current difference minus the previous row's."""
    previous_diff = F.lag(measure).over(window) - F.lag(measure, 2).over(window)
    return difference(measure, window) - previous_diff


def rolling_mean(
    measure: str, window: WindowSpec, width: int = ROLLING_WIDTH
) -> Column:
    """Return the mean of ``width`` rows ending at the current row; null if any value is missing."""
    return _mean_from_offsets(measure, _offsets(measure, window, width))


def rolling_std(measure: str, window: WindowSpec, width: int = ROLLING_WIDTH) -> Column:
    """Return the sample standard deviation over the same rows as ``rolling_mean``."""
    return _stddev_from_offsets(_offsets(measure, window, width))


def flag_jump(quantity: str, factor: float = JUMP_FACTOR) -> Column:
    """Return 1 where a ``range`` or ``doppler`` change exceeds ``factor`` rolling standard deviations.

    The window includes both readings, which bounds the ratio at sqrt(2 * (width - 1)). For five
    readings that is 2.83, so the default factor can only trigger with a wider window.
    """
    return threshold_flag(
        F.abs(f"{quantity}_diff"), col(f"{quantity}_roll_std") * factor
    )


def compute_channel_history(epochs: DataFrame, width: int = ROLLING_WIDTH) -> DataFrame:
    """Explode assembled epochs by channel and add ``DIFFERENCES`` and ``ROLLING_STATISTICS``.

    Each receiver channel is one time series, spanning gaps and satellite changes. Epochs are
    shuffled before they are exploded. ``phase_diff`` is omitted if the input has no carrier phase.
    """
    hourly_epochs = with_lookback_rows(epochs, before=max(width - 1, 2)).repartition(
        *RECEIVER_KEYS, "hour"
    )
    readings = explode_channels(hourly_epochs)
    window = hourly_window(*RECEIVER_KEYS, "channel")
    # Spark evaluates a window function once per reference, so project each offset to a column first.
    doppler_offsets, range_offsets = (
        {
            f"{name}_offset{n}": offset
            for n, offset in enumerate(_offsets(name, window, width))
        }
        for name in ROLLING_MEASURES
    )
    lagged = readings.withColumns(
        _build_difference_columns(readings, window) | doppler_offsets | range_offsets
    )
    statistics = {
        "range_roll_mean": _mean_from_offsets(
            "pseudorange_m", [*map(col, range_offsets)]
        ),
        "range_roll_std": _stddev_from_offsets([*map(col, range_offsets)]),
        "doppler_roll_std": _stddev_from_offsets([*map(col, doppler_offsets)]),
    }
    return (
        drop_lookback_rows(lagged)
        .withColumns(statistics)
        .drop(*doppler_offsets, *range_offsets)
    )


def enrich_readings(epochs: DataFrame) -> DataFrame:
    """Explode assembled epochs to one row per channel with all ``ENRICHED_MEASURES``."""
    jump_flags = {
        "range_jump": flag_jump("range"),
        "doppler_jump": flag_jump("doppler"),
    }
    return compute_channel_history(epochs).withColumns(
        {**jump_flags, **signal_columns()}
    )


def build_enriched_vectors(epochs: DataFrame) -> DataFrame:
    """Build feature vectors of each channel's ``ENRICHED_MEASURES`` followed by the statistics."""
    readings = enrich_readings(epochs).withColumn("reading", struct(*ENRICHED_MEASURES))
    # Include the hour in the grouping keys to reuse the window partitioning and avoid a shuffle.
    assembled = readings.groupBy(*RECEIVER_KEYS, "hour", "time").agg(
        *(
            expr(f"first(reading) FILTER (WHERE channel = {c}) AS ch{c}")
            for c in CHANNELS
        )
    )
    features = build_feature_vector(ENRICHED_MEASURES).alias("features")
    return with_statistics(assembled).select(*EPOCH_KEYS, features)


def compute_satellite_history(epochs: DataFrame) -> DataFrame:
    """Compute ``previous_time`` and ``DIFFERENCES`` per satellite track, regardless of channel.

    Idle channels are excluded. If several channels report the same satellite, the lowest is used.
    """
    with_satellites = epochs.withColumn(
        "satellites", array(*get_channel_columns("prn"))
    )
    lowest_channel = "array_position(satellites, prn) - 1"
    readings = explode_channels(with_satellites).filter(
        f"prn > 0 AND channel = {lowest_channel}"
    )
    track_keys = (*RECEIVER_KEYS, "prn")
    window = hourly_window(*track_keys)
    features = {
        "previous_time": F.lag("time").over(window),
        **_build_difference_columns(readings, window),
    }
    hourly_readings = with_lookback_rows(
        readings.drop("satellites"), before=2, series=track_keys
    )
    return drop_lookback_rows(hourly_readings.withColumns(features))


def _build_difference_columns(
    readings: DataFrame, window: WindowSpec
) -> dict[str, Column]:
    differences = {
        "doppler_diff": difference("carrier_doppler_hz", window),
        "doppler_diff2": second_difference("carrier_doppler_hz", window),
        "range_diff": difference("pseudorange_m", window),
    }
    if "carrier_phase" in readings.columns:
        differences["phase_diff"] = difference("carrier_phase", window)
    return differences


def _offsets(measure: str, window: WindowSpec, width: int) -> list[Column]:
    """Return a rolling window's lagged values as offsets from the current value.

    Offsets stay small even when ranges are large, which avoids precision loss. Using lags also
    avoids a sliding frame, which would re-aggregate the whole frame for every row.
    """
    return [F.lag(measure, lag).over(window) - col(measure) for lag in range(1, width)]


def _mean_from_offsets(measure: str, offsets: list[Column]) -> Column:
    return col(measure) + sum(offsets) / (len(offsets) + 1)


def _stddev_from_offsets(offsets: list[Column]) -> Column:
    width = len(offsets) + 1
    scale_factor = safe_scale_factor(sum(map(F.abs, offsets)))
    offsets = [offset * scale_factor for offset in offsets]
    variance_numerator = (
        width * sum(offset**2 for offset in offsets) - sum(offsets) ** 2
    )
    return sqrt(variance_numerator / (width * (width - 1))) / scale_factor
