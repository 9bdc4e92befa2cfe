"""Build the 114 features of an epoch: per-channel measures followed by cross-channel statistics.

Real satellites are independent of each other, while a single spoofing transmitter makes all
channels strong and similar. The mean and standard deviation across channels capture this.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, stddev_samp

from skysieve.functions.numeric import HUGE, SHRINK, overflow_safe_moment
from skysieve.operators.epochs import complete_epochs
from skysieve.schema import (
    CHANNEL_COLUMNS,
    COMPARED_QUANTITIES,
    EPOCH_KEYS,
    MEASURES,
    STATISTICS,
)

FEATURE_MEASURES = (*MEASURES, "corr_symmetry")


def build_featured_epochs(readings: DataFrame) -> DataFrame:
    """Assemble the complete epochs with all measures and statistics needed to build features."""
    return with_statistics(complete_epochs(readings, FEATURE_MEASURES))


def build_feature_vectors(readings: DataFrame) -> DataFrame:
    """Return the keys and the ``features`` vector of every complete epoch."""
    return build_featured_epochs(readings).select(
        *EPOCH_KEYS, build_feature_vector().alias("features")
    )


def build_statistic_aggregates() -> list[Column]:
    """Return the ten ``STATISTICS`` as aggregates over an epoch's readings, for use in reports."""
    return [
        overflow_safe_moment(agg_func, col(measure)).alias(f"{name}_{suffix}")
        for name, measure in COMPARED_QUANTITIES.items()
        for agg_func, suffix in ((avg, "mean"), (stddev_samp, "std"))
    ]


def with_statistics(
    epochs: DataFrame, statistics: Sequence[str] = STATISTICS
) -> DataFrame:
    """Add the requested ``STATISTICS`` (means and sample standard deviations) to assembled epochs.

    Nulls are ignored. Unlike ``build_statistic_aggregates``, this sums in channel order, so results
    are bit-identical regardless of input order, and equal values give exactly that value as the
    mean and a standard deviation of 0. The detectors need this because they use strict comparisons.
    """
    helper_exprs = []
    mean_exprs = []
    stddev_exprs = []
    for name in dict.fromkeys(statistic.rpartition("_")[0] for statistic in statistics):
        columns = get_channel_columns(COMPARED_QUANTITIES[name])
        first, count, scale, mean = (
            f"{name}_{suffix}" for suffix in ("first", "count", "factor", "mean")
        )
        non_null_count = " + ".join(
            f"double({column} IS NOT NULL)" for column in columns
        )
        max_abs = f"greatest({', '.join(f'abs({column})' for column in columns)})"
        helper_exprs += [
            f"coalesce({', '.join(columns)}) AS {first}",
            f"{non_null_count} AS {count}",
            f"IF({max_abs} > {HUGE!r}, {SHRINK!r}, 1D) AS {scale}",
        ]
        offset_sum = " + ".join(
            f"coalesce({column} * {scale} - {first} * {scale}, 0D)"
            for column in columns
        )
        mean_exprs.append(
            f"({first} * {scale} + ({offset_sum}) / greatest({count}, 1)) / {scale} AS {mean}"
        )
        if f"{name}_std" in statistics:
            residuals = (
                f"coalesce({column} * {scale} - {mean} * {scale}, 0D)"
                for column in columns
            )
            variance = f"({' + '.join(f'pow({residual}, 2)' for residual in residuals)}) / ({count} - 1)"
            # Readings near both extremes of the double range overflow the stddev, so clamp it.
            stddev = f"least(sqrt({variance}) / {scale}, {sys.float_info.max!r})"
            stddev_exprs.append(f"IF({count} > 1, {stddev}, NULL) AS {name}_std")
    return (
        epochs.selectExpr("*", *helper_exprs)
        .selectExpr("*", *mean_exprs)
        .selectExpr("*", *stddev_exprs)
        .select(*epochs.columns, *statistics)
    )


def get_channel_columns(measure: str) -> list[str]:
    """Return the nested column name of ``measure`` for each channel of an assembled epoch."""
    return [f"{channel}.{measure}" for channel in CHANNEL_COLUMNS]


def build_feature_table(featured_epochs: DataFrame) -> DataFrame:
    """Return the keys and one double column per feature, from ``prn_ch0`` to ``sym_std``."""
    measure_exprs = (
        f"double({channel}.{name}) AS {name}_{channel}"
        for channel in CHANNEL_COLUMNS
        for name in MEASURES
    )
    return featured_epochs.selectExpr(*EPOCH_KEYS, *measure_exprs, *STATISTICS)


def pack_channels(feature_table: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return a compact view of a feature table, with each channel's measures in one array."""
    array_exprs = (
        f"array({', '.join(f'{name}_{channel}' for name in MEASURES)}) AS {channel}"
        for channel in CHANNEL_COLUMNS
    )
    return feature_table.selectExpr(
        *EPOCH_KEYS, *passthrough_cols, *array_exprs, *STATISTICS
    )


def build_snapshot_vector(measures: Sequence[str] = MEASURES) -> Column:
    """Flatten an assembled epoch's measures into an array in channel order, preserving nulls."""
    measure_exprs = (
        f"double({channel}.{name})" for channel in CHANNEL_COLUMNS for name in measures
    )
    return expr(f"array({', '.join(measure_exprs)})")


def build_feature_vector(
    measures: Sequence[str] = MEASURES, fill_value: float = 0.0
) -> Column:
    """Build the model input: the snapshot, then the statistics, with ``fill_value`` for nulls."""
    columns = [f"{channel}.{name}" for channel in CHANNEL_COLUMNS for name in measures]
    filled_exprs = (
        f"coalesce({column}, double('{fill_value}'))"
        for column in (*columns, *STATISTICS)
    )
    return expr(f"array({', '.join(filled_exprs)})")
