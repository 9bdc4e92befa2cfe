"""Convert between per-channel readings and one row per epoch.

An *assembled* epoch has the columns ``receiver_id``, ``time`` and ``ch0`` to ``ch7``, each a struct
of that channel's measures. Assembly is a single aggregation with fixed-size state, so partial
aggregation collapses even heavily duplicated readings before the shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    posexplode,
    struct,
)

from skysieve.functions.signal import corr_symmetry
from skysieve.operators.joins import lookup_join
from skysieve.schema import CHANNEL_COLUMNS, CHANNELS, EPOCH_KEYS, MEASURES
from skysieve.storage import collect_to_local_table

# Up to this many measures, a hash aggregate with one value per channel and measure is fastest.
# Above it, a sort aggregate with one struct per channel is faster.
_FEW_MEASURES = 5


def assemble_epochs(
    readings: DataFrame, measures: Sequence[str] = MEASURES, *aggregates: Column
) -> DataFrame:
    """Assemble every epoch, with its ``n_rows`` and a ``channel_mask`` of the channels present.

    ``measures`` and any additional ``aggregates`` may reference ``corr_symmetry``. Which reading
    is kept for a duplicate channel is unspecified, since such an epoch is not complete.
    """
    readings = filter_timestamped_readings(readings).withColumn(
        "corr_symmetry", corr_symmetry()
    )
    if len(measures) > _FEW_MEASURES:
        readings = readings.withColumn("reading", struct(*measures))
        agg_template = "first(reading) FILTER (WHERE channel = {channel})"
    else:
        measure_exprs = (
            f"max(IF(channel = {{channel}}, {name}, NULL)) AS {name}"
            for name in measures
        )
        agg_template = f"struct({', '.join(measure_exprs)})"
    channel_aggs = [
        expr(f"{agg_template.format(channel=c)} AS ch{c}") for c in CHANNELS if measures
    ]
    return readings.groupBy(*EPOCH_KEYS).agg(
        *completeness_aggregates(), *channel_aggs, *aggregates
    )


def merge_epochs(parts: DataFrame) -> DataFrame:
    """Merge partial epochs assembled from separate batches of readings."""
    channel_aggs = [
        expr(f"first(ch{c}) FILTER (WHERE getbit(channel_mask, {c}) = 1) AS ch{c}")
        for c in CHANNELS
    ]
    return parts.groupBy(*EPOCH_KEYS).agg(
        *merge_completeness_aggregates(), *channel_aggs
    )


def completeness_aggregates() -> list[Column]:
    """Return the ``n_rows`` and ``channel_mask`` aggregates required by ``is_complete``."""
    channel_bit = f"IF(channel BETWEEN 0 AND {CHANNELS[-1]}, shiftleft(1, channel), 0)"
    return [count("*").alias("n_rows"), expr(f"bit_or({channel_bit}) AS channel_mask")]


def merge_completeness_aggregates() -> list[Column]:
    """Return aggregates that merge partial results of ``completeness_aggregates``."""
    return [
        F.sum("n_rows").alias("n_rows"),
        bit_or("channel_mask").alias("channel_mask"),
    ]


def is_complete() -> Column:
    """Check whether an aggregated epoch has every channel exactly once and no other rows."""
    return expr(f"n_rows = {len(CHANNELS)} AND channel_mask = {2 ** len(CHANNELS) - 1}")


def may_have_been_complete() -> Column:
    """Check whether an aggregated epoch is complete or may have been before its latest readings."""
    return col("channel_mask") == 2 ** len(CHANNELS) - 1


def keep_complete(epochs: DataFrame) -> DataFrame:
    """Filter assembled epochs to the complete ones and drop ``n_rows`` and ``channel_mask``."""
    return epochs.filter(is_complete()).drop("n_rows", "channel_mask")


def complete_epochs(
    readings: DataFrame, measures: Sequence[str] = MEASURES, *aggregates: Column
) -> DataFrame:
    """Assemble the complete epochs, reading only the requested columns."""
    return keep_complete(assemble_epochs(readings, measures, *aggregates))


def explode_channels(epochs: DataFrame) -> DataFrame:
    """Explode assembled epochs into one row per channel, without a shuffle."""
    passthrough_columns = [
        name for name in epochs.columns if name not in CHANNEL_COLUMNS
    ]
    channels = posexplode(array(*CHANNEL_COLUMNS)).alias("channel", "reading")
    return epochs.select(*passthrough_columns, channels).select(
        *passthrough_columns, "channel", "reading.*"
    )


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null ``time``, which cannot be assigned to an epoch."""
    return readings.filter(col("time").isNotNull())


def count_rows_per_epoch(readings: DataFrame) -> DataFrame:
    """Count each epoch's rows as ``n_rows``, including duplicates and invalid channels."""
    return (
        filter_timestamped_readings(readings)
        .groupBy(*EPOCH_KEYS)
        .agg(count("*").alias("n_rows"))
    )


def filter_by_epoch_size(readings: DataFrame, size: int = len(CHANNELS)) -> DataFrame:
    """Return the readings of epochs with exactly ``size`` rows, regardless of their channels.

    Epochs of other sizes are rare, so they form the lookup side of an anti join.
    """
    excluded_epochs = (
        count_rows_per_epoch(readings).filter(col("n_rows") != size).select(*EPOCH_KEYS)
    )
    return lookup_join(
        filter_timestamped_readings(readings), excluded_epochs, EPOCH_KEYS, "left_anti"
    )


def get_readings_for_epochs(readings: DataFrame, epochs: DataFrame) -> DataFrame:
    """Return the readings of the given epochs, such as those that raised alarms."""
    return lookup_join(readings, epochs.select(*EPOCH_KEYS), EPOCH_KEYS, "left_semi")


def get_first_complete_readings(readings: DataFrame, n_epochs: int) -> DataFrame:
    """Return the readings of the first ``n_epochs`` complete epochs, found from key columns only."""
    # Wrap the join key in a struct so that null receiver IDs also match.
    join_key = struct(*EPOCH_KEYS)
    first_epochs = (
        complete_epochs(readings, ())
        .orderBy(*EPOCH_KEYS)
        .limit(n_epochs)
        .select(join_key.alias("epoch"))
    )
    return readings.join(
        broadcast(collect_to_local_table(first_epochs)),
        join_key == col("epoch"),
        "left_semi",
    )


def pivot_readings(
    readings: DataFrame, measures: Iterable[str] = MEASURES
) -> DataFrame:
    """Pivot readings to one row per epoch, complete or not, with an array of doubles per channel.

    A missing channel yields nulls without shifting the others; a duplicate channel yields the
    maximum of each measure.
    """
    measure_exprs = ", ".join(
        f"double(max(IF(channel = {{channel}}, {name}, NULL)))" for name in measures
    )
    channel_aggs = [
        expr(f"array({measure_exprs.format(channel=c)}) AS ch{c}") for c in CHANNELS
    ]
    return filter_timestamped_readings(readings).groupBy(*EPOCH_KEYS).agg(*channel_aggs)
