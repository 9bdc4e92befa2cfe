"""Order-dependent operations on a receiver's epochs, partitioned by hour.

Window frames are measured in epochs and span any gap in time. Partitioning by receiver alone would
put its entire log into one task, so windows are partitioned by receiver and hour, which is at most
3,600 epochs. Dependencies across hour boundaries are resolved on a summary with one row per hour.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    flatten,
    inline,
    inline_outer,
    lag,
    lead,
    lit,
    reverse,
    row_number,
    sort_array,
    struct,
)

from skysieve.functions.clock import hour_bucket
from skysieve.functions.numeric import flag
from skysieve.schema import RECEIVER_KEYS

# Number of epochs in the centred window used to smooth alarms.
SMOOTHING_WIDTH = 5


def with_lookback_rows(
    df: DataFrame, before: int, series: Sequence[str] = RECEIVER_KEYS
) -> DataFrame:
    """Assign rows to an ``hour`` and copy the ``before`` preceding rows into each hour.

    ``time`` must be unique within a series. The copies are marked ``borrowed``. An
    ``hourly_window`` then behaves like a window over the whole series for a lookback of up to
    ``before`` rows. Use ``drop_lookback_rows`` to remove the copies afterwards.

    Originals and copies have the same columns, so Spark reuses one upstream shuffle for both.
    Each hour's last rows are selected before they are shuffled, and only their counts end up in a
    single task.
    """
    hourly = df.withColumn("hour", hour_bucket())
    rank_from_end = row_number().over(
        Window.partitionBy(*series, "hour").orderBy(desc("time"))
    )
    tail_rows = hourly.withColumn("place", rank_from_end).filter(col("place") <= before)
    # With a hash in the join key, both sides of the join need all columns and so share one scan.
    hourly_tails = tail_rows.groupBy(*series, "hour").agg(
        struct(*series, "hour", bit_xor(F.hash(*df.columns))).alias("key"),
        collect_list(struct("place", *df.columns)).alias("last"),
        count("*").alias("n"),
    )
    # An hour may contain a single row, so a lookback of n rows can span n hours.
    desc_window = Window.partitionBy(*series).orderBy(desc("hour"))
    target_hours = collect_list(struct("hour", "through")).over(
        desc_window.rowsBetween(-before, -1)
    )
    copy_targets = hourly_tails.withColumn(
        "through", F.sum("n").over(desc_window)
    ).select("key", expr("through - n AS since"), target_hours.alias("borrowers"))
    lookback_rows = (
        hourly_tails.join(copy_targets, "key")
        .select("since", "borrowers", inline_outer("last"))
        .withColumn("borrower", explode("borrowers"))
        .filter(expr("since + place - borrower.through") <= before)
        .select(*df.columns, "borrower.hour", lit(True))
    )
    return hourly.withColumn("borrowed", lit(False)).union(lookback_rows)


def hourly_window(*series: str) -> WindowSpec:
    """Return a window partitioned by ``series`` and ``hour`` and ordered by ``time``."""
    return Window.partitionBy(*series, "hour").orderBy("time")


def drop_lookback_rows(df: DataFrame) -> DataFrame:
    """Drop the copies added by ``with_lookback_rows``."""
    return df.filter(~col("borrowed")).drop("borrowed")


def smooth_flags(
    epochs: DataFrame, flag_cols: Mapping[str, str], width: int = SMOOTHING_WIDTH
) -> DataFrame:
    """Smooth flags into continuous alarms. ``flag_cols`` maps output columns to source flags.

    An epoch is an alarm if any of the ``width`` epochs centred on it is flagged. No alarms are
    raised at either end of a receiver's log, where the window is incomplete. Also adds ``hour``.
    """
    if width < 3 or width % 2 == 0:
        raise ValueError(f"the smoothing width must be odd and at least 3, not {width}")
    radius = width // 2
    window = hourly_window(*RECEIVER_KEYS).rowsBetween(-radius, radius)
    is_full = count("*").over(window) == width
    smoothed = {
        name: flag(is_full & (F.max(source).over(window) == 1))
        for name, source in flag_cols.items()
    }
    hourly = epochs.withColumns({"hour": hour_bucket(), "borrowed": lit(False)})
    boundary_flags = _get_boundary_flags(hourly, set(flag_cols.values()), radius)
    return drop_lookback_rows(
        hourly.unionByName(boundary_flags, allowMissingColumns=True).withColumns(
            smoothed
        )
    )


def _get_boundary_flags(
    hourly: DataFrame, flag_cols: Iterable[str], radius: int
) -> DataFrame:
    """Return the flags of the ``radius`` epochs before and after each hour.

    The flags are small enough to be carried in the hourly summary.
    """
    sorted_flags = sort_array(collect_list(struct("time", *flag_cols)))
    boundaries = hourly.groupBy(*RECEIVER_KEYS, "hour").agg(
        F.slice(sorted_flags, 1, radius).alias("head"),
        F.slice(reverse(sorted_flags), 1, radius).alias("tail"),
    )
    window = Window.partitionBy(*RECEIVER_KEYS).orderBy("hour")
    preceding = reverse(collect_list("tail").over(window.rowsBetween(-radius, -1)))
    following = collect_list("head").over(window.rowsBetween(1, radius))
    nearest = concat(
        *(F.slice(flatten(side), 1, radius) for side in (preceding, following))
    )
    return boundaries.withColumn("nearest", nearest).select(
        *RECEIVER_KEYS, "hour", inline("nearest"), lit(True).alias("borrowed")
    )


def number_epochs(epochs: DataFrame) -> DataFrame:
    """Add ``epoch_no``, a 1-based row number per receiver in time order."""
    hourly = epochs.withColumn("hour", hour_bucket())
    running_count = F.sum("count").over(
        Window.partitionBy(*RECEIVER_KEYS).orderBy("hour")
    )
    offsets = hourly.groupBy(*RECEIVER_KEYS, "hour").count()
    offsets = offsets.select(
        *RECEIVER_KEYS, "hour", (running_count - col("count")).alias("earlier")
    )
    epoch_no = col("earlier") + row_number().over(hourly_window(*RECEIVER_KEYS))
    numbered = hourly.join(offsets, [*RECEIVER_KEYS, "hour"]).withColumn(
        "epoch_no", epoch_no
    )
    return numbered.select(*epochs.columns, "epoch_no")


def find_flagged_runs(epochs: DataFrame, flag_col: str = "spoofed") -> DataFrame:
    """Find the maximal runs of consecutive flagged epochs for each receiver.

    Returns ``start_time``, ``end_time``, ``n_epochs`` and ``peak_confidence`` for each run.
    """
    return merge_hourly_runs(find_hourly_runs(epochs, flag_col))


def find_hourly_runs(epochs: DataFrame, flag_col: str = "spoofed") -> DataFrame:
    """Find all flagged runs within each hour, plus any clean runs at its start or end."""
    if "hour" not in epochs.columns:
        epochs = epochs.withColumn("hour", hour_bucket())
    window = hourly_window(*RECEIVER_KEYS)
    lagged = epochs.select(
        *RECEIVER_KEYS,
        "hour",
        "time",
        "confidence",
        (col(flag_col) == 1).alias("flagged"),
        lag(col(flag_col) == 1).over(window).alias("previous"),
        lead("time").over(window).isNull().alias("closes_hour"),
    )
    run_no = count_if(col("flagged") != col("previous")).over(window)
    return (
        lagged.withColumn("run_no", run_no)
        .groupBy(*RECEIVER_KEYS, "hour", "run_no", "flagged")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            count("*").alias("n_epochs"),
            F.max("confidence").alias("peak_confidence"),
            bool_or(col("previous").isNull()).alias("opens_hour"),
            bool_or("closes_hour").alias("closes_hour"),
        )
        .filter("flagged OR opens_hour OR closes_hour")
        .drop("hour", "run_no")
    )


def merge_hourly_runs(runs: DataFrame) -> DataFrame:
    """Merge flagged runs from ``find_hourly_runs`` that continue into the receiver's next hour."""
    # Runs that touch no hour boundary are complete and get their own window partition, so at most
    # two runs per hour go to the receiver's shared partition.
    keyed_runs = runs.withColumn(
        "alone", expr("IF(opens_hour OR closes_hour, NULL, start_time)")
    )
    window = Window.partitionBy(*RECEIVER_KEYS, "alone").orderBy("start_time")
    is_continuation = col("opens_hour") & lag("flagged", default=False).over(window)
    return (
        keyed_runs.withColumn("continues", is_continuation)
        .withColumn("run_no", count_if(~col("continues")).over(window))
        .filter("flagged")
        .groupBy(*RECEIVER_KEYS, "alone", "run_no")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_epochs").alias("n_epochs"),
            F.max("peak_confidence").alias("peak_confidence"),
        )
        .drop("alone", "run_no")
    )
