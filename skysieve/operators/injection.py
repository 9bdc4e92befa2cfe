"""Inject planned faults into readings to test the detectors without labelled data.

A plan covers a time range of one receiver. A range join would compare every reading of a
high-volume receiver with each of its plans. Instead, each range is split into aligned *bins* of
1, 16, 256, ... seconds, at most 30 of each size, and a timestamp falls in exactly one bin per size.
Plans and epochs are pre-aggregated per bin and then equi-joined, so the cost stays linear
regardless of plan length or overlap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from skysieve.functions.numeric import finite_or_null
from skysieve.operators.epochs import filter_timestamped_readings
from skysieve.operators.joins import lookup_join
from skysieve.schema import EPOCH_KEYS, RECEIVER_KEYS
from skysieve.storage import checkpoint

# Maps each offset column of a plan to the measure it is added to.
OFFSET_TO_MEASURE = {
    "cn0_offset": "cn0",
    "ec_offset": "ec",
    "range_offset": "pseudorange_m",
    "doppler_offset": "carrier_doppler_hz",
}

_BIN_KEYS = (*RECEIVER_KEYS, "shift", "cell")


def split_plans_into_bins(plans: DataFrame) -> DataFrame:
    """Split each plan's range into bins, each covering the times where ``time >> shift == cell``.

    Ranges are inclusive at both ends. A null or reversed range produces no bins.
    """

    def is_covered_sql(bin_id: str, shift: str) -> str:
        bin_start = f"({bin_id} << {shift})"
        bin_end = f"(({bin_id} << {shift}) | ~(-1L << {shift}))"
        return f"({bin_start} >= start_time AND {bin_end} <= end_time)"

    # A bin is used if the range covers it but not its parent, so only bins near the ends qualify.
    candidate_bins = """array_union(
        sequence(first_cell, least(first_cell | 15, last_cell)),
        sequence(greatest(last_cell & ~15, first_cell), last_cell))"""
    parent_covered = f"shift < 60 AND {is_covered_sql('(cell >> 4)', '(shift + 4)')}"
    return checkpoint(
        plans.filter("start_time <= end_time")
        .selectExpr("*", "explode(sequence(0, 60, 4)) AS shift")
        .selectExpr(
            "*", "start_time >> shift AS first_cell", "end_time >> shift AS last_cell"
        )
        .selectExpr("*", f"explode({candidate_bins}) AS cell")
        .filter(f"{is_covered_sql('cell', 'shift')} AND NOT ({parent_covered})")
        .select("plan_id", *_BIN_KEYS, *OFFSET_TO_MEASURE)
    )


def compute_epoch_offsets(readings: DataFrame, plan_bins: DataFrame) -> DataFrame:
    """Return one row per epoch covered by any plan, with each offset summed over those plans."""
    offset_sums = [
        coalesce(F.sum(name), lit(0.0)).alias(name) for name in OFFSET_TO_MEASURE
    ]
    epoch_bins = _explode_into_bins(
        filter_timestamped_readings(readings).select(*EPOCH_KEYS),
        _get_bin_shifts(plan_bins),
    )
    matches = lookup_join(
        epoch_bins, plan_bins.groupBy(*_BIN_KEYS).agg(*offset_sums), _BIN_KEYS
    )
    return matches.distinct().groupBy(*EPOCH_KEYS).agg(*offset_sums)


def inject_offsets(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Apply offsets from ``compute_epoch_offsets`` and mark matching readings as ``injected``."""
    joined = lookup_join(
        readings, offsets.withColumn("injected", lit(1)), EPOCH_KEYS, "left"
    )
    adjusted_measures = {
        measure: finite_or_null(col(measure) + coalesce(col(offset), lit(0.0)))
        for offset, measure in OFFSET_TO_MEASURE.items()
    }
    injected = coalesce(col("injected"), lit(0)).alias("injected")
    return joined.withColumns(adjusted_measures).select(*readings.columns, injected)


def count_plan_hits(
    plans: DataFrame, plan_bins: DataFrame, epochs: DataFrame, flag_col: str
) -> DataFrame:
    """Count the flagged and missed epochs in each plan's range and find the first hit time."""
    epoch_bins = _explode_into_bins(
        epochs.select(*EPOCH_KEYS, flag_col), _get_bin_shifts(plan_bins)
    )
    is_hit = col(flag_col) == 1
    bin_counts = (
        lookup_join(
            epoch_bins, plan_bins.select(*_BIN_KEYS).distinct(), _BIN_KEYS, "left_semi"
        )
        .groupBy(*_BIN_KEYS)
        .agg(
            count("*").alias("n_epochs"),
            count_if(is_hit).alias("n_hit"),
            F.min(when(is_hit, col("time"))).alias("first_hit_time"),
        )
    )
    plan_bin_counts = lookup_join(plan_bins, bin_counts, _BIN_KEYS)
    zero_counts = plans.selectExpr("plan_id", "0L AS n_epochs", "0L AS n_hit")
    return (
        plan_bin_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("plan_id")
        .agg(
            F.sum("n_epochs").alias("n_epochs"),
            F.sum("n_hit").alias("n_hit"),
            expr("sum(n_epochs - n_hit) AS n_missed"),
            F.min("first_hit_time").alias("first_hit_time"),
        )
    )


def _get_bin_shifts(plan_bins: DataFrame) -> list[int]:
    """Collect the distinct bit shifts used by the plans (at most sixteen)."""
    return sorted(plan_bins.agg(collect_set("shift")).first()[0]) or [0]


def _explode_into_bins(df: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Explode each row into one row per bin size, with the bin that contains its ``time``."""
    exploded = df.withColumn("shift", explode(lit(list(shifts))))
    return exploded.withColumn("cell", expr("time >> shift"))
