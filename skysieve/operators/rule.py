"""Physics-based detection rule: a spoofer distorts and overpowers all channels at once.

An epoch is flagged when its *mean* correlator asymmetry or signal strength is above a threshold
that only 2% of *individual readings* exceed. One faulty satellite is unlikely to raise the mean
that far, but an attack on all channels can.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skysieve.functions.numeric import THRESHOLD_QUANTILE, any_flag, threshold_flag
from skysieve.operators.epochs import complete_epochs
from skysieve.operators.features import get_channel_columns, with_statistics
from skysieve.operators.joins import join_group_statistics
from skysieve.operators.quantiles import (
    compute_exact_quantiles,
    unpivot_quantities,
    compute_quantile_thresholds,
    sketch_quantiles,
)
from skysieve.storage import create_local_table

RULE_MEASURES = ("corr_symmetry", "cn0")
RULE_MEANS = ("sym_mean", "cn0_mean")
# Maps each threshold to the per-channel columns of an assembled epoch that it is computed from.
RULE_THRESHOLD_COLUMNS = {
    "sym_cut": get_channel_columns("corr_symmetry"),
    "cn0_cut": get_channel_columns("cn0"),
}


def build_rule_epochs(readings: DataFrame) -> DataFrame:
    """Assemble the complete epochs with only the rule's two measures and their means."""
    return with_rule_means(complete_epochs(readings, RULE_MEASURES))


def with_rule_means(epochs: DataFrame) -> DataFrame:
    """Add ``RULE_MEANS`` to epochs that were assembled with ``RULE_MEASURES``."""
    return with_statistics(epochs, RULE_MEANS)


def compute_rule_thresholds(
    epochs: DataFrame, group_cols: Sequence[str] = (), level: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Compute ``sym_cut`` and ``cn0_cut`` as exact quantiles of the assembled epochs' readings."""
    return compute_quantile_thresholds(
        epochs, RULE_THRESHOLD_COLUMNS, level, group_cols
    )


def describe_thresholds(
    epochs: DataFrame, level: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Return one row per ``quantity`` with ``n_values`` and the fleet-wide ``threshold``."""
    quantiles = compute_exact_quantiles(
        unpivot_quantities(epochs, RULE_THRESHOLD_COLUMNS), [level]
    ).collect()
    stats_by_quantity = {
        row.quantity: (row.n_values, *row.quantiles) for row in quantiles
    }
    rows = (
        (name, *stats_by_quantity.get(index, (0, None)))
        for index, name in enumerate(RULE_MEASURES)
    )
    schema = "quantity string, n_values bigint, threshold double"
    return create_local_table(epochs.sparkSession, rows, schema)


def approximate_rule_thresholds(
    epochs: DataFrame, level: float = THRESHOLD_QUANTILE
) -> DataFrame:
    """Approximate ``compute_rule_thresholds`` fleet-wide using single-pass quantile sketches."""
    threshold_exprs = (
        sketch_quantiles(when(col("quantity") == index, col("value")), level).alias(
            name
        )
        for index, name in enumerate(RULE_THRESHOLD_COLUMNS)
    )
    return unpivot_quantities(epochs, RULE_THRESHOLD_COLUMNS).agg(*threshold_exprs)


def apply_rule(
    epochs: DataFrame, thresholds: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the thresholds and ``rule_spoofed`` to epochs that have ``sym_mean`` and ``cn0_mean``."""
    exceeded = (
        threshold_flag(col(mean), col(threshold))
        for mean, threshold in zip(RULE_MEANS, RULE_THRESHOLD_COLUMNS)
    )
    return join_group_statistics(epochs, thresholds, group_cols).withColumn(
        "rule_spoofed", any_flag(*exceeded)
    )


def with_rule_flag(epochs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Apply the rule using thresholds computed from the same epochs."""
    return apply_rule(epochs, compute_rule_thresholds(epochs, group_cols), group_cols)
