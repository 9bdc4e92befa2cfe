"""Data quality checks for raw readings and derived tables. Each aggregates before shuffling."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
)

from skysieve.operators.epochs import (
    assemble_epochs,
    is_complete,
    get_readings_for_epochs,
    completeness_aggregates,
    filter_timestamped_readings,
)
from skysieve.operators.features import get_channel_columns
from skysieve.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    unpivot_quantities,
    expand_quantile_columns,
)
from skysieve.operators.temporal import ENRICHED_MEASURES
from skysieve.schema import (
    CHANNELS,
    EPOCH_KEYS,
    FEATURES,
    MEASURES,
    NUM_NETWORK_INPUTS,
    READING_KEYS,
    RECEIVER_KEYS,
    SEQUENCE_LENGTH,
)


def summary_rows(df: DataFrame, select_lists: Sequence[str]) -> DataFrame:
    """Compute one row per list of aggregates in a single pass, even if ``df`` is empty."""
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return df.selectExpr(f"array({structs}) AS results").select(inline("results"))


def count_epoch_sizes(epochs: DataFrame) -> DataFrame:
    """Count epochs by ``n_rows``. In a valid log, every epoch has eight rows."""
    return epochs.groupBy("n_rows").agg(count("*").alias("n_epochs"))


def count_key_copies(readings: DataFrame) -> DataFrame:
    """Count how many (receiver, time, channel) keys occur once, twice and so on."""
    keyed_readings = filter_timestamped_readings(readings).filter(
        col("channel").isNotNull()
    )
    key_counts = keyed_readings.groupBy(*READING_KEYS).agg(
        count("*").alias("multiplicity")
    )
    return key_counts.groupBy("multiplicity").agg(count("*").alias("n_keys"))


def diagnose_epochs(readings: DataFrame) -> DataFrame:
    """Report epochs with missing, duplicate or invalid channels, or PRNs shared across channels."""
    # Invalid epochs are rare, so find them with a cheap pass and inspect only their readings.
    prn_exprs = ", ".join(f"greatest({prn}, 0)" for prn in get_channel_columns("prn"))
    tracked_prns = f"array_remove(array({prn_exprs}), 0)"
    has_distinct_prns = expr(
        f"size(array_distinct({tracked_prns})) = size({tracked_prns})"
    )
    invalid_epochs = assemble_epochs(readings, ["prn"]).filter(
        ~(is_complete() & has_distinct_prns)
    )

    count_columns = [f"on_ch{channel}" for channel in CHANNELS]
    prn_counts = (
        get_readings_for_epochs(readings, invalid_epochs)
        .groupBy(*EPOCH_KEYS, "prn")
        .agg(
            count("*").alias("n_rows"),
            *(
                expr(f"count_if(channel = {channel}) AS on_ch{channel}")
                for channel in CHANNELS
            ),
        )
    )
    n_channels = " + ".join(f"int({name} > 0)" for name in count_columns)
    epochs = prn_counts.groupBy(*EPOCH_KEYS).agg(
        *(expr(f"sum({name}) AS {name}") for name in ("n_rows", *count_columns)),
        expr(
            f"collect_list(prn) FILTER (WHERE prn > 0 AND {n_channels} > 1) AS shared_prns"
        ),
    )

    def build_channel_filter(condition: str) -> str:
        candidates = ", ".join(f"IF(on_ch{c} {condition}, {c}, -1)" for c in CHANNELS)
        return f"array_remove(array({candidates}), -1)"

    return epochs.selectExpr(
        *EPOCH_KEYS,
        "n_rows",
        f"{build_channel_filter('= 0')} AS missing_channels",
        f"{build_channel_filter('> 1')} AS repeated_channels",
        f"n_rows - ({' + '.join(count_columns)}) AS n_bad_channel",
        "sort_array(shared_prns) AS shared_prns",
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str], label: str = "column"
) -> DataFrame:
    """Return one row per column, with its name in ``label`` and null count in ``n_missing``."""
    null_flags = expr(f"array({', '.join(f'`{name}` IS NULL' for name in columns)})")
    null_cells = df.select(posexplode(null_flags).alias("position", "missing")).filter(
        "missing"
    )
    column_index = _column_index_rows(df, len(columns)).withColumn(
        "missing", lit(False)
    )
    n_missing = count_if("missing").alias("n_missing")
    counts = null_cells.union(column_index).groupBy("position").agg(n_missing)
    return counts.select(
        _name_at_position(columns, "position").alias(label), "n_missing"
    )


def count_complete_epochs(readings: DataFrame) -> DataFrame:
    """Count the readings, eight-row epochs and complete epochs of each receiver."""
    epoch_stats = readings.groupBy(*EPOCH_KEYS).agg(*completeness_aggregates())
    has_time = col("time").isNotNull()
    n_rows = col("n_rows")
    return epoch_stats.groupBy(*RECEIVER_KEYS).agg(
        F.sum(n_rows).alias("n_readings"),
        count_if(has_time & (n_rows == len(CHANNELS))).alias("n_eight_row"),
        count_if(has_time & is_complete()).alias("n_complete"),
    )


def count_stages(readings: DataFrame) -> DataFrame:
    """Count rows and values per row at each stage from readings to sequences, in one scan."""
    stages = {
        "raw": ("n_readings", len(MEASURES)),
        "eight_row": (f"n_eight_row * {len(CHANNELS)}", len(MEASURES)),
        "enriched": (f"n_complete * {len(CHANNELS)}", len(ENRICHED_MEASURES)),
        "epoch_features": ("n_complete", len(FEATURES)),
        "sequences": (
            f"greatest(n_complete - {SEQUENCE_LENGTH}, 0)",
            SEQUENCE_LENGTH * NUM_NETWORK_INPUTS,
        ),
    }
    return summary_rows(
        count_complete_epochs(readings),
        [
            f"'{stage}' AS stage, coalesce(sum({count_expr}), 0) AS n_rows, {n_values} AS n_values"
            for stage, (count_expr, n_values) in stages.items()
        ],
    )


def describe(df: DataFrame, columns: Mapping[str, str], label: str) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles per column.

    ``columns`` maps each display name, shown in the ``label`` column, to its source column.
    """
    values = unpivot_quantities(
        df, {name: [column] for name, column in columns.items()}
    )
    quartiles = compute_exact_quantiles(values, QUARTILES).drop("n_values")
    stats = values.groupBy("quantity").agg(
        expr("count(value) AS n_values"),
        expr("count(*) - count(value) AS n_missing"),
        expr("avg(value) AS mean_value"),
        expr("stddev_samp(value) AS std_value"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    )
    column_index = _column_index_rows(df, len(columns)).withColumnRenamed(
        "position", "quantity"
    )
    summary = column_index.join(stats, "quantity", "left").join(
        quartiles, "quantity", "left"
    )
    return summary.fillna(0, ["n_values", "n_missing"]).select(
        _name_at_position(columns, "quantity").alias(label),
        "n_values",
        "n_missing",
        "mean_value",
        "std_value",
        "min_value",
        *expand_quantile_columns(col("quantiles"), QUARTILES),
        "max_value",
    )


def preview(readings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` readings of each receiver, numbered by ``row_no``.

    Spark applies the limit within each input partition first, so the full log is never shuffled.
    """
    columns = ("time", "channel", *MEASURES)
    window = Window.partitionBy(*RECEIVER_KEYS).orderBy(
        *(asc_nulls_last(name) for name in columns)
    )
    numbered = readings.select(
        *RECEIVER_KEYS, row_number().over(window).alias("row_no"), *columns
    )
    return numbered.filter(col("row_no") <= limit)


def _column_index_rows(df: DataFrame, n_columns: int) -> DataFrame:
    """Return one row per column position, so every column is reported even if ``df`` is empty."""
    return df.sparkSession.range(n_columns, numPartitions=1).selectExpr(
        "int(id) AS position"
    )


def _name_at_position(names: Iterable[str], position_column: str) -> Column:
    return expr(f"array({', '.join(map(repr, names))})[{position_column}]")
