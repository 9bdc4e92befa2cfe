"""Skew-aware joins for lookup tables and per-group statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, lit, struct

from skysieve.storage import checkpoint, collect_to_local_table

# Maximum estimated size of a broadcast table.
BROADCAST_BYTES = 64 * 2**20
# A key with more rows than this is a hot key. Only the ``MAX_HOT_KEYS`` largest get skew handling;
# any key beyond that limit has under a ten-thousandth of the rows.
HOT_KEY_ROWS = 250_000
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame, n_rows: int, row_bytes: int | None = None) -> bool:
    """Return whether ``df`` is small enough to broadcast. Pass ``row_bytes`` if it has arrays."""
    return n_rows * (row_bytes or 16 * len(df.columns)) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df, n_rows) else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_bytes: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join ``df`` with a ``lookup`` table that has at most a few rows per join key.

    The lookup is counted first and broadcast if it is small. Otherwise only its rows for the hot
    keys are broadcast, so the skewed rows of ``df`` keep their partitioning, and the remaining keys
    use a shuffle join. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup
    is checkpointed unless ``stored`` indicates that it is already materialized.
    """
    lookup = lookup if stored else checkpoint(lookup)
    keys = list(keys)
    if fits_broadcast(lookup, lookup.count(), row_bytes):
        return df.join(broadcast(lookup), keys, how)

    hot_key_counts = df.groupBy(*keys).count().filter(col("count") > HOT_KEY_ROWS)
    top_keys = hot_key_counts.orderBy(desc("count")).limit(MAX_HOT_KEYS)
    hot_keys = collect_to_local_table(top_keys.select(struct(*keys).alias("hot_key")))
    if hot_keys.isEmpty():
        return df.join(lookup, keys, how)

    def join_hot_keys(table: DataFrame, join_type: str) -> DataFrame:
        return table.join(
            broadcast(hot_keys), struct(*keys) == col("hot_key"), join_type
        )

    hot_joined = join_hot_keys(df, "left_semi").join(
        broadcast(join_hot_keys(lookup, "left_semi")), keys, how
    )
    return hot_joined.unionByName(
        join_hot_keys(df, "left_anti").join(lookup, keys, how)
    )


def join_group_statistics(
    df: DataFrame,
    statistics: DataFrame,
    group_cols: Sequence[str] = (),
    row_bytes: int | None = None,
) -> DataFrame:
    """Left-join ``statistics``, which has one row per group, onto ``df`` by ``group_cols``.

    Without ``group_cols``, ``statistics`` is a single row whose values are added as literals.
    Groups without statistics get nulls.
    """
    if group_cols:
        return lookup_join(df, statistics, group_cols, "left", row_bytes)
    (stats_row,) = statistics.collect() or [None]
    return df.withColumns(
        {
            field.name: lit(stats_row[field.name] if stats_row else None).cast(
                field.dataType
            )
            for field in statistics.schema
        }
    )


def with_aggregates(
    df: DataFrame, group_cols: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return join_group_statistics(
        df, df.groupBy(*group_cols).agg(*agg_exprs), group_cols
    )
