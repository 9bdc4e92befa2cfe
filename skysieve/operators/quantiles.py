"""Compute exact quantiles on tables of any size.

Spark's ``percentile`` collects every distinct value of a group in one task, and sorting would
shuffle them all. This module locates the target ranks by iterative histogram refinement instead:

1. Count the values in bands of equal relative width, and keep the bands containing a target rank.
2. Split each remaining *bracket* into equal-width buckets, or into its distinct values once it is
   small enough, and count again. Repeat until each bracket contains one distinct value.

Every pass is a scan with a map-side aggregation, so only counts are shuffled. A million values
take two passes and billions take three. A band spans under 2**47 doubles and each pass divides it
by ``NUM_BUCKETS``, so no distribution takes more than five.

Input is in long format: an integer ``quantity`` ID from a small fixed set, and a ``value``.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, percentile_approx

from skysieve.operators.joins import lookup_join
from skysieve.storage import checkpoint, create_local_table, staged

QUARTILES = (0.25, 0.5, 0.75)

NUM_BUCKETS = 4096
FEW_VALUES = 65_536
# Approximate quantiles have a relative rank error of 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000

# Bands are 1/128 wide in log space. The log of every positive double is above -750.
_BAND_EXPR = "coalesce(int(signum(value) * (ln(abs(value)) + 750) * 128), 0)"
# A bracket has ``n`` values in [``low``, ``high``]; ``below`` of all ``n_values`` are smaller.
_BRACKET_COLUMNS = ("band", "n_values", "below", "n", "low", "high")


def unpivot_quantities(
    df: DataFrame,
    quantities: Mapping[str, Sequence[str]],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns into ``value``, with ``quantity`` as the 0-based index in ``quantities``."""
    struct_exprs = [
        f"struct({index} AS quantity, double({column}) AS value)"
        for index, columns in enumerate(quantities.values())
        for column in columns
    ]
    return df.selectExpr(*group_cols, f"inline(array({', '.join(struct_exprs)}))")


def compute_exact_quantiles(
    values: DataFrame, levels: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute linearly interpolated quantiles of each quantity, for any number of groups.

    Nulls are ignored. Returns one row per group and quantity that has values, with ``n_values``
    and a ``quantiles`` array.
    """
    banded = values.filter("value IS NOT NULL").withColumn("band", expr(_BAND_EXPR))
    return (
        _compute_grouped_quantiles(banded, levels, group_cols)
        if group_cols
        else _compute_global_quantiles(banded, levels)
    )


def compute_quantile_thresholds(
    df: DataFrame,
    threshold_cols: Mapping[str, Sequence[str]],
    level: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute each threshold as the exact quantile of its pooled source columns.

    Returns one row per group and one column per threshold, with no lineage back to ``df``.
    """
    quantiles = compute_exact_quantiles(
        unpivot_quantities(df, threshold_cols, group_cols), [level], group_cols
    )
    if group_cols:
        threshold_exprs = (
            expr(f"max(IF(quantity = {index}, quantiles[0], NULL)) AS {name}")
            for index, name in enumerate(threshold_cols)
        )
        return quantiles.groupBy(*group_cols).agg(*threshold_exprs)
    thresholds = {row.quantity: row.quantiles[0] for row in quantiles.collect()}
    schema = ", ".join(f"{name} double" for name in threshold_cols)
    return create_local_table(
        df.sparkSession, [map(thresholds.get, range(len(threshold_cols)))], schema
    )


def sketch_quantiles(value: Column | str, levels: Sequence[float] | float) -> Column:
    """Return a single-pass approximate quantile aggregate. Each quantile is an input value."""
    return percentile_approx(value, levels, SKETCH_ACCURACY)


def expand_quantile_columns(quantiles: Column, levels: Sequence[float]) -> list[Column]:
    """Expand an array of quantiles into columns named ``p25``, ``p50`` and so on."""
    return [quantiles[i].alias(f"p{level * 100:.0f}") for i, level in enumerate(levels)]


def _compute_global_quantiles(banded: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Compute ungrouped quantiles.

    There are at most two brackets per quantity and level, so they are collected to the driver.
    """
    spark, keys = banded.sparkSession, ["quantity"]
    brackets_df = _find_initial_brackets(banded, keys, levels)
    resolved = []
    while True:
        brackets = brackets_df.collect()
        resolved += [bracket for bracket in brackets if bracket.low == bracket.high]
        if not (
            unresolved := [
                bracket for bracket in brackets if bracket.low < bracket.high
            ]
        ):
            break
        lookup = broadcast(create_local_table(spark, unresolved, brackets_df.schema))
        brackets_df = _refine_brackets(
            banded.join(lookup, [*keys, "band"]), keys, levels
        )

    results = []
    for (quantity, n_values), group in groupby(
        sorted(resolved), lambda b: (b.quantity, b.n_values)
    ):
        brackets = list(group)
        quantiles = [_interpolate(brackets, level * (n_values - 1)) for level in levels]
        results.append((quantity, n_values, quantiles))
    return create_local_table(
        spark, results, "quantity int, n_values bigint, quantiles array<double>"
    )


def _interpolate(brackets: Sequence[Row], position: float) -> float:
    lower, upper = (
        next(
            bracket.low for bracket in brackets if 0 <= rank - bracket.below < bracket.n
        )
        for rank in (math.floor(position), math.ceil(position))
    )
    return lower + (upper - lower) * (position % 1)


def _compute_grouped_quantiles(
    banded: DataFrame, levels: Sequence[float], group_cols: Sequence[str]
) -> DataFrame:
    """Compute quantiles per group.

    The number of brackets grows with the number of groups, so they stay in a DataFrame.
    """
    keys = [*group_cols, "quantity"]
    with ExitStack() as stack:
        brackets = stack.enter_context(
            staged(_find_initial_brackets(banded, keys, levels))
        )
        while not (unresolved := brackets.filter("low < high")).isEmpty():
            bracketed = lookup_join(banded, unresolved, [*keys, "band"], stored=True)
            refined = _refine_brackets(bracketed, keys, levels)
            # Delete each pass's staged table only after the next one has been written.
            with stack.pop_all():
                next_brackets = brackets.filter("low = high").union(refined)
                brackets = stack.enter_context(staged(next_brackets))
        brackets = checkpoint(brackets)

    quantile_exprs = []
    for level in levels:
        lower, upper = (
            f"max(IF({_contains_rank_sql(level, end)}, low, NULL))"
            for end in ("floor", "ceil")
        )
        quantile_exprs.append(
            f"{lower} + ({upper} - {lower}) * ({_rank_position_sql(level)} % 1)"
        )
    quantile_array = expr(f"array({', '.join(quantile_exprs)}) AS quantiles")
    return brackets.groupBy(*keys, "n_values").agg(quantile_array)


def _find_initial_brackets(
    banded: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    n_values = F.sum("n").over(Window.partitionBy(*keys))
    return _filter_target_brackets(
        _count_by_bucket(banded, keys, "band").withColumn("n_values", n_values),
        keys,
        levels,
    )


def _refine_brackets(
    bracketed: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Narrow the brackets by one pass, given values joined to the brackets of their band."""
    bucket_expr = f"IF(n <= {FEW_VALUES}, value, floor((value - low) / (high - low) * {NUM_BUCKETS}))"
    in_bracket = bracketed.filter("value BETWEEN low AND high").selectExpr(
        *keys,
        "band",
        "n_values",
        "below AS below_bracket",
        "value",
        f"{bucket_expr} AS part",
    )
    bucket_counts = _count_by_bucket(
        in_bracket, [*keys, "band", "n_values", "below_bracket"], "part"
    )
    return _filter_target_brackets(
        bucket_counts.withColumn("below", expr("below + below_bracket")), keys, levels
    )


def _count_by_bucket(values: DataFrame, keys: Sequence[str], part: str) -> DataFrame:
    """Return each bucket's count, min and max, and the number of values in lower buckets."""
    window = Window.partitionBy(*keys).orderBy(part)
    return (
        values.groupBy(*keys, part)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("below", F.sum("n").over(window) - col("n"))
    )


def _filter_target_brackets(
    counts: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    predicates = (
        _contains_rank_sql(level, end) for level in levels for end in ("floor", "ceil")
    )
    return counts.filter(" OR ".join(predicates)).select(*keys, *_BRACKET_COLUMNS)


def _rank_position_sql(level: float) -> str:
    return f"({float(level)!r}D * (n_values - 1))"


def _contains_rank_sql(level: float, end: str) -> str:
    """Build a SQL predicate for whether a bracket contains a level's ``floor`` or ``ceil`` rank."""
    return f"({end}{_rank_position_sql(level)} - below BETWEEN 0 AND n - 1)"
