"""Robust and standard scaling of ``features`` arrays.

A fitted *scaling* is a table with a ``centre`` and a ``divisor`` per ``feature_no``. Spark's
built-in scalers are unsuitable here: they approximate quartiles, use the sample standard deviation,
and zero out the outliers of a feature with no spread, which are the values a detector needs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    posexplode_outer,
    sort_array,
    stddev_pop,
    struct,
)

from skysieve.functions.numeric import steady_mean, overflow_safe_moment
from skysieve.operators.joins import join_group_statistics
from skysieve.operators.quantiles import (
    QUARTILES,
    compute_exact_quantiles,
    sketch_quantiles,
)

# Upper bound on the size of one group's scaling parameters, stored as two arrays of doubles.
_SCALING_ROW_BYTES = 2 * 8 * 512


def fit_robust_scaling(vectors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's exact median and interquartile range. A zero range uses divisor 1."""
    values = _explode_features(vectors, group_cols).withColumnRenamed(
        "feature_no", "quantity"
    )
    quartiles = compute_exact_quantiles(
        values, QUARTILES, group_cols
    ).withColumnRenamed("quantity", "feature_no")
    return _scaling_from_quartiles(quartiles, group_cols)


def fit_approximate_robust_scaling(
    vectors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Approximate ``fit_robust_scaling`` using single-pass quantile sketches."""
    grouped = _explode_features(vectors, group_cols).groupBy(*group_cols, "feature_no")
    quartiles = grouped.agg(
        count("*").alias("n_values"),
        sketch_quantiles("value", QUARTILES).alias("quantiles"),
    )
    return _scaling_from_quartiles(quartiles, group_cols)


def fit_standard_scaling(
    vectors: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute means and the population standard ``deviation``. Constant features use divisor 1."""
    value = col("value")
    grouped = _explode_features(vectors, group_cols).groupBy(*group_cols, "feature_no")
    return grouped.agg(
        overflow_safe_moment(steady_mean, value).alias("centre"),
        overflow_safe_moment(stddev_pop, value).alias("deviation"),
    ).withColumn("divisor", expr("IF(deviation > 0, deviation, 1D)"))


def apply_scaling(
    vectors: DataFrame, scaling: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each element of ``features`` with (element - centre) / divisor."""
    if not group_cols:
        return vectors.withColumn("features", _scale_with_literals(scaling))
    sorted_params = sort_array(collect_list(struct("feature_no", "centre", "divisor")))
    group_params = scaling.groupBy(*group_cols).agg(
        sorted_params["centre"].alias("centres"),
        sorted_params["divisor"].alias("divisors"),
    )
    scaled = expr("transform(features, (x, i) -> (x - centres[i]) / divisors[i])")
    joined = join_group_statistics(
        vectors, group_params, group_cols, _SCALING_ROW_BYTES
    )
    return joined.withColumn("features", scaled).select(*vectors.columns)


def robust_scale(vectors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Centre every feature on its median and divide it by its interquartile range."""
    return apply_scaling(vectors, fit_robust_scaling(vectors, group_cols), group_cols)


def standard_scale(vectors: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Standardize every feature to its z-score."""
    return apply_scaling(vectors, fit_standard_scaling(vectors, group_cols), group_cols)


def _scale_with_literals(scaling: DataFrame) -> Column:
    """Scale ``features`` with inlined literals, several times faster than a per-element lambda."""
    params = sorted(scaling.select("feature_no", "centre", "divisor").collect())
    element_exprs = (
        f"(features[{index}] - double('{centre!r}')) / double('{divisor!r}')"
        for index, centre, divisor in params
    )
    # The ``forall`` lambda excludes this expression from whole-stage codegen, where it would
    # produce a method too large for the JVM to compile.
    return expr(f"""IF(
        forall(array(features), vector -> size(vector) = {len(params)}),
        CAST(array({", ".join(element_exprs)}) AS array<double>),
        raise_error('the scaling was fitted on vectors of another length'))""")


def _explode_features(vectors: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return vectors.select(
        *group_cols, posexplode_outer("features").alias("feature_no", "value")
    )


def _scaling_from_quartiles(
    quartiles: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return quartiles.selectExpr(
        *group_cols,
        "feature_no",
        "n_values AS n_epochs",
        "quantiles[0] AS p25",
        "quantiles[1] AS centre",
        "quantiles[2] AS p75",
        "IF(quantiles[2] > quantiles[0], quantiles[2] - quantiles[0], 1D) AS divisor",
    )
