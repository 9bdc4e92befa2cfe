"""Distribute each group's work across a number of tasks that scales with its size.

A group's rows are split into ``n_shards`` shards, its model is replicated to each, and the shard
results are summed. Replication and aggregation both use a tree, so no task handles more than
``FAN`` models or partial sums per group.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

FAN = 64
# Collecting up to this many partial sums is cheaper than running another aggregation stage.
MAX_COLLECTED_VECTORS = 4


def fan_out(models: DataFrame, group_keys: Sequence[str], max_shards: int) -> DataFrame:
    """Replicate each row to every ``shard`` below its ``n_shards`` (at most ``max_shards``)."""
    replicas = models.withColumn("shard", lit(0).cast("bigint"))
    for stride in _reduction_strides(max_shards):
        if stride > 1:
            replicas = replicas.repartition(stride, *group_keys, "shard")
        shards_expr = (
            f"sequence(shard, least(n_shards, {stride * FAN}L) - 1, {stride}L)"
        )
        replicas = replicas.withColumn("shard", explode(expr(shards_expr)))
    return replicas


def tree_reduce_partials(
    partials: DataFrame, group_keys: Sequence[str], max_shards: int
) -> DataFrame:
    """Sum the ``total`` vectors in stages until each group has at most ``FAN`` shards left."""

    def sum_partials(rows: pa.Table) -> pa.Table:
        key_row = rows.select([*group_keys, "shard"]).slice(0, 1)
        return key_row.append_column(
            "total", pa.array([sum_vectors(rows["total"]).tobytes()])
        )

    for stride in reversed(_reduction_strides(max_shards)[1:]):
        grouped = partials.withColumn("shard", col("shard") % stride).groupBy(
            *group_keys, "shard"
        )
        partials = grouped.applyInArrow(
            sum_partials, partials.select(*group_keys, "shard", "total").schema
        )
    return partials


def collect_partial_sums(partials: DataFrame, n_shards: int) -> pa.ChunkedArray:
    """Collect at most ``MAX_COLLECTED_VECTORS`` vectors that sum to the ``total`` of all shards."""

    def sum_partials(rows: pa.Table) -> pa.Table:
        return pa.table(
            {"total": [sum_vectors(rows.sort_by("shard")["total"]).tobytes()]}
        )

    if n_shards > MAX_COLLECTED_VECTORS:
        partials = (
            tree_reduce_partials(partials, (), n_shards)
            .groupBy()
            .applyInArrow(sum_partials, "total binary")
        )
    return partials.toArrow()["total"]


def cogroup_with_partitions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_partitions: int
):
    """Cogroup two DataFrames, which may share lineage, using a fixed number of partitions.

    Model work is compute-heavy relative to its data, so Spark must not coalesce partitions by size.
    """
    repartitioned = (
        df.toDF(*df.columns).repartition(n_partitions, *keys) for df in (left, right)
    )
    left_groups, right_groups = (df.groupBy(*keys) for df in repartitioned)
    return left_groups.cogroup(right_groups)


def estimate_task_count(spark: SparkSession, n_rows: int, shard_size: int) -> int:
    """Target up to three tasks per core, or more if a task would get over eight full shards."""
    target_tasks = 3 * spark.sparkContext.defaultParallelism
    return max(min(target_tasks, n_rows), n_rows // (8 * shard_size), 1)


def sum_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return the element-wise sum of the float64 vectors in a binary column."""
    return sum(np.frombuffer(vector.as_buffer()) for vector in vectors)


def _reduction_strides(max_shards: int) -> list[int]:
    strides = [1]
    while strides[-1] * FAN < max_shards:
        strides.append(strides[-1] * FAN)
    return strides
