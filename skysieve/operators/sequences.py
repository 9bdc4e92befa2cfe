"""Build overlapping sliding-window sequences from each receiver's feature vectors.

An epoch's sequence holds the vectors of the preceding ``length`` epochs, oldest first, excluding
the current epoch. Sequences can span time gaps but never span receivers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    floor,
    lit,
    pmod,
    sort_array,
    struct,
)

from skysieve.functions.clock import hour_bucket
from skysieve.operators.joins import lookup_join
from skysieve.operators.ordering import number_epochs
from skysieve.schema import EPOCH_KEYS, RECEIVER_KEYS, SEQUENCE_LENGTH
from skysieve.storage import checkpoint

SEQUENCES_PER_BATCH = 128

# Materialized sequences are 20x the size of their input vectors, so tasks are sized by output
# (about 11 MB). A task's distinct values then fit in Parquet's 1 MB dictionary and are stored only
# once. On very large tables the task count is capped and each task grows instead.
SEQUENCES_PER_BLOCK = 256
VECTORS_PER_TASK = 640
MAX_TASKS = 50_000


def build_sliding_sequences(
    vectors: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return ``vectors``, ``first_time`` and ``last_time`` for each epoch with a full sequence.

    Logs are split into blocks using only their keys, so the vectors are shuffled once, provided the
    block list can be broadcast. The input is read several times and should be materialized.
    """
    # Wrap the join key in a struct to make the join null-safe.
    keyed = vectors.select(
        struct(*RECEIVER_KEYS).alias("receiver_id"), "time", "features"
    )
    spans = checkpoint(
        _assign_tasks(_compute_block_spans(keyed.select(*EPOCH_KEYS), length))
    )
    num_tasks = (spans.agg(F.max("task")).first()[0] or 0) + 1
    partitioned = (
        lookup_join(
            keyed.withColumn("hour", hour_bucket()),
            spans,
            [*RECEIVER_KEYS, "hour"],
            stored=True,
        )
        .filter("time BETWEEN start_time AND end_time")
        .select("receiver_id.*", "time", "features", "block", "task")
        .repartitionById(num_tasks, "task")
    )
    window = Window.partitionBy("task", *RECEIVER_KEYS, "block").orderBy("time")
    lagged_features = (
        F.lag("features", lag).over(window) for lag in range(length, 0, -1)
    )
    sequences = partitioned.select(
        *EPOCH_KEYS,
        F.lag("time", length).over(window).alias("first_time"),
        F.lag("time").over(window).alias("last_time"),
        array(*lagged_features).alias("vectors"),
    )
    # Drop each block's leading epochs: their sequences, if any, come from the previous block.
    return sequences.filter(col("first_time").isNotNull())


def build_sequence_batches(
    vectors: DataFrame, length: int = SEQUENCE_LENGTH, num_tasks: int | None = None
) -> DataFrame:
    """Batch the sliding sequences, storing each vector about once instead of ``length`` times.

    A batch holds the ``times`` of one receiver's consecutive epochs and the flattened vectors
    (``values``) that their sequences cover. A log's batch boundaries depend only on that log.
    If ``num_tasks`` is set, the shuffle that builds the batches also distributes them round-robin.
    """
    numbered = number_epochs(vectors.select(*EPOCH_KEYS, "features"))
    group_keys = [*RECEIVER_KEYS, "batch"]
    batched = numbered.withColumn(
        "batch", _explode_sequence_groups(SEQUENCES_PER_BATCH, length)
    )
    if num_tasks:
        batched = batched.withColumn(
            "task", _round_robin_task("batch", num_tasks)
        ).repartitionById(num_tasks, "task")
        group_keys.append("task")
    return (
        batched.groupBy(*group_keys)
        .agg(sort_array(collect_list(struct("time", "features"))).alias("epochs"))
        .filter(F.size("epochs") > length)
        .selectExpr(
            *RECEIVER_KEYS,
            "batch",
            f"slice(epochs.time, {length + 1}, size(epochs)) AS times",
            "flatten(slice(epochs.features, 1, size(epochs) - 1)) AS values",
        )
    )


def _compute_block_spans(epochs: DataFrame, length: int) -> DataFrame:
    """Compute the time range of vectors that each ``block`` of a log needs from each ``hour``."""
    block_epochs = number_epochs(epochs).withColumn(
        "block", _explode_sequence_groups(SEQUENCES_PER_BLOCK, length)
    )
    return block_epochs.groupBy(
        *RECEIVER_KEYS, hour_bucket().alias("hour"), "block"
    ).agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        count("*").alias("n_vectors"),
    )


def _assign_tasks(spans: DataFrame) -> DataFrame:
    """Assign each block a ``lane`` round-robin, then a ``task`` by the lane's running vector count."""
    num_lanes = spans.sparkSession.sparkContext.defaultParallelism
    running_total = F.sum("n_vectors").over(
        Window.partitionBy("lane").orderBy(*RECEIVER_KEYS, "block")
    )
    task_id = (
        floor((running_total - 1) / VECTORS_PER_TASK) * num_lanes + col("lane")
    ) % MAX_TASKS
    return spans.withColumn("lane", _round_robin_task("block", num_lanes)).withColumn(
        "task", task_id.cast("int")
    )


def _explode_sequence_groups(size: int, length: int) -> Column:
    """Explode to one row per group of ``size`` sequences that needs the current ``epoch_no``."""
    # Sequence s (zero-based) needs epochs s + 1 through s + length + 1, the last being its own.
    first_group = f"greatest(epoch_no - {length + 1}, 0) div {size}"
    return expr(f"explode(sequence({first_group}, (epoch_no - 1) div {size}))")


def _round_robin_task(index_col: str, num_tasks: int) -> Column:
    """Map a log's block or batch index to a task ID, round-robin."""
    return pmod(F.hash(*RECEIVER_KEYS) + col(index_col), lit(num_tasks)).cast("int")
