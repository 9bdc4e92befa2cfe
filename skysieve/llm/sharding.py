"""Uniform random shuffle into shards of exact sizes, using a random communication matrix.

Implements the parallel permutation of Gustedt (2008). Under a uniform permutation, the row counts
that each source partition sends to each shard are multivariate hypergeometric. The steps are:

1. Count the rows in each source partition and sample the matrix.
2. Permute each source partition and split it by the sampled counts.
3. Exchange the rows and permute again within each shard.

Rows are processed with DataFrame operations only. All randomness derives from the seed and the
keys, so the result is deterministic across task retries and input partitionings.
"""

import json
import math
import random
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

# Maximum number of entries in each broadcast table: the communication matrix and the start
# offsets of the shards' parts.
MAX_CELLS = 2**20
_MIN_ROWS_PER_PARTITION = 256


def shuffle_into_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign each row a random ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one, with larger shards first; with few rows, the last shards are
    empty. ``key_columns`` should be mostly unique. Rows with a null or duplicate key still get
    their own slot, with ties broken by a hash of their atomic-typed columns. Row content has no
    other effect. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if not 1 <= n_shards <= MAX_CELLS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_CELLS}")
    df = df.drop("shard", "slot")
    n_rows = df.count()
    n_sources, n_parts = (
        min(size // _MIN_ROWS_PER_PARTITION + 1, MAX_CELLS // n_shards)
        for size in (n_rows, n_rows // n_shards)
    )
    source_df = df.select(
        struct("*").alias("row"),
        pmod(_seeded_hash(seed, "source", *key_columns), lit(n_sources)).alias(
            "source"
        ),
        _seeded_hash(seed, "order", *key_columns).alias("order"),
    )
    counts = dict(source_df.groupBy("source").count().collect())
    matrix = communication_matrix(
        [counts.get(n, 0) for n in range(n_sources)], n_shards, seed
    )
    bounds = from_json(
        lit(json.dumps([[*accumulate(row)] for row in matrix])), "array<array<bigint>>"
    )
    bounds_df = df.sparkSession.range(1).select(
        posexplode(bounds).alias("source", "bounds")
    )
    bounds_df = bounds_df.withColumn("source", col("source").cast("long"))

    tiebreakers = [
        col("row")[f.name] for f in df.schema if isinstance(f.dataType, AtomicType)
    ]
    source_window = Window.partitionBy("source").orderBy(
        "order", _seeded_hash(seed, "tie", *tiebreakers)
    )
    ranked_df = source_df.withColumn(
        "rank", row_number().over(source_window).cast("long") - 1
    )
    assigned_df = _assign_shards(
        ranked_df.join(broadcast(bounds_df), "source"), n_shards, n_parts, seed
    )

    # Assignment depends only on source and rank, so part sizes can be derived from the matrix.
    ranks = expr("explode(sequence(0L, element_at(bounds, -1) - 1))")
    nonempty_sources_df = bounds_df.filter("element_at(bounds, -1) > 0").repartition(
        "source"
    )
    rank_assignments_df = _assign_shards(
        nonempty_sources_df.withColumn("rank", ranks), n_shards, n_parts, seed
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    offsets_df = (
        rank_assignments_df.groupBy("shard", "part")
        .count()
        .withColumn("start", running_total - col("count"))
    )

    part_window = Window.partitionBy("shard", "part").orderBy("order", "source", "rank")
    sharded_df = assigned_df.withColumn("place", row_number().over(part_window) - 1)
    sharded_df = sharded_df.join(broadcast(offsets_df), ["shard", "part"])
    return sharded_df.select(
        "row.*", "shard", (col("start") + col("place")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``; file names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def communication_matrix(
    source_sizes: Sequence[int], n_shards: int, seed: int
) -> list[list[int]]:
    """Sample the number of rows each source sends to each shard under a uniform permutation."""
    rng = random.Random(seed)
    base_size, remainder = divmod(sum(source_sizes), n_shards)
    capacity = [base_size + (shard < remainder) for shard in range(n_shards)]
    matrix = []
    for n_unassigned in source_sizes:
        row, remaining_capacity = [], sum(capacity)
        for shard in range(n_shards):
            remaining_capacity -= capacity[shard]
            row.append(
                sample_hypergeometric(
                    rng, capacity[shard], remaining_capacity, n_unassigned
                )
            )
            capacity[shard] -= row[-1]
            n_unassigned -= row[-1]
        matrix.append(row)
    return matrix


def sample_hypergeometric(
    rng: random.Random, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Sample the number of good items in ``n_draws`` draws without replacement.

    The distribution is built from the ratios of consecutive probabilities, which stays accurate for
    any population size; NumPy's sampler is limited to a billion. Outcomes more than ten standard
    deviations from the mean are omitted, as their probability is below a random double's resolution.
    """
    mean = n_draws * n_good // max(n_good + n_bad, 1)
    radius = 10 * math.isqrt(mean) + 50
    lower = max(n_draws - n_bad, mean - radius, 0)
    upper = min(n_draws, n_good, mean + radius)
    n = np.arange(lower, upper, dtype=float)
    ratios = (n_good - n) * (n_draws - n) / ((n + 1) * (n_bad - n_draws + n + 1))
    log_weights = np.append(0, np.cumsum(np.log(ratios)))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _seeded_hash(seed: int, salt: str, *columns: str | Column) -> Column:
    return xxhash64(lit(f"{salt} {seed}"), *columns)


def _assign_shards(
    ranked_df: DataFrame, n_shards: int, n_parts: int, seed: int
) -> DataFrame:
    """Add each rank's ``shard``, found by binary search, and a new random ``part`` and ``order``.

    Splitting a shard into random parts, permuting each and concatenating them gives a uniform
    permutation of the shard, without any task having to hold all of it.
    """
    steps = [1 << bit for bit in reversed(range(n_shards.bit_length()))]
    shard_index = aggregate(
        lit(steps),
        lit(0),
        lambda shard, step: when(
            try_element_at("bounds", shard + step) <= col("rank"), shard + step
        ).otherwise(shard),
    )
    assignment_columns = {
        "shard": shard_index,
        "part": pmod(_seeded_hash(seed, "part", "source", "rank"), lit(n_parts)),
        "order": _seeded_hash(seed, "place", "source", "rank"),
    }
    return ranked_df.withColumns(assignment_columns).drop("bounds")
