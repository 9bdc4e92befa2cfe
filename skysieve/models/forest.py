"""Fit isolation forests on Spark and score epochs with them.

A forest needs only a fixed number of epochs, regardless of log size. Epochs are sampled by a hash
of their key, so the sample doesn't depend on row order, partitioning or task retries, and only
sampled rows are shuffled. Trees are fitted in batches (the ``grove`` column), each by one task
from its own sample pool.

Splits are uniform between a feature's minimum and maximum, so shifting or rescaling a feature
doesn't change any path: a forest gives the same scores on raw and robust-scaled features. The
detectors therefore skip the passes over the data needed to compute 114 sets of exact quartiles.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from skysieve.models.arrays import as_matrix, flatten_lists
from skysieve.models.shards import fan_out
from skysieve.models.trees import Forest, build_trees
from skysieve.operators.joins import join_group_statistics, with_aggregates
from skysieve.schema import EPOCH_KEYS
from skysieve.storage import checkpoint, staged

NODE_TYPES = {
    "node_no": "bigint",
    "feature_no": "int",
    "split_value": "double",
    "sample_size": "int",
}
TREES_PER_BATCH = 25
# Size limit for a broadcast forest: tree count times the node count of a full tree of its depth.
MAX_FOREST_NODES = 2_000_000
# Target number of epochs that one task scores with one copy of their receiver's forest.
EPOCHS_PER_SHARD = 50_000

_MEMBER_KEYS = {"member_receivers": "receiver_id", "member_times": "time"}


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters: tree count, epochs sampled per tree and random seed."""

    trees: int = 200
    sample_size: int = 256
    seed: int = 42


def fit_trees(
    vectors: DataFrame,
    group_keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit a forest on the ``features`` of all epochs, or one forest per group.

    Returns one row per ``tree_id``, with its training sample's keys in the ``member_receivers``
    and ``member_times`` arrays, and one array per node column. Each tree samples its epochs
    uniformly, without replacement and independently of the other trees.
    """
    n_batches = math.ceil(settings.trees / TREES_PER_BATCH)
    samples_per_batch = TREES_PER_BATCH * settings.sample_size
    # The actual pool size is binomial; this margin keeps the chance of a shortfall below 1e-20.
    pool_size = samples_per_batch + 10 * math.sqrt(samples_per_batch) + 100
    hash_exprs = ", ".join(
        f"xxhash64({settings.seed}L, {batch_id}, receiver_id, time) / {2.0**64!r} + 0.5"
        for batch_id in range(n_batches)
    )
    pools = (
        with_aggregates(
            vectors.select(*EPOCH_KEYS, "features"), group_keys, n_epochs=count("*")
        )
        .selectExpr("*", f"posexplode(array({hash_exprs})) AS (grove, ticket)")
        .filter(col("ticket") * col("n_epochs") <= pool_size)
    )
    if not group_keys:
        pools = pools.repartitionById(n_batches, "grove")
    schema_fields = [
        *(f"{name} bigint" for name in (*group_keys, "tree_id")),
        *(
            f"{name} array<{dict(vectors.dtypes)[key]}>"
            for name, key in _MEMBER_KEYS.items()
        ),
        *(f"{name} array<{sql_type}>" for name, sql_type in NODE_TYPES.items()),
    ]

    def fit_batch(pool: pa.Table) -> pa.Table:
        return _fit_tree_batch(pool, group_keys, settings)

    return pools.groupBy(*group_keys, "grove").applyInArrow(
        fit_batch, ", ".join(schema_fields)
    )


def tree_table(trees: DataFrame) -> DataFrame:
    """Format ``fit_trees`` output for inspection as ``sample_size``, ``members`` and ``nodes``."""
    members = arrays_zip(*(col(name).alias(key) for name, key in _MEMBER_KEYS.items()))
    return trees.select(
        "tree_id",
        size("member_times").alias("sample_size"),
        members.alias("members"),
        arrays_zip(*NODE_TYPES).alias("nodes"),
    )


def node_table(trees: DataFrame) -> DataFrame:
    """Explode ``fit_trees`` output to one row per node, the storage format for forests."""
    return trees.select("tree_id", inline(arrays_zip(*NODE_TYPES)))


def unscale_splits(nodes: DataFrame, scaling: DataFrame) -> DataFrame:
    """Convert the splits of a forest fitted on scaled features back to the original scale."""
    split = coalesce(expr("split_value * divisor + centre"), lit(0.0))
    # Safe to broadcast: the scaling table has one row per feature.
    joined = nodes.join(broadcast(scaling), "feature_no", "left")
    return joined.withColumn("split_value", split).select(*nodes.columns)


def load_forest(nodes: DataFrame) -> Forest:
    """Collect one forest's node table to the driver, raising if it exceeds the size limit."""
    table = nodes.select("tree_id", *NODE_TYPES).limit(MAX_FOREST_NODES + 1).toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    full_tree_size = 2 ** int(columns["node_no"].max(initial=1)).bit_length()
    if (
        max(len(table), len(np.unique(columns["tree_id"])) * full_tree_size)
        > MAX_FOREST_NODES
    ):
        raise ValueError(f"the forest has room for more than {MAX_FOREST_NODES} nodes")
    return Forest.from_nodes(**columns)


def fit_forest(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a single forest on the ``features`` of all epochs."""
    return load_forest(node_table(fit_trees(vectors, settings=settings)))


def with_forest_score(vectors: DataFrame, forest: Forest) -> DataFrame:
    """Add a ``forest_score`` between 0 and 1, computed from each epoch's ``features``.

    No shuffle is needed: Spark broadcasts the forest along with the UDF.
    """

    @arrow_udf("double")
    def path_score(features: pa.Array) -> pa.Array:
        return pa.array(forest.score(as_matrix(features)))

    return vectors.withColumn("forest_score", path_score("features"))


def grouped_forest_scores(
    vectors: DataFrame,
    group_keys: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compute each epoch's ``forest_score`` with a forest fitted only on its own group.

    There may be too many forests to broadcast, so each is replicated to its group's shards.
    """
    n_shards = ceil(count("*") / EPOCHS_PER_SHARD).alias("n_shards")
    shard_counts = checkpoint(vectors.groupBy(*group_keys).agg(n_shards))
    max_shards = shard_counts.agg(F.max("n_shards")).first()[0] or 1
    shard = pmod(xxhash64("time"), "n_shards").alias("shard")
    shards = join_group_statistics(vectors, shard_counts, group_keys).select(
        *EPOCH_KEYS, "features", shard
    )

    def score_shard(epochs: pa.Table, trees: pa.Table) -> pa.Table:
        scores = np.empty(0)
        if len(epochs):
            n_nodes = pc.list_value_length(trees["node_no"]).to_numpy()
            tree_id = np.repeat(trees["tree_id"].to_numpy(), n_nodes)
            forest = Forest.from_nodes(
                tree_id, *(flatten_lists(trees[name]) for name in NODE_TYPES)
            )
            scores = forest.score(as_matrix(epochs["features"]))
        return epochs.select(EPOCH_KEYS).append_column("forest_score", pa.array(scores))

    with staged(
        fit_trees(vectors, group_keys, settings).select(
            *group_keys, "tree_id", *NODE_TYPES
        )
    ) as trees:
        replicas = fan_out(
            join_group_statistics(trees, shard_counts, group_keys),
            group_keys,
            max_shards,
        )
        cogrouped = shards.groupBy(*group_keys, "shard").cogroup(
            replicas.groupBy(*group_keys, "shard")
        )
        schema = "receiver_id bigint, time bigint, forest_score double"
        return checkpoint(cogrouped.applyInArrow(score_shard, schema))


def _fit_tree_batch(
    pool: pa.Table, group_keys: Sequence[str], settings: ForestSettings
) -> pa.Table:
    batch_id = pool["grove"][0].as_py()
    n_epochs = pool["n_epochs"][0].as_py()
    tree_ids = np.arange(settings.trees)[batch_id * TREES_PER_BATCH :][:TREES_PER_BATCH]
    rng = np.random.default_rng([settings.seed, batch_id])

    # Each tree samples indices from all epochs. Sorted by hash (``ticket``), the pool is a prefix
    # of a random permutation of those epochs, so each distinct index is mapped to one pool row.
    sample_size = min(settings.sample_size, n_epochs)
    draws = np.array(
        [rng.choice(n_epochs, sample_size, replace=False) for _ in tree_ids]
    )
    pool = pool.sort_by([(name, "ascending") for name in EPOCH_KEYS])
    hash_order = np.argsort(pool["ticket"].to_numpy(), kind="stable")
    sample_indices = np.sort(hash_order[np.searchsorted(np.unique(draws), draws)])

    nodes = build_trees(as_matrix(pool["features"]), sample_indices, rng)
    node_offsets = np.searchsorted(nodes["tree"], np.arange(len(tree_ids) + 1))
    sample_offsets = np.arange(len(tree_ids) + 1) * sample_size
    columns = {name: pa.repeat(pool[name][0], len(tree_ids)) for name in group_keys}
    columns["tree_id"] = tree_ids
    for name, key in _MEMBER_KEYS.items():
        values = pool[key].to_numpy()[sample_indices.ravel()]
        columns[name] = pa.ListArray.from_arrays(sample_offsets, values)
    for name, sql_type in NODE_TYPES.items():
        values = nodes[name].astype(np.int32) if sql_type == "int" else nodes[name]
        columns[name] = pa.ListArray.from_arrays(node_offsets, values)
    return pa.table(columns)
