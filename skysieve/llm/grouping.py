"""Grouped operations for skewed data, where one group may hold a large share of the rows."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skysieve.llm.texts import group_batches

TILE_KEYS = ("group", "first_block", "second_block")
# Maximum size of a broadcast table.
BROADCAST_BYTES = 32 * 2**20
_N_SALT_BUCKETS = 64
_OUTPUT_BATCH_ROWS = 10_000


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``n_bytes`` is within the limit; otherwise return ``df`` as is."""
    return broadcast(df) if n_bytes <= BROADCAST_BYTES else df


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    having: str = "true",
    salt: str = "id",
    **aggs: Column,
) -> DataFrame:
    """Add group-level aggregates to each row and keep the groups that satisfy ``having``.

    Rows are salted on the ``salt`` column to spread large groups across tasks. The aggregation
    tracks each group's salt buckets, and its result is replicated only to those buckets.
    """
    salted_df = df.withColumn("salt", pmod(F.hash(salt), lit(_N_SALT_BUCKETS)))
    agg_df = salted_df.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    used_salts = expr(
        f"filter(sequence(0, {_N_SALT_BUCKETS - 1}), bit -> getbit(salts, bit) = 1)"
    )
    replicated_df = agg_df.filter(having).select(
        *keys, *aggs, explode(used_salts).alias("salt")
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def tiles_with_first_block(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Split each group into blocks and pair every block with the first, at linear cost.

    ``members_df`` must have ``group``, ``id``, ``weight`` and ``group_weight``. Returns one row
    per member and containing tile (identified by ``TILE_KEYS``), with the member's ``block``.
    """
    n_blocks = ceil(col("group_weight") / block_weight)
    return _build_tiles(members_df, pmod(xxhash64("id"), n_blocks), lit(1), n_blocks)


def tiles_across_classes(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Split each group into tiles (block pairs) that cover every cross-class pair of members.

    ``members_df`` must have ``group``, ``id``, ``weight`` and ``class``. Blocks of a group's
    largest class are never paired with each other, so a dominant class with a few outliers has
    linear cost, and a single-class group produces no tiles.
    """
    class_stats_df = with_group_aggregates(
        members_df, ["group", "class"], class_weight=F.sum("weight")
    )
    group_stats_df = with_group_aggregates(
        class_stats_df,
        ["group"],
        having="other_weight > 0",
        largest=F.max(struct("class_weight", "class")),
        other_weight=F.sum("weight") - F.max("class_weight"),
    )
    n_other = ceil(col("other_weight") / block_weight)
    n_largest = ceil(col("largest.class_weight") / block_weight)
    id_hash = xxhash64("id")
    block = when(
        col("class") == col("largest.class"), n_other + pmod(id_hash, n_largest)
    )
    tiles_df = _build_tiles(
        group_stats_df,
        block.otherwise(pmod(id_hash, n_other)),
        n_other,
        n_other + n_largest,
    )
    return tiles_df.drop("class_weight", "largest", "other_weight")


def _build_tiles(
    members_df: DataFrame, block: Column, n_leading: Column, n_blocks: Column
) -> DataFrame:
    """Pair each of the first ``n_leading`` blocks with all ``n_blocks`` blocks."""
    n_pairs = when(block < n_leading, n_blocks).otherwise(n_leading)
    paired_df = members_df.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_pairs - 1)).alias("partner"),
    )
    return paired_df.withColumns(
        {
            "first_block": least("block", "partner"),
            "second_block": greatest("block", "partner"),
        }
    ).drop("partner")


def map_tiles(
    tiles_df: DataFrame,
    tile_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to the rows of each tile, grouped by ``TILE_KEYS``.

    Most tiles are small, so each input and output Arrow batch holds many of them.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for result in filter(len, map(tile_fn, group_batches(batches, TILE_KEYS))):
            buffer.append(result)
            n_rows += len(result)
            if n_rows >= _OUTPUT_BATCH_ROWS:
                yield pa.concat_batches(buffer)
                buffer, n_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        tiles_df.repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "id")
        .mapInArrow(process_partition, schema)
    )
