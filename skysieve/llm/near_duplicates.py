"""Detect near-duplicate documents with bottom-k sketches (Broder 1997; Cohen and Kaplan 2007).

1. Hash every shingle with a single hash function. A document's sketch is its k smallest hashes.
2. Deduplicate documents with identical shingle sets.
3. Build an inverted index of sketch values to group documents whose sketches overlap. A pair must
   share many values to pass step 4, so a document's most frequent values need not be indexed.
   This prefix filter keeps boilerplate from grouping unrelated documents, and loses no pairs.
4. Filter pairs by estimated similarity. The k smallest values of two sketches form a sketch of the
   sets' union, and the fraction of them present in both is the estimate.
5. Verify the remaining pairs with the Jaccard similarity of the full sets.

Steps 4 and 5 run on tiles of bounded size and return a spanning forest, never all pairs.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from skysieve.llm.components import connected_components
from skysieve.llm.grouping import (
    broadcast_if_small,
    map_tiles,
    tiles_across_classes,
    tiles_with_first_block,
    with_group_aggregates,
)
from skysieve.llm.texts import (
    Words,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    slice_batches,
    span_hashes,
)
from skysieve.storage import ScratchSpace, checkpoint

# Approximate shingles per block. Each document adds a fixed weight, to bound documents per block.
BLOCK_WEIGHT = 400_000
_DOCUMENT_WEIGHT = 1_000
_LINK_SCHEMA = "id long, least long"
_COMPARABLE_FILTER = "id IS NOT NULL AND n_shingles > 0"


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``percent`` %. ``miss_chance`` bounds the false-negative probability for a
    pair exactly at this threshold, given sketches of ``sketch_size`` values.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "need shingles of at least one word, and a percentage from 1 to 100"
            )
        if self.least_matches() < 1:
            raise ValueError(
                "the sketches are too small for this threshold and miss chance"
            )

    def least_matches(self) -> int:
        """Return the minimum number of values in a full union sketch that must be in both sets."""
        k, p = self.sketch_size, self.percent / 100
        tails = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return sum(tail <= self.miss_chance for tail in tails)


def near_duplicate_classes(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.
    ``component_id`` is the smallest ``doc_id`` in the component, and ``kept`` marks that document.

    Words are compared with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    Null and blank texts have no shingles and never match; long texts are not truncated. Rows with
    the same ``doc_id`` belong to the same component. A row with a null ``doc_id`` never matches,
    has a null ``component_id`` and is kept. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long").alias("id"), "text")
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = scratch.table(_sketches(texts, settings))
        distinct_sets = scratch.table(_deduplicate_shingle_sets(sketches))
        digests = scratch.advance(sketches, sketches.drop("sketch"))
        members = scratch.advance(
            distinct_sets, _find_candidate_groups(distinct_sets, settings, scratch)
        )
        components = _find_components(
            texts, digests, members, settings, block_weight, scratch
        )
        classes = digests.join(components, "id", "left").selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(component, id) AS component_id",
            "component IS NULL AS kept",
        )
        return checkpoint(classes)


def drop_near_duplicates(
    documents: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` marks as kept, with all their columns."""
    duplicate_ids = (
        near_duplicate_classes(documents, settings).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids, 32 * duplicate_ids.count())
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Keep the lowest-id document for each shingle set, and assign it a unique ``set_no``."""
    first = F.min(struct("id", "n_shingles", "sketch")).alias("first")
    distinct_sets = sketches.filter(_COMPARABLE_FILTER).groupBy("digest").agg(first)
    return distinct_sets.select(
        monotonically_increasing_id().alias("set_no"), "first.*"
    )


def _find_components(
    texts: DataFrame,
    digests: DataFrame,
    members: DataFrame,
    settings: SimilaritySettings,
    block_weight: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the connected components of the near-duplicate graph.

    Links identical shingle sets, compares each group's blocks with its first block, and then
    compares the members of large groups that are still in different components.
    """
    comparable = digests.filter(_COMPARABLE_FILTER)
    exact_duplicates = with_group_aggregates(
        comparable, ["digest"], "n > 1", n=count("*"), least=F.min("id")
    )
    candidate_ids = broadcast_if_small(
        members.select("id").distinct(), 32 * members.count()
    )
    candidate_texts = scratch.table(
        texts.join(candidate_ids, "id", "left_semi").distinct()
    )

    def find_links(tiles: DataFrame) -> DataFrame:
        tiles_with_text = tiles.join(candidate_texts, "id")
        links = map_tiles(
            tiles_with_text,
            lambda tile: _find_spanning_links(tile, settings),
            _LINK_SCHEMA,
        )
        return scratch.table(links)

    initial_links = find_links(
        tiles_with_first_block(members.withColumn("class", col("id")), block_weight)
    )
    components = connected_components(
        initial_links.union(exact_duplicates.select("id", "least")), scratch
    )

    large_groups = members.filter(col("group_weight") > block_weight)
    if large_groups.isEmpty():
        return components
    labelled_members = large_groups.join(components, "id", "left").selectExpr(
        "group", "id", "weight", "coalesce(component, id) AS class"
    )
    new_links = find_links(
        tiles_across_classes(scratch.table(labelled_members), block_weight)
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.union(new_links), scratch)
    )


def _find_candidate_groups(
    distinct_sets: DataFrame, settings: SimilaritySettings, scratch: ScratchSpace
) -> DataFrame:
    """Group documents so that every pair that passes the sketch filter shares a group.

    Near duplicates co-occur in many almost identical posting lists, so lists with the same minimum
    document id are merged into one group.
    """
    sketch_values = distinct_sets.select("set_no", explode("sketch").alias("value"))
    # Materialize so that Spark can split skewed join partitions when many sketches share a value.
    value_counts = scratch.table(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("set_no").orderBy(desc("count"), "value")
    rank = row_number().over(frequency_window)
    ranked = (
        sketch_values.join(value_counts, "value")
        .withColumn("rank", rank)
        .join(distinct_sets, "set_no")
    )
    postings = scratch.table(
        ranked.filter(col("rank") >= _min_overlap(settings)).select(
            "value", "id", (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
        )
    )
    shared_postings = with_group_aggregates(
        postings, ["value"], "n > 1", n=count("*"), group=F.min("id")
    )
    members = scratch.table(shared_postings.select("group", "id", "weight").distinct())
    return with_group_aggregates(members, ["group"], group_weight=F.sum("weight"))


def _min_overlap(settings: SimilaritySettings) -> Column:
    """Return the minimum sketch overlap with any near duplicate that passes the sketch filter."""
    size = col("n_shingles")
    k = settings.sketch_size
    union_fits_sketch = size * 100 <= k * settings.percent
    return when(union_fits_sketch, ceil(size * settings.percent / 100)).otherwise(
        ceil(least(size, lit(k)) * settings.least_matches() / k)
    )


def _sketches(texts: DataFrame, settings: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches):
        for batch in slice_batches(batches):
            shingle_sets = _shingle_sets(batch["text"], settings.shingle_words)
            bottom_k = [values[: settings.sketch_size] for values in shingle_sets]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n_shingles": [len(values) for values in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(values.tobytes())
                        for values in shingle_sets
                    ],
                    "sketch": list_array(
                        np.concatenate(bottom_k),
                        sizes_to_offsets([*map(len, bottom_k)]),
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches, "id long, n_shingles long, digest binary, sketch array<long>"
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = Words(texts, lower_ascii=True)
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(words.counts, shingle_words), counts)
    hashes = span_hashes(words.hashes(), starts, ends).view(np.int64)
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(counts)[:-1]))
    return [values[run_starts(values)] for values in sorted_hashes]


class _Tile:
    """The shingle sets and sketches of a tile's documents, with each hash replaced by its rank."""

    def __init__(self, texts: pa.Array, settings: SimilaritySettings):
        shingle_sets = _shingle_sets(texts, settings.shingle_words)
        distinct_hashes, self._ranks = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sizes = np.array([*map(len, shingle_sets)])
        self._starts = sizes_to_offsets(self._sizes)[:-1]
        self._k = settings.sketch_size
        self._padding = len(distinct_hashes)
        self._retained = np.minimum(self._sizes, self._k)
        self._sketches = np.full((len(shingle_sets), self._k), self._padding)
        valid_mask = np.arange(self._k) < self._retained[:, None]
        self._sketches[valid_mask] = self._ranks[
            concat_ranges(self._starts, self._retained)
        ]

    def comparable(
        self, query: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the candidates whose set size allows ``percent`` % similarity to ``query``."""
        size = self._sizes[query]
        sizes = self._sizes[candidates]
        min_sizes = np.minimum(size, sizes)
        return candidates[
            (min_sizes > 0) & (100 * min_sizes >= percent * np.maximum(size, sizes))
        ]

    def estimated_alike(
        self, query: int, candidates: np.ndarray, min_matches: int
    ) -> np.ndarray:
        """Return the candidates whose union sketch with ``query`` has enough shared values."""
        query_sketch = self._sketches[query, : self._retained[query]]
        shared = self._marks(query_sketch)[self._sketches[candidates]]
        overlap = shared.sum(axis=1)
        sample_size = np.minimum(
            len(query_sketch) + self._retained[candidates] - overlap, self._k
        )
        required = -(-sample_size * min_matches // self._k)
        candidates, shared, required = (
            array[overlap >= required] for array in (candidates, shared, required)
        )
        union_rank = np.searchsorted(
            query_sketch, self._sketches[candidates]
        ) + np.cumsum(~shared, axis=1)
        return candidates[(shared & (union_rank < self._k)).sum(axis=1) >= required]

    def alike(self, query: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the candidates with at least ``percent`` % exact Jaccard similarity to ``query``."""
        size = self._sizes[query]
        sizes = self._sizes[candidates]
        query_mask = self._marks(self._ranks[self._starts[query] :][:size])
        shared = query_mask[self._ranks[concat_ranges(self._starts[candidates], sizes)]]
        overlap = np.add.reduceat(shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64)
        return candidates[100 * overlap >= percent * (size + sizes - overlap)]

    def _marks(self, ranks: np.ndarray) -> np.ndarray:
        mask = np.zeros(self._padding + 1, bool)
        mask[ranks] = True
        return mask


def _find_spanning_links(
    batch: pa.RecordBatch, settings: SimilaritySettings
) -> pa.RecordBatch:
    """Return links that merge the classes of a tile's near duplicates, skipping same-class pairs."""
    tile = _Tile(batch["text"], settings)
    min_matches = settings.least_matches()
    initial_classes = batch["class"].to_numpy()
    classes = initial_classes.copy()
    for i in range(len(batch) - 1):
        candidates = i + 1 + np.flatnonzero(classes[i + 1 :] != classes[i])
        candidates = tile.comparable(i, candidates, settings.percent)
        if len(candidates):
            candidates = tile.estimated_alike(i, candidates, min_matches)
        if len(candidates):
            merged = np.append(
                classes[tile.alike(i, candidates, settings.percent)], classes[i]
            )
            classes[np.isin(classes, merged)] = merged.min()
    changed = classes != initial_classes
    return pa.record_batch({"id": initial_classes[changed], "least": classes[changed]})
