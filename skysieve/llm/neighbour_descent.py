"""Near-duplicate detection for embeddings using NN-Descent (Dong, Charikar and Li, 2011).

1. Deduplicate identical vectors into one point, then initialise each point's neighbour list using
   random projections. Larger inputs need longer hash codes, which lower the collision probability,
   so they use more projections.
2. A neighbour's neighbour is likely a neighbour. Each pass runs a local join over every point's
   forward and reverse neighbours and keeps the top k. Every link found (a pair at or above the
   similarity threshold) is stored, even if it does not make the top k.
3. A neighbour list is saturated when even its last entry is a link. It is then expanded to all of
   the point's links. Expanded lists overlap almost entirely, so they are pooled and joined once.
4. When a pass finds few new links, estimate recall by comparing a sample against all other points.
   If recall on links between cores is too low, continue with new random projections.

A large cluster of near-duplicates would have quadratically many links. However, by the triangle
inequality, points within half the threshold angle of a common centre form a clique, called a
*core*. Links within a core are counted but never stored. A core takes no entries in its members'
neighbour lists and at most one in any other list. Its members share one expanded list, so a single
link to a core triggers a comparison with all of its members.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from skysieve.llm.components import connected_components
from skysieve.llm.grouping import (
    TILE_KEYS,
    map_tiles,
    tiles_across_classes,
    with_group_aggregates,
)
from skysieve.llm.vectors import (
    batch_by_dimension,
    links_across_classes,
    find_neighbour_updates,
    sign_codes,
    l2_normalise,
)
from skysieve.storage import ScratchSpace, checkpoint

# ``other`` is the class of the neighbour.
_EDGE_SCHEMA = "id long, neighbour long, other long, cosine double"
# Sentinel below any valid cosine, used as the ``floor`` of a neighbour list that is not full.
_NO_MIN_COSINE = -2.0
# A pass that adds at most this fraction of the links triggers a recall audit.
_MIN_NEW_LINK_FRACTION = 0.01


@dataclass(frozen=True)
class DescentSettings:
    """Tuning parameters for NN-Descent.

    Each neighbour list holds up to ``neighbours`` points. Lists are initialised from at least
    ``projections`` random projections, each hashing points into leaves of about ``leaf_size``.
    Enough projections are used that a pair at the threshold is expected to collide at least
    ``projections / 2`` times. Pooled lists are joined in blocks of ``block_size``.

    The search stops when it finds no new links and a sample of ``audit_size`` points reaches
    ``least_recall`` on links between cores. It fails if recall is too low after ``max_passes``.
    """

    neighbours: int = 8
    projections: int = 8
    leaf_size: int = 64
    block_size: int = 512
    audit_size: int = 2_000
    least_recall: float = 0.97
    max_passes: int = 16
    seed: int = 0


class RecallNotReached(RuntimeError):
    """Raised when the estimated ``recall`` between cores is below target after the last pass."""

    def __init__(self, recall: float, settings: DescentSettings):
        super().__init__(
            f"a recall of only {recall:.3f} after {settings.max_passes} passes, where"
            f" {settings.least_recall} is required: allow more passes or projections"
        )
        self.recall = recall


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: DescentSettings = DescentSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links``, ``component_id`` (the minimum id
    in its connected component), ``kept`` (whether the row has that id) and the run's
    ``audited_recall`` (the mean fraction of links found per sampled point). Raises
    ``RecallNotReached`` if the recall target in ``settings`` is not met.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Rows with a null id get a null ``component_id`` and are
    kept. Vectors of different dimensions are not compared. Rows that share an id are treated as
    one, using their minimum valid (label, vector) pair. Other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    if settings.max_passes < 1:
        raise ValueError("the descent needs at least one pass")
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding AS vector"
    )
    with ScratchSpace(embeddings.sparkSession) as scratch:
        vectors = scratch.table(_with_point_ids(rows))
        points = vectors.filter("vec_id = id").select("id", "space", "copies", "vector")
        search = _DescentState(points, threshold, settings, scratch)
        recall = search.run()
        components = connected_components(search.spanning_links(), scratch)
        link_stats = vectors.select("vec_id", "id").join(
            scratch.table(search.degrees()), "id"
        )
        link_stats = link_stats.join(components, "id", "left")
        component_id_expr = "coalesce(component, id, vec_id)"
        result = rows.select("vec_id").join(link_stats, "vec_id", "left")
        result = result.selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            f"{component_id_expr} AS component_id",
            f"{component_id_expr} <=> vec_id AS kept",
        )
        return checkpoint(result.withColumn("audited_recall", lit(recall)))


def _with_point_ids(df: DataFrame) -> DataFrame:
    """Return valid vectors with the minimum ``id`` and count (``copies``) of their duplicate group."""
    valid = df.filter(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    deduplicated = valid.groupBy("vec_id").agg(
        F.min(struct("label", "vector")).alias("least")
    )
    keyed = deduplicated.selectExpr(
        "vec_id",
        "least.vector",
        "xxhash64(least.label, size(least.vector)) AS space",
        "struct(xxhash64(least) AS high, hash(least) AS low) AS digest",
    )
    aggregates = {"id": F.min("vec_id"), "copies": count("*")}
    return with_group_aggregates(keyed, ["digest"], salt="vec_id", **aggregates)


def _compute_leaf_codes(
    batches: Iterable[pa.RecordBatch],
    threshold: float,
    settings: DescentSettings,
    pass_index: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each point's hash ``code`` per ``projection``. Larger spaces use more projections."""
    bit_collision_prob = 1 - math.acos(threshold) / math.pi
    for batch in batch_by_dimension(batches):
        unit_vectors = l2_normalise(batch["vector"])
        n_leaves = np.maximum(batch["in_space"].to_numpy() / settings.leaf_size, 1)
        n_bits = np.log2(n_leaves).round().astype(np.int64)
        n_projections = np.ceil(
            settings.projections * np.maximum(0.5 / bit_collision_prob**n_bits, 1)
        )
        for projection in range(int(n_projections.max())):
            columns = {
                "id": batch["id"],
                "space": batch["space"],
                "projection": np.full(len(batch), projection),
                "code": sign_codes(
                    unit_vectors, [settings.seed, pass_index, projection]
                )
                & ((1 << n_bits) - 1),
            }
            yield pa.record_batch(columns).filter(projection < n_projections)


class _DescentState:
    """NN-Descent state, stored in scratch tables.

    ``lists`` holds each point's nearest known neighbours, at most one per other class. ``links``
    holds the distinct known links between cores. ``cores`` maps each point to its ``class``: the id
    of its core's centre, or its own id if it is not in a core.
    """

    def __init__(
        self,
        points: DataFrame,
        threshold: float,
        settings: DescentSettings,
        scratch: ScratchSpace,
    ):
        self.threshold = threshold
        self.descent = settings
        self.scratch = scratch
        self.points = scratch.table(
            with_group_aggregates(points, ["space"], in_space=count("*"))
        )
        self.cores = scratch.table(self._cores())
        self.classed = self.points.join(self.cores.select("id", "class"), "id")
        seed_edges = scratch.table(self._seeds(0))
        self.lists = scratch.table(self._nearest(seed_edges))
        self.links = scratch.table(self._links_among(seed_edges).distinct())
        scratch.release(seed_edges)

    def run(self) -> float:
        """Iterate until convergence or ``max_passes``, then validate and return the estimated recall."""
        ground_truth = self._sampled_truth()
        n_links = self.links.count()
        below_target = False
        for pass_index in range(1, self.descent.max_passes + 1):
            candidates = self._local_joins().union(self._pooled_joins())
            self._adopt(
                candidates.union(self._seeds(pass_index))
                if below_target
                else candidates
            )
            n_new_links = self.links.count() - n_links
            n_links += n_new_links
            is_last_pass = pass_index == self.descent.max_passes
            if (
                below_target
                or is_last_pass
                or n_new_links <= _MIN_NEW_LINK_FRACTION * n_links
            ):
                recall, cross_core_recall = self._audit(ground_truth)
                below_target = cross_core_recall < self.descent.least_recall
                if not below_target and (is_last_pass or n_new_links == 0):
                    return recall
        raise RecallNotReached(cross_core_recall, self.descent)

    def spanning_links(self) -> DataFrame:
        """Return edges that span each component: links between cores plus member-to-centre edges."""
        return self.links.union(self.cores.select("id", "class"))

    def degrees(self) -> DataFrame:
        """Count the other vectors linked to each point, including exact duplicates."""
        cross_core_links = self._both_ways(self.links).join(
            self.cores.selectExpr("id AS neighbour", "copies AS n"), "neighbour"
        )
        counts = self.cores.selectExpr("id", "in_core - 1 AS n").union(
            cross_core_links.select("id", "n")
        )
        return counts.groupBy("id").agg(F.sum("n").alias("n_links"))

    def _adopt(self, candidates: DataFrame) -> None:
        candidates = self.scratch.table(candidates)
        links = self.links.union(self._links_among(candidates)).distinct()
        self.links = self.scratch.advance(self.links, links)
        self.lists = self.scratch.advance(
            self.lists, self._nearest(self.lists.union(candidates))
        )
        self.scratch.release(candidates)

    def _nearest(self, edges: DataFrame) -> DataFrame:
        best_per_class = edges.groupBy("id", "other").agg(
            F.max(struct("cosine", "neighbour")).alias("to")
        )
        deduplicated = best_per_class.select("id", "to.neighbour", "other", "to.cosine")
        return self._first(deduplicated, "id", "neighbour")

    def _first(
        self, edges: DataFrame, partition_col: str, tiebreak_col: str
    ) -> DataFrame:
        """Keep the top k edges per ``partition_col``. Spark also prunes them before the shuffle."""
        window = Window.partitionBy(partition_col).orderBy(desc("cosine"), tiebreak_col)
        ranked = edges.withColumn("rank", row_number().over(window))
        return ranked.filter(col("rank") <= self.descent.neighbours).drop("rank")

    def _links_among(self, edges: DataFrame) -> DataFrame:
        return edges.filter(col("cosine") >= self.threshold).selectExpr(
            "greatest(id, neighbour) AS id", "least(id, neighbour) AS neighbour"
        )

    @staticmethod
    def _both_ways(links: DataFrame) -> DataFrame:
        return links.union(links.select("neighbour", "id"))

    def _floors(self) -> DataFrame:
        """Return the cosine a candidate must exceed to enter each list, or null if it is not full."""
        min_cosine = when(count("*") == self.descent.neighbours, F.min("cosine"))
        return self.lists.groupBy("id").agg(min_cosine.alias("floor"))

    def _compared(self, tiles: DataFrame, threshold: float) -> DataFrame:
        """Compare the points within each tile and return links and candidate neighbours."""
        n_neighbours = self.descent.neighbours
        tiles = tiles.select(*TILE_KEYS, "block", "id", "class", "floor", "vector")
        return map_tiles(
            tiles,
            lambda tile: find_neighbour_updates(tile, n_neighbours, threshold),
            _EDGE_SCHEMA,
        )

    @staticmethod
    def _single_tiles(members: DataFrame) -> DataFrame:
        """Assign each ``group`` to a single tile. Groups must be small."""
        return members.selectExpr(
            "*", "0 AS first_block", "0 AS second_block", "0 AS block"
        )

    def _with_empty_lists(self, tiles: DataFrame) -> DataFrame:
        return tiles.join(
            self.points.select("id", "vector", lit(_NO_MIN_COSINE).alias("floor")), "id"
        )

    def _seeds(self, pass_index: int) -> DataFrame:
        """Return links and candidates from all cross-class pairs in each leaf, regardless of size."""
        leaves = with_group_aggregates(
            self._leaves(pass_index), ["group"], in_leaf=count("*")
        )
        members = leaves.join(self.cores.select("id", "class"), "id")
        members = self.scratch.table(members).withColumn("weight", lit(1))
        is_oversized = col("in_leaf") > 4 * self.descent.leaf_size
        tiles = tiles_across_classes(
            members.filter(is_oversized), 4 * self.descent.leaf_size
        )
        tiles = tiles.unionByName(self._single_tiles(members.filter(~is_oversized)))
        return self._compared(self._with_empty_lists(tiles), self.threshold)

    def _leaves(self, pass_index: int) -> DataFrame:
        """Assign each point to one leaf (``group``) per projection using random hyperplane LSH."""
        threshold, settings = self.threshold, self.descent
        leaf_codes = self.points.mapInArrow(
            lambda batches: _compute_leaf_codes(
                batches, threshold, settings, pass_index
            ),
            "id long, space long, projection long, code long",
        )
        return leaf_codes.selectExpr("id", "xxhash64(space, projection, code) AS group")

    def _close_pairs(self, core_threshold: float) -> DataFrame:
        """Find enough near-duplicate pairs to build cores. Missed pairs are left to the link search."""
        leaves = with_group_aggregates(self._leaves(0), ["group"], in_leaf=count("*"))
        # Hyperplanes do not separate near-duplicates, so salt oversized leaves to split them.
        n_salts = ceil(col("in_leaf") / (4 * self.descent.leaf_size))
        salt = pmod(xxhash64("id", "group"), n_salts)
        members = leaves.withColumns(
            {"group": xxhash64("group", salt), "class": col("id")}
        )
        edges = self._compared(
            self._with_empty_lists(self._single_tiles(members)), math.inf
        )
        return self._nearest(edges.filter(col("cosine") >= core_threshold)).select(
            "id", "neighbour"
        )

    def _cores(self) -> DataFrame:
        """Cluster close pairs and form a core from the points near each cluster's minimum-id point."""
        core_threshold = math.cos(math.acos(self.threshold) / 2) + 1e-9
        members = connected_components(
            self._close_pairs(core_threshold), self.scratch
        ).join(self.points, "id")
        centres = self.points.selectExpr("id AS component", "vector AS centre")

        def filter_near_centre(batches):
            for batch in batch_by_dimension(batches):
                cosines = (
                    l2_normalise(batch["vector"]) * l2_normalise(batch["centre"])
                ).sum(axis=1)
                yield batch.select(["id", "component"]).filter(
                    cosines >= core_threshold
                )

        core_members = members.join(centres, "component").mapInArrow(
            filter_near_centre, "id long, component long"
        )
        assignments = self.points.join(
            self.scratch.table(core_members), "id", "left"
        ).selectExpr("id", "copies", "coalesce(component, id) AS class")
        return with_group_aggregates(
            assignments, ["class"], in_core=F.sum("copies"), n_points=count("*")
        )

    def _local_joins(self) -> DataFrame:
        """Compare all pairs among each point, its neighbours and its nearest reverse neighbours."""
        reverse_neighbours = self._first(self.lists, "neighbour", "id")
        members = (
            self.lists.selectExpr("id AS group", "neighbour AS id")
            .union(reverse_neighbours.select("neighbour", "id"))
            .union(self.points.select("id", "id"))
            .distinct()
        )
        points = self.classed.join(self._floors(), "id", "left").fillna(
            {"floor": _NO_MIN_COSINE}
        )
        return self._compared(
            self._single_tiles(members.join(points, "id")), self.threshold
        )

    def _pooled_joins(self) -> DataFrame:
        """Pool the expanded neighbour lists by minimum class and compare the points in each pool."""
        classes = self.cores.select("id", "class")
        saturated = self._floors().filter(col("floor") >= self.threshold).select("id")
        core_members = self.cores.filter("n_points > 1").select("id")
        expanded = self._both_ways(self.links).join(
            saturated.union(core_members), "id", "left_semi"
        )
        neighbour_classes = classes.toDF("neighbour", "other")
        expanded = expanded.join(classes, "id").join(neighbour_classes, "neighbour")
        expanded = self.scratch.table(expanded.select("class", "other").distinct())
        pool_id = F.min(least("class", "other"))
        pooled = with_group_aggregates(expanded, ["class"], salt="other", group=pool_id)
        pools = pooled.selectExpr(
            "group", "explode(array(class, other)) AS class"
        ).distinct()
        members = self.scratch.table(
            pools.join(classes, "class").withColumn("weight", lit(1))
        )
        tiles = tiles_across_classes(members, self.descent.block_size)
        threshold = self.threshold
        tiles_with_vectors = tiles.join(self.points.select("id", "vector"), "id")
        return map_tiles(
            tiles_with_vectors,
            lambda tile: links_across_classes(tile, threshold),
            _EDGE_SCHEMA,
        )

    def _sampled_truth(self) -> DataFrame:
        """Compute ground-truth link counts for a sample by brute-force comparison with all points."""
        sample_key = xxhash64(lit(self.descent.seed), "id")
        sample = (
            self.classed.orderBy(sample_key).limit(self.descent.audit_size).toArrow()
        )
        queries = self.points.sparkSession.sparkContext.broadcast(sample.to_batches())
        threshold = self.threshold

        def count_matches(batches):
            query_blocks = [
                (block, l2_normalise(block["vector"]))
                for block in batch_by_dimension(queries.value)
            ]
            match_counts = [np.zeros(len(block), np.int64) for block, _ in query_blocks]
            for batch in batch_by_dimension(batches):
                unit_vectors = l2_normalise(batch["vector"])
                for counts, (block, query_vectors) in zip(match_counts, query_blocks):
                    if query_vectors.shape[1] == unit_vectors.shape[1]:
                        is_match = query_vectors @ unit_vectors.T >= threshold
                        is_match &= (
                            block["space"].to_numpy()[:, None]
                            == batch["space"].to_numpy()
                        )
                        is_match &= (
                            block["class"].to_numpy()[:, None]
                            != batch["class"].to_numpy()
                        )
                        counts += is_match @ batch["copies"].to_numpy()
            for counts, (block, _) in zip(match_counts, query_blocks):
                yield pa.record_batch({"id": block["id"], "matches": counts})

        matches = self.classed.mapInArrow(count_matches, "id long, matches long")
        cross_core_counts = matches.groupBy("id").agg(F.sum("matches").alias("n_outer"))
        within_core_counts = self.cores.selectExpr("id", "in_core - 1 AS n_inner")
        return self.scratch.table(cross_core_counts.join(within_core_counts, "id"))

    def _audit(self, ground_truth: DataFrame) -> tuple[float, float]:
        """Return the mean recall per sampled point, for all links and for links between cores."""
        recall_exprs = (
            "try_divide(n_links, n_inner + n_outer)",
            "try_divide(n_links - n_inner, n_outer)",
        )
        mean_exprs = (f"round(coalesce(avg({expr}), 1D), 9)" for expr in recall_exprs)
        return tuple(
            ground_truth.join(self.degrees(), "id").selectExpr(*mean_exprs).first()
        )
