"""Build isolation trees from a sample and score batches of epochs with them.

Random splits isolate an outlier in few steps, so a short path to a leaf indicates an anomaly
(Liu, Ting and Zhou, "Isolation Forest", ICDM 2008). The root is node 1, and node ``n`` has the
children ``2n``, for values at or below the split, and ``2n + 1``. Both building and scoring are
vectorized across all trees, one level at a time.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LEAF = -1
EULER_GAMMA = 0.5772156649
# Epochs scored per chunk; small enough that their node positions stay in the CPU cache.
_CHUNK_SIZE = 48


def expected_path_length(size: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``size`` points."""
    size = np.asarray(size, np.float64)
    clamped_size = np.maximum(size, 3)
    harmonic = np.log(clamped_size - 1) + EULER_GAMMA
    return np.where(
        size > 2, 2 * harmonic - 2 * (clamped_size - 1) / clamped_size, size - 1
    )


def build_trees(
    points: np.ndarray, sample_indices: np.ndarray, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build one tree per row of ``sample_indices``, which indexes into ``points``.

    Returns the columns of a node table, sorted by ``tree`` and ``node_no``.
    """
    n_trees, sample_size = sample_indices.shape
    max_depth = (sample_size - 1).bit_length()
    # The current level's nodes across all trees; ``point_indices`` lists their points by node.
    tree = np.arange(n_trees)
    node_no = np.ones(n_trees, np.int64)
    sizes = np.full(n_trees, sample_size)
    point_indices = sample_indices.ravel()
    levels = []
    for depth in range(max_depth + 1):
        feature = np.full(len(tree), LEAF)
        split = np.zeros(len(tree))
        if depth < max_depth and len(tree):
            feature, split = _sample_splits(points, point_indices, sizes, rng)
        levels.append((tree, node_no, feature, split, sizes))

        is_internal = feature != LEAF
        point_indices = point_indices[np.repeat(is_internal, sizes)]
        parent = np.repeat(np.arange(is_internal.sum()), sizes[is_internal])
        child = 2 * parent + (
            points[point_indices, feature[is_internal][parent]]
            > split[is_internal][parent]
        )
        point_indices = point_indices[np.argsort(child, kind="stable")]
        sizes = np.bincount(child)
        tree = np.repeat(tree[is_internal], 2)
        node_no = np.add.outer(2 * node_no[is_internal], (0, 1)).ravel()

    columns = [np.concatenate(column) for column in zip(*levels)]
    order = np.argsort(columns[0], kind="stable")
    names = ("tree", "node_no", "feature_no", "split_value", "sample_size")
    return {name: column[order] for name, column in zip(names, columns)}


def _sample_splits(
    points: np.ndarray,
    point_indices: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, uniformly sample a non-constant feature and a split value in its range."""
    offsets = np.cumsum(sizes) - sizes
    feature = rng.integers(points.shape[1], size=len(sizes))
    values = points[point_indices, np.repeat(feature, sizes)]
    low = np.minimum.reduceat(values, offsets)
    high = np.maximum.reduceat(values, offsets)

    # Scan all features only where the first sampled one was constant. Sampling remains uniform.
    needs_resample = (low == high) & (sizes > 1)
    if needs_resample.any():
        rows = points[point_indices[np.repeat(needs_resample, sizes)]]
        offsets = np.cumsum(sizes[needs_resample]) - sizes[needs_resample]
        lows = np.minimum.reduceat(rows, offsets)
        highs = np.maximum.reduceat(rows, offsets)
        feature[needs_resample] = np.where(
            lows < highs, rng.random(lows.shape), -1
        ).argmax(axis=1)
        selected = (np.arange(len(lows)), feature[needs_resample])
        low[needs_resample], high[needs_resample] = lows[selected], highs[selected]

    fraction = rng.random(len(sizes))
    split = np.clip(
        low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
    )
    return np.where(low < high, feature, LEAF), np.where(low < high, split, 0.0)


@dataclass(frozen=True)
class Forest:
    """An isolation forest stored as dense arrays, indexed by tree and node number."""

    features: np.ndarray
    splits: np.ndarray
    sizes: np.ndarray
    paths: np.ndarray
    usual_path: float

    @classmethod
    def from_nodes(
        cls,
        tree_id: np.ndarray,
        node_no: np.ndarray,
        feature_no: np.ndarray,
        split_value: np.ndarray,
        sample_size: np.ndarray,
    ) -> Self:
        """Build a forest from the columns of a node table, whose rows may be in any order."""
        unique_ids, tree = np.unique(tree_id, return_inverse=True)
        depth = np.frexp(node_no)[1].astype(np.int64) - 1
        max_depth = int(depth.max(initial=0))
        shape = (len(unique_ids), 2 << max_depth)
        features = np.zeros(shape, np.int64)
        splits = np.full(shape, np.inf)
        path_lengths = np.zeros(shape)
        is_internal = feature_no != LEAF
        is_leaf = feature_no == LEAF
        features[tree[is_internal], node_no[is_internal]] = feature_no[is_internal]
        splits[tree[is_internal], node_no[is_internal]] = split_value[is_internal]
        # Traversal always continues left past a leaf, so every path ends at the maximum depth.
        terminal_nodes = node_no[is_leaf] << (max_depth - depth[is_leaf])
        path_lengths[tree[is_leaf], terminal_nodes] = depth[
            is_leaf
        ] + expected_path_length(sample_size[is_leaf])
        sizes = np.zeros(shape, np.int32)
        sizes[tree, node_no] = sample_size
        return cls(
            features,
            splits,
            sizes,
            path_lengths,
            float(expected_path_length(sizes.max(initial=1))),
        )

    def nodes(self, tree: int) -> np.ndarray:
        """Return one tree's nodes in order, as rows of (number, feature, split, sample size)."""
        node_no = np.flatnonzero(self.sizes[tree])
        splits = self.splits[tree, node_no]
        sizes = self.sizes[tree, node_no]
        features = np.where(splits < np.inf, self.features[tree, node_no], LEAF)
        return np.column_stack(
            (node_no, features, np.where(features == LEAF, 0, splits), sizes)
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score, 2 ** -(mean path length / expected path length).

        Anomalies score close to 1; normal points score 0.5 or less.
        """
        if not self.usual_path:
            return np.full(len(points), 0.5)
        # Each level's arrays are flattened by tree, so position p has children at 2p and 2p + 1.
        n_trees, width = self.splits.shape
        levels = [
            slice(1 << depth, 2 << depth) for depth in range(width.bit_length() - 2)
        ]
        level_splits = [
            (self.features[:, level].ravel(), self.splits[:, level].ravel())
            for level in levels
        ]
        path_lengths = self.paths[:, width // 2 :].ravel()
        mean_lengths = np.empty(len(points))
        for start in range(0, len(points), _CHUNK_SIZE):
            chunk = points[start : start + _CHUNK_SIZE]
            row_offsets = np.repeat(np.arange(len(chunk)) * chunk.shape[1], n_trees)
            positions = np.tile(np.arange(n_trees), len(chunk))
            for features, splits in level_splits:
                flat_indices = features[positions]
                flat_indices += row_offsets
                go_right = chunk.ravel()[flat_indices] > splits[positions]
                positions += positions
                positions += go_right
            mean_lengths[start : start + _CHUNK_SIZE] = (
                path_lengths[positions].reshape(-1, n_trees).mean(axis=1)
            )
        return 2 ** (-mean_lengths / self.usual_path)
