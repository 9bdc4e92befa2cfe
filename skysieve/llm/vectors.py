"""Executor-side helpers for computing cosine similarities within a bounded batch of vectors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from skysieve.llm.texts import run_starts, slice_batches


def l2_normalise(vectors: pa.Array) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a float64 matrix of unit-norm rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def batch_by_dimension(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches in which every ``vector`` has the same dimension."""
    for batch in slice_batches(batches, "vector", 2**18):
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            yield batch.filter(dimensions == dimension)


def sign_codes(vectors: np.ndarray, seed: list[int]) -> np.ndarray:
    """Compute a 64-bit SimHash signature for each vector, with one bit per random hyperplane."""
    hyperplanes = np.random.default_rng(seed).standard_normal((vectors.shape[1], 64))
    return np.packbits(vectors @ hyperplanes > 0, axis=1).view(np.int64).ravel()


def find_neighbour_updates(
    tile: pa.RecordBatch, n_neighbours: int, threshold: float
) -> pa.RecordBatch:
    """Return the tile's cross-class edges that meet ``threshold``, plus neighbour list updates.

    A point's candidates are the nearest point in each of its ``n_neighbours`` nearest other classes.
    A candidate is returned as an update if its similarity exceeds the point's ``floor``.
    """
    tile = tile.sort_by("class")
    classes = tile["class"].to_numpy()
    similarities = _cosines_across_classes(tile)
    is_class_start = run_starts(classes)
    starts = np.flatnonzero(is_class_start)
    class_indices = np.cumsum(is_class_start) - 1
    class_maxima = np.maximum.reduceat(similarities, starts, axis=1)
    max_indices = np.where(
        similarities == class_maxima[:, class_indices], np.arange(len(tile)), len(tile)
    )
    top_classes = np.argsort(-class_maxima, axis=1, kind="stable")[:, :n_neighbours]
    candidates = np.take_along_axis(
        np.minimum.reduceat(max_indices, starts, axis=1), top_classes, axis=1
    )
    is_update = (
        np.take_along_axis(similarities, candidates, axis=1)
        > tile["floor"].to_numpy()[:, None]
    )
    edge_mask = (similarities >= threshold) & (classes[:, None] < classes)
    edge_mask[np.nonzero(is_update)[0], candidates[is_update]] = True
    return _build_edge_batch(tile, similarities, *np.nonzero(edge_mask))


def links_across_classes(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return the cross-class edges whose cosine similarity meets ``threshold``.

    Pairs are compared between the tile's two blocks, or within its block if it has only one.
    """
    classes = tile["class"].to_numpy()
    similarities = _cosines_across_classes(tile)
    edge_mask = (similarities >= threshold) & (classes[:, None] < classes)
    return _build_edge_batch(tile, similarities, *np.nonzero(edge_mask))


def _cosines_across_classes(tile: pa.RecordBatch) -> np.ndarray:
    """Compute pairwise cosine similarities, with -inf for same-class pairs and other tiles' pairs."""
    vectors = l2_normalise(tile["vector"])
    classes = tile["class"].to_numpy()
    is_excluded = classes[:, None] == classes
    if tile["first_block"][0] != tile["second_block"][0]:
        blocks = tile["block"].to_numpy()
        is_excluded |= blocks[:, None] == blocks
    return np.where(is_excluded, -np.inf, vectors @ vectors.T)


def _build_edge_batch(
    tile: pa.RecordBatch,
    similarities: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
) -> pa.RecordBatch:
    ids = tile["id"].to_numpy()
    return pa.record_batch(
        {
            "id": ids[sources],
            "neighbour": ids[targets],
            "other": tile["class"].to_numpy()[targets],
            "cosine": similarities[sources, targets],
        }
    )
