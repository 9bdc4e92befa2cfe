import numpy as np
import pyarrow as pa
import pytest

from skysieve.llm.neighbour_descent import (
    DescentSettings,
    RecallNotReached,
    _compute_leaf_codes,
    near_duplicate_vectors,
)
from skysieve.storage import create_local_table
from tests.llm.corpora import find_connected_components, with_clashing_columns


def search(spark, rows, settings: DescentSettings = DescentSettings()):
    df = create_local_table(
        spark, rows, "vec_id long, embedding array<double>, label string"
    )
    return near_duplicate_vectors(with_clashing_columns(df), 0.93, settings).collect()


def compute_exact_links(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_mixed_density_clusters_approximate_brute_force(spark):
    rng = np.random.default_rng(3)

    def make_cluster(n: int, std: float) -> np.ndarray:
        return rng.normal(size=32) + std * rng.normal(size=(n, 32))

    clusters = [
        make_cluster(600, 0.04),
        make_cluster(300, 0.15),
        make_cluster(200, 0.27),
        make_cluster(100, 0),
    ]
    vectors = np.vstack(
        [*clusters, *(make_cluster(2, 0.25) for _ in range(300)), make_cluster(500, 9)]
    )
    vectors = rng.permutation(vectors)
    labels = rng.choice(["a", "b"], len(vectors), p=[0.8, 0.2])
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = sorted(search(spark, rows, DescentSettings(block_size=64)))

    adjacency = compute_exact_links(vectors, labels)
    degrees = adjacency.sum(axis=1)
    n_links = np.array([row.n_links for row in actual])
    assert (n_links <= degrees).all()
    assert (n_links == degrees)[degrees > 200].all()
    recall = np.mean(n_links[degrees > 0] / degrees[degrees > 0])
    assert recall > 0.97
    assert actual[0].audited_recall == pytest.approx(recall, abs=0.01)
    components = find_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    assert all(components[row.component_id] == components[row.vec_id] for row in actual)
    assert (
        np.mean([row.component_id == components[row.vec_id] for row in actual]) > 0.99
    )
    assert all(row.kept == (row.component_id == row.vec_id) for row in actual)


def test_adjacent_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(4)
    sizes = {"a": 20, "b": 400}
    centres = np.zeros((2, 32))
    centres[:, :2] = [[1, 0], [0.95, np.sqrt(1 - 0.95**2)]]
    vectors = np.vstack([centres.repeat(n, axis=0) for n in sizes.values()])
    vectors += 0.005 * rng.normal(size=vectors.shape)
    labels = np.repeat([*sizes], [2 * n for n in sizes.values()])
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual = sorted(search(spark, rows))

    degrees = compute_exact_links(vectors, labels).sum(axis=1)
    assert sum(row.n_links for row in actual) == degrees.sum()
    assert [row.n_links for row in actual] == degrees.tolist()
    assert [row.component_id for row in actual] == [0] * 40 + [40] * 800


def test_descent_finds_neighbours_missing_from_initial_candidates(spark):
    vectors = np.random.default_rng(5).normal(size=(1200, 5))
    rows = [(n, vector, "a") for n, vector in enumerate(vectors.tolist())]
    adjacency = compute_exact_links(vectors, np.zeros(len(rows)))
    src_codes, dst_codes = compute_leaf_codes(
        vectors, len(rows), DescentSettings(4, 1, 2)
    )[np.argwhere(adjacency).T]
    assert (src_codes == dst_codes).any(axis=1).mean() < 0.7
    with pytest.raises(RecallNotReached, match="recall of only"):
        search(spark, rows, DescentSettings(4, 1, 2, max_passes=1))
    actual = search(spark, rows, DescentSettings(4, 1, 2, max_passes=16))
    assert 0.95 < sum(row.n_links for row in actual) / adjacency.sum() <= 1


def compute_leaf_codes(
    vectors: np.ndarray, space_size: int, settings: DescentSettings
) -> np.ndarray:
    """Return each vector's leaf code per projection, assuming a space of ``space_size`` points."""
    points = [
        {"id": vec_id, "space": 0, "in_space": space_size, "vector": vector}
        for vec_id, vector in enumerate(vectors.tolist())
    ]
    leaf_batches = _compute_leaf_codes(
        [pa.RecordBatch.from_pylist(points)], 0.93, settings, 0
    )
    leaf_assignments = pa.Table.from_batches(leaf_batches).to_pandas()
    return leaf_assignments.pivot(
        index="id", columns="projection", values="code"
    ).to_numpy()


def make_pairs_with_cosine(cosine: float, n: int) -> np.ndarray:
    """Generate unit vectors where rows ``i`` and ``n + i`` have the given cosine similarity."""
    bases = np.linalg.qr(np.random.default_rng(6).normal(size=(n, 64, 2))).Q
    return np.vstack([bases[..., 0], bases @ [cosine, np.sqrt(1 - cosine**2)]])


@pytest.mark.parametrize("in_space", [200, 10**6, 10**7, 10**9])
def test_pairs_at_threshold_share_leaf_regardless_of_space_size(in_space):
    n = 2000
    codes = compute_leaf_codes(
        make_pairs_with_cosine(0.93, n), in_space, DescentSettings()
    )
    assert (codes[:n] == codes[n:]).any(axis=1).mean() > 0.97


def test_intra_core_links_do_not_mask_low_recall(spark):
    rows = [
        (n, vector, "a")
        for n, vector in enumerate(make_pairs_with_cosine(0.935, 50).tolist())
    ]
    rows += [(n, [1.0, n % 4 / 100], f"core {n // 4}") for n in range(100, 4100)]
    with pytest.raises(RecallNotReached):
        search(spark, rows, DescentSettings(4, 1, 4, max_passes=1))


def test_invalid_and_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]]
    rows = [
        *((10 + n, vector, "a") for n, vector in enumerate(invalid_vectors * 2)),
        *[(None, [1.0, 2.0], "a"), (30, [1.0, 2.0], None), (31, [1.0, 2.0], None)],
        *[(32, [1.0, 2.0], "b"), (33, [1.0, 2.0, 0.0], "a"), (34, [-1.0, -2.0], "a")],
        *[(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")],
        *[(3, [1e200, 2e200], "a"), (4, [1e-200, 2e-200], "a")],
    ]
    actual = sorted(repr(row[:4]) for row in search(spark, rows))
    expected = [
        (n, 3, 1, n == 1) if n in (1, 2, 3, 4) else (n, 0, n, True) for n, *_ in rows
    ]
    assert actual == sorted(map(repr, expected))


def test_empty_table(spark):
    assert search(spark, []) == []
