import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from skysieve.llm.sharding import (
    communication_matrix,
    sample_hypergeometric,
    shuffle_into_shards,
    write_shards,
)
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df


def reduced_chi_square(counts: np.ndarray) -> float:
    expected = np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    return ((counts - expected) ** 2 / expected).sum() / np.prod(
        np.subtract(counts.shape, 1)
    )


@pytest.mark.parametrize(
    ("n_rows", "n_shards"), [(0, 4), (3, 40), (1003, 40), (2000, 1), (900, 8)]
)
def test_shard_sizes_are_exact_and_slots_contiguous(spark, n_rows, n_shards):
    rows = shuffle_into_shards(spark.range(n_rows).toDF("doc_id"), n_shards).collect()
    assert sorted(row.doc_id for row in rows) == list(range(n_rows))
    assert sorted(row.slot * n_shards + row.shard for row in rows) == list(
        range(n_rows)
    )


def test_sharding_edge_case_rows_is_independent_of_partitioning(spark, generator):
    rows = [
        *enumerate(corpora.make_edge_case_texts(generator)),
        *[(None, "copy")] * 400,
        (1, "a"),
        (1, "b"),
    ]
    baseline_rows, repartitioned_rows = (
        shuffle_into_shards(
            make_corpus_df(spark, rows, n).selectExpr("*", "'old' AS slot"), 3
        )
        .orderBy("slot", "shard")
        .collect()
        for n in (1, 5)
    )
    assert baseline_rows == repartitioned_rows
    assert Counter(row[:2] for row in baseline_rows) == Counter(rows)
    assert [row.slot * 3 + row.shard for row in baseline_rows] == list(range(len(rows)))
    corpora.assert_extra_columns_kept(baseline_rows)


def test_assignments_are_independent_of_doc_id_and_across_seeds(spark):
    ids_df = spark.range(20_000).toDF("doc_id")
    seed0_df, seed1_df = (
        shuffle_into_shards(ids_df, 10, seed).sort("doc_id").toPandas()
        for seed in (0, 1)
    )
    for pair in (
        (seed0_df.doc_id, seed0_df.shard),
        (seed0_df.doc_id, seed0_df.slot),
        (seed0_df.shard, seed1_df.shard),
    ):
        assert 0.5 < reduced_chi_square(np.histogram2d(*pair, bins=10)[0]) < 1.6


def test_query_plan_has_no_python_operators(spark):
    plan = (
        shuffle_into_shards(spark.range(99).toDF("doc_id"), 4)
        ._jdf.queryExecution()
        .toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_communication_matrix_has_exact_row_and_column_sums():
    sizes = [0, 7, 4_000_000, 1, 3_000_003]
    matrix = np.array(communication_matrix(sizes, 5, seed=1))
    assert matrix.min() >= 0
    assert matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [1_400_003] + [1_400_002] * 4


def test_samples_follow_hypergeometric_distribution(generator):
    counts = Counter(sample_hypergeometric(generator, 7, 5, 8) for _ in range(20_000))
    for n_good in range(9):
        probability = math.comb(7, n_good) * math.comb(5, 8 - n_good) / math.comb(12, 8)
        assert counts[n_good] / 20_000 == pytest.approx(probability, abs=0.01)
    large_population_samples = [
        sample_hypergeometric(generator, 10**10, 3 * 10**10, 40_000) for _ in range(400)
    ]
    assert np.mean(large_population_samples) == pytest.approx(10_000, abs=15)
    assert np.std(large_population_samples) == pytest.approx(math.sqrt(7_500), rel=0.15)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(600).toDF("doc_id"), 2), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(300))
