"""Test the jobs and pipeline on the sample corpus plus edge-case rows, and on an empty corpus."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skysieve.llm import bpe, queries, queries_sql
from skysieve.llm.near_duplicates import SimilaritySettings
from tests.compare import assert_same_rows
from tests.llm import corpora, test_line_dedup, test_near_duplicates
from tests.llm.test_personal_data import plain_seeds
from tests.llm.test_tokens import (
    build_tiktoken_encoding,
    encode_with_reference_tokenizer,
)


@pytest.fixture
def corpus(sample_dir, tmp_path, generator) -> pa.Table:
    """Write the documents and their labels to ``tmp_path`` and return the documents."""
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    edge_case_rows = [
        {"doc_id": n, "text": t}
        for n, t in enumerate(corpora.make_edge_case_texts(generator), 10**6)
    ]
    table = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    ).sort_by("doc_id")
    for name in sorted(
        {*corpora.CLASHING_COLUMNS, "n_removed", "spans", "score", "original"}
        - {"source"}
    ):
        table = table.append_column(name, pa.repeat("extra", len(table)))
    pq.write_table(table, tmp_path / "documents.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/labels.parquet"), tmp_path / "labels.parquet"
    )
    return table


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def get_texts(corpus: pa.Table) -> list[str]:
    return corpus["text"].fill_null("").to_pylist()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.near_duplicate_documents, queries_sql.NEAR_DUPLICATE_CLASSES),
        (queries.repeated_passages, queries_sql.WORDS_WITHOUT_REPEATS),
    ],
    ids=["near_duplicates", "repeats"],
)
def test_job_matches_reference_sql(spark, corpus, tmp_path, job, sql):
    with duckdb.connect() as connection:
        expected = pa.table(
            connection.register("documents", corpus.select([0, 1])).sql(sql)
        )
    assert_same_rows(job(spark, tmp_path), expected)


def test_piece_checksums(spark, corpus, tmp_path, tokenizer_dir):
    token_ids = encode_with_reference_tokenizer(
        f"{tokenizer_dir}/{queries.PACKING_TOKENIZER}", get_texts(corpus)
    )
    token_ids = dict(zip(corpus["doc_id"].to_pylist(), token_ids))
    pieces = queries.packed_pieces(spark, tmp_path).collect()
    for doc_id, start, length, checksum, *_ in pieces:
        assert checksum == zlib.crc32(
            np.array(token_ids[doc_id][start : start + length], "<u4")
        )
    assert sum(map(len, token_ids.values())) > 0.99 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_token_digests(spark, corpus, tmp_path, tokenizer_dir):
    reference_encoding = build_tiktoken_encoding(
        bpe.read_ranks(f"{tokenizer_dir}/{queries.MULTILINGUAL_RANKS}")
    )
    actual = sorted(queries.token_round_trip(spark, tmp_path).collect())
    for row, text in zip(actual, get_texts(corpus), strict=True):
        token_ids = reference_encoding.encode_ordinary(text)
        assert row[1:] == (
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(text),
        )


def test_span_digests(spark, corpus, tmp_path):
    actual = sorted(queries.personal_data_spans(spark, tmp_path).collect())
    for row, text in zip(actual, get_texts(corpus), strict=True):
        seeds = [f"{kind}:{start}:{end}" for start, end, kind in plain_seeds(text)]
        counts = [
            ",".join(seeds).count(kind) for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, sha256_hex(",".join(seeds)))
        assert set(seeds) <= set(row.spans.split(","))


def test_shard_manifest(spark, corpus, tmp_path):
    actual = sorted(queries.shuffled_shards(spark, tmp_path).collect())
    contents = map(str.encode, get_texts(corpus))
    assert [row[1:4] for row in actual] == [
        (len(c) + 16, zlib.crc32(c), "rows") for c in contents
    ]
    assert sorted(40 * row.slot + row.shard for row in actual) == list(
        range(len(corpus))
    )


def test_held_out_accuracy_without_label_leakage(spark, data_root, tmp_path):
    scores = (
        queries.quality_scores(spark, data_root / "sf0.1").orderBy("doc_id").toPandas()
    )
    labels = pd.read_parquet(data_root / "sf0.1" / "labels.parquet").merge(scores)
    held_out = labels[labels.held_out]
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert held_out.predicted[held_out.quality == 1].mean() > 0.99

    labels.loc[labels.held_out, "quality"] = 0
    labels[["doc_id", "quality"]].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    assert (
        queries.quality_scores(spark, tmp_path)
        .orderBy("doc_id")
        .toPandas()
        .equals(scores)
    )


def test_each_pipeline_stage_consumes_previous_output(
    spark, corpus, tmp_path, tokenizer_dir
):
    pieces = corpus_pipeline.run(spark, tmp_path, str(tmp_path / "out")).toPandas()
    quality_filtered, line_deduped, near_deduped, redacted = tables = [
        pq.read_table(tmp_path / "out" / name).sort_by("doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for table in tables:
        assert table.column_names == corpus.column_names
        assert table.schema.types == corpus.schema.types

    def to_rows(table: pa.Table) -> list[tuple[int, str]]:
        return list(zip(table["doc_id"].to_pylist(), get_texts(table)))

    assert set(to_rows(quality_filtered)) < set(to_rows(corpus)) and len(
        quality_filtered
    ) > 0.8 * len(corpus)
    # Lines are deduplicated only against earlier lines, so a corpus prefix can be checked alone.
    prefix_results = test_line_dedup.brute_force_line_dedup(
        to_rows(quality_filtered)[:200], 80
    )
    expected_rows = [
        (doc_id, text)
        for doc_id, text, n_lines, n_removed in prefix_results
        if n_removed < n_lines
    ]
    assert to_rows(line_deduped)[: len(expected_rows)] == expected_rows
    clusters = test_near_duplicates.brute_force_near_duplicates(
        to_rows(line_deduped), SimilaritySettings(5, 80)
    )
    assert to_rows(near_deduped) == [
        row for row, (*_, is_kept) in zip(to_rows(line_deduped), clusters) if is_kept
    ]
    assert redacted["doc_id"] == near_deduped["doc_id"]
    assert any(map(plain_seeds, get_texts(near_deduped)))
    assert not any(map(plain_seeds, get_texts(redacted)))
    assert redacted["n_chars"].to_pylist() == [*map(len, get_texts(redacted))]
    token_ids = encode_with_reference_tokenizer(
        f"{tokenizer_dir}/{queries.PACKING_TOKENIZER}", get_texts(redacted)
    )
    assert np.array_equal(
        np.hstack([*pieces.sort_values(["doc_id", "start"]).ids]), np.hstack(token_ids)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, tokenizer_dir, name, stage
):
    pd.DataFrame({"doc_id": [99], "quality": [1]}).to_parquet(
        tmp_path / "labels.parquet"
    )
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (3, None), (4, "")]
    expected = {
        "quality": [0, 1, 1, 2],
        "line_dedup": [0, 1, 1, 3, 4],
        "near_dedup": [0, 1, 1, 3, 4],
    }
    actual = stage(spark, corpora.make_corpus_df(spark, rows), tmp_path).collect()
    assert sorted(row.doc_id or 0 for row in actual) == expected.get(
        name, [0, 1, 1, 2, 3, 4]
    )
    assert stage(spark, corpora.make_corpus_df(spark, []), tmp_path).collect() == []
