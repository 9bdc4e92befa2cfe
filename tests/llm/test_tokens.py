"""Test byte-pair encoding and sequence packing against public reference tokenizers."""

from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skysieve.llm import bpe, fragments
from skysieve.llm.differencing import partition_into_windows, pack_windows
from skysieve.llm.packing import assemble_sequences, pack_documents
from skysieve.llm.perfect_hash import build_displacements, lookup_slots
from skysieve.storage import create_local_table
from tests.llm.corpora import make_corpus_df, make_edge_case_texts, generate_words

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0   　​",
    *"ab Z'st.,-09é€§あ中😀́٣²",
    *("  ", "'ll", "'re", " '", "the", "<|endoftext|>"),
]


@pytest.fixture
def texts(generator) -> list[str | None]:
    fuzzed_texts = [
        "".join(generator.choices(EDGE_CASE_FRAGMENTS, k=generator.randint(1, 60)))
        for _ in range(1500)
    ]
    plain_texts = [
        " ".join(generate_words(generator, generator.randint(1, 900)))
        for _ in range(300)
    ]
    return fuzzed_texts + plain_texts + make_edge_case_texts(generator)


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=fragments.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def encode_with_reference_tokenizer(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("name", "memo"),
    [("byte_bpe_multi_50k.tiktoken", 600_000), ("byte_bpe_50k.tiktoken", 50)],
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, tokenizer_dir, texts, monkeypatch, name, memo
):
    monkeypatch.setattr(fragments, "MEMO_ENTRIES", memo)
    ranks = bpe.read_ranks(f"{tokenizer_dir}/{name}")
    rows = [*enumerate(texts, 1), (None, "no id"), (1, texts[0])]
    actual = bpe.decode(
        bpe.encode(make_corpus_df(spark, rows, 12), ranks), ranks
    ).collect()
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    expected = [
        (doc_id or 0, encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(
        (doc_id or 0, ids, decoded) for doc_id, ids, decoded in actual
    ) == sorted(expected)


def test_decoding_handles_invalid_ids_and_empty_table(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 300}
    token_id_lists = [[300, 0xC3], [], None, [None], [256], [301], [-1]]
    encoded_df = create_local_table(
        spark, enumerate(token_id_lists), "doc_id long, ids array<int>"
    )
    actual = [
        row.decoded for row in bpe.decode(encoded_df, ranks).orderBy("doc_id").collect()
    ]
    assert actual == [b"ab\xc3", b"", None, None, None, None, None]
    assert (
        bpe.decode(bpe.encode(make_corpus_df(spark, []), ranks), ranks).collect() == []
    )


def test_bpe_merges_leftmost_pair_on_ties():
    assert bpe.merge_bytes(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 1000, 30_000])
def test_perfect_hash_is_minimal(n_keys):
    keys = [str(number).encode() for number in range(n_keys)]
    assert sorted(lookup_slots(keys, build_displacements(keys))) == list(range(n_keys))


@pytest.mark.parametrize(
    ("name", "length"), [("byte_bpe_50k", 1024), ("word_bpe_49k", 100)]
)
def test_packing_includes_every_token_exactly_once(
    spark, tokenizer_dir, texts, name, length
):
    path = f"{tokenizer_dir}/{name}.json"
    packed_df = pack_documents(
        make_corpus_df(spark, list(enumerate(texts))), path, length
    )
    pieces = packed_df.collect()
    ids_by_document = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    expected = encode_with_reference_tokenizer(path, texts)
    for piece in sorted(pieces):
        assert (piece.start, piece.length) == (
            len(ids_by_document[piece.doc_id]),
            len(piece.ids),
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        ids_by_document[piece.doc_id] += piece.ids
    assert list(ids_by_document.values()) == expected
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(ids_by_sequence[piece.sequence_id])
        ids_by_sequence[piece.sequence_id] += piece.ids
    sequence_lengths = [*map(len, ids_by_sequence.values())]
    assert max(sequence_lengths) <= length
    assert np.mean(sequence_lengths) > 0.98 * length
    padded = {
        sequence_id: ids + [-1] * (length - len(ids))
        for sequence_id, ids in ids_by_sequence.items()
    }
    assert {
        row[0]: row.ids for row in assemble_sequences(packed_df, length, -1).collect()
    } == padded


def test_packing_edge_case_rows_is_independent_of_partitioning(
    spark, tokenizer_dir, texts
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = [*enumerate(texts[:900]), *[(None, "copy")] * 2500, (5, "other"), (5, None)]
    baseline, repartitioned = (
        pack_documents(make_corpus_df(spark, rows, n), path).collect() for n in (1, 7)
    )
    assert sorted(map(repr, baseline)) == sorted(map(repr, repartitioned))
    assert sum(piece.start == 0 for piece in baseline) == len(rows)
    assert len({(piece.sequence_id, piece.offset) for piece in baseline}) == len(
        baseline
    )
    assert pack_documents(make_corpus_df(spark, []), path).collect() == []


def test_differencing_on_textbook_example():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(load for load, _ in partition_into_windows(sizes, 2)) == [14, 16]
    assert sorted(load for load, _ in partition_into_windows(sizes, 3)) == [8, 11, 11]
    assert [len(pack_windows(sizes, capacity)) for capacity in (16, 15, 10)] == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("n_windows", [2, 5, 40])
def test_differencing_matches_reference_implementation(generator, n_windows):
    sizes = generator.sample(range(1, 10**12), 150)
    partitions = [[0] * (n_windows - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert (
        sorted(load for load, _ in partition_into_windows(sizes, n_windows))
        == partitions[0]
    )


@given(st.lists(st.integers(1, 20), max_size=60))
@hypothesis_settings(database=None, deadline=None)
def test_windows_contain_each_item_once_and_respect_capacity(sizes):
    windows = pack_windows(sizes, 20)
    assert sorted(item for window in windows for item in window) == list(
        range(len(sizes))
    )
    assert all(sum(sizes[item] for item in window) <= 20 for window in windows)
