import numpy as np
import pytest

from skysieve.llm.texts import span_hashes
from skysieve.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from skysieve.storage import create_local_table
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df, generate_words


def brute_force_winnow(
    text: str, ngram_size: int, window_size: int
) -> tuple[list[int], list[int]]:
    if not text:
        return [], []
    code_points = np.array([ord(character) + 1 for character in text], np.uint64)
    starts = np.arange(max(len(text) - ngram_size + 1, 1))
    hashes = (
        span_hashes(code_points, starts, starts + min(ngram_size, len(text))) >> 17
    ).tolist()
    selected_positions = set()
    for start in range(max(len(hashes) - window_size + 1, 1)):
        window_hashes = hashes[start : start + window_size]
        selected_positions.add(
            start
            + len(window_hashes)
            - 1
            - window_hashes[::-1].index(min(window_hashes))
        )
    return [hashes[position] for position in sorted(selected_positions)], sorted(
        selected_positions
    )


@pytest.mark.parametrize(("gram", "window"), [(16, 35), (2, 4), (1, 1)])
def test_matches_brute_force(spark, generator, gram, window):
    texts = [
        " ".join(generate_words(generator, n, 12)) for n in range(60)
    ] + corpora.make_edge_case_texts(generator)
    rows = [*enumerate(texts), (None, texts[30]), (30, texts[30]), (30, "ab" * 40)]
    actual = with_fingerprints(make_corpus_df(spark, rows), gram, window).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert tuple(row.fingerprint) == brute_force_winnow(
            row.text or "", gram, window
        )
    corpora.assert_extra_columns_kept(actual)


def test_locates_shared_substring_at_guarantee_threshold(spark, generator):
    def generate_string(alphabet: str, n: int) -> str:
        return "".join(generator.choices(alphabet, k=n))

    pairs = []
    for length in [50] * 200 + [15] * 50:
        shared_text = generate_string("abcdé😀", length)
        prefixes = {
            alphabet: generate_string(alphabet, generator.randint(0, 90))
            for alphabet in ("pq", "xy")
        }
        pairs.append(
            [
                prefix + shared_text + generate_string(alphabet, 40)
                for alphabet, prefix in prefixes.items()
            ]
        )
    pairs_df = create_local_table(spark, pairs, "one string, other string")
    rows = pairs_df.select("*", fingerprint("one"), fingerprint("other")).collect()
    for index, (left, right, left_fingerprint, right_fingerprint) in enumerate(rows):
        left_positions, right_positions = dict(zip(*left_fingerprint)), dict(
            zip(*right_fingerprint)
        )
        shared_hashes = left_positions.keys() & right_positions.keys()
        assert bool(shared_hashes) == (index < 200)
        assert all(
            left[left_positions[h] :][:16] == right[right_positions[h] :][:16]
            for h in shared_hashes
        )


def test_fingerprint_similarity_and_formatting(spark, generator):
    a, b, c = (" ".join(generate_words(generator, 2000, 10**5)) for _ in range(3))
    pairs = [(a, a), (a + b, a + c), (b, c), (None, ""), ("", "x")]
    df = create_local_table(spark, pairs, "one string, other string").select(
        fingerprint("one").alias("one"), fingerprint("other").alias("other")
    )
    rows = df.select(
        fingerprint_similarity(df.one, df.other), format_fingerprint(df.other)
    ).collect()
    assert [row[0] for row in rows] == [1, pytest.approx(1 / 3, abs=0.04), 0, 1, 0]
    assert [row[1] for row in rows[3:]] == [
        "",
        f"{brute_force_winnow('x', 16, 35)[0][0]:X}@0",
    ]


def test_empty_table(spark):
    assert with_fingerprints(make_corpus_df(spark, [])).collect() == []
