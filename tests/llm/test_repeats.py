from collections import Counter

import pytest

from skysieve.llm import parcels, repeats
from skysieve.llm.repeats import remove_repeats
from tests.llm import corpora
from tests.llm.corpora import (
    apply_random_edits,
    make_corpus_df,
    generate_words,
    words_of,
)


def find_repeated_word_positions(texts, window: int) -> list[set[int]]:
    ngrams_by_text = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in ngrams_by_text
    ]


@pytest.mark.parametrize(
    ("window", "per_sort", "fan_out"),
    [(35, 2**20, 1024), (8, 3, 1024), (1, 2**20, 1024), (35, 99, 3)],
)
def test_matches_brute_force(
    spark, generator, monkeypatch, settings, window, per_sort, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(repeats, "_RECORDS_PER_SORT", per_sort)
    settings(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(min(per_sort, 10_000))}
    )
    passage = generate_words(generator, 60)
    base_words = generate_words(generator, 300)
    word_lists = [apply_random_edits(generator, base_words, 6) for _ in range(10)]
    for length in (window - 1, window, window + 1):
        for offset in range(20):
            shared_words = generate_words(generator, length, 10**6)
            word_lists += [
                generate_words(generator, n, 10**6) + shared_words
                for n in (offset, 3 * offset)
            ]
    word_lists += [
        generate_words(generator, n % 50) + passage + generate_words(generator, n % 7)
        for n in range(150)
    ]
    word_lists += [generate_words(generator, 200, 3), generate_words(generator, 40) * 2]
    texts = [generator.choice([" ", "\n", " \t"]).join(words) for words in word_lists]
    texts += corpora.make_edge_case_texts(generator)

    actual = sorted(
        remove_repeats(
            make_corpus_df(spark, list(enumerate(texts, -9))), window
        ).collect()
    )
    for row, text, removed_positions in zip(
        actual, texts, find_repeated_word_positions(texts, window), strict=True
    ):
        words = words_of(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert words_of(row.text) == [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        assert {n for span in row.repeats for n in range(*span)} == removed_positions
        assert not {span.end for span in row.repeats} & removed_positions
        assert removed_positions or row.text == text
    corpora.assert_extra_columns_kept(actual)


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x\ny a b c\nz"),
        (2, "p q r s t"),
    ]
    actual = remove_repeats(make_corpus_df(spark, rows), 3).collect()
    assert sorted((row.doc_id or 0, row.text) for row in actual) == [
        (0, "a b c"),
        (1, ""),
        (1, ""),
        (2, "p q r s t"),
        (2, "x\ny z"),
    ]


def test_empty_table(spark):
    assert remove_repeats(make_corpus_df(spark, [])).collect() == []
