import pytest
from pyspark.sql.functions import collect_list, expr

from skysieve.llm import line_dedup
from skysieve.llm.line_dedup import remove_similar_lines
from skysieve.storage import checkpoint
from tests.llm import corpora
from tests.llm.corpora import (
    apply_random_edits,
    make_corpus_df,
    generate_words,
    words_of,
)


def brute_force_line_dedup(rows, percent: int) -> list[tuple]:
    seen_word_sets, result = [], []
    for doc_id, text in sorted(rows):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            words = set(words_of(line))
            sizes = (
                (len(words & other), len(words) + len(other))
                for other in seen_word_sets
            )
            if not words or all(
                100 * overlap < percent * (total - overlap) for overlap, total in sizes
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        n_lines = sum(bool(words_of(line)) for line in lines)
        result.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                n_lines,
                len(lines) - len(kept_lines),
            )
        )
    return result


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(
        (row.doc_id or 0, row.text, row.n_lines, row.n_removed) for row in rows
    )


@pytest.mark.parametrize(
    ("percent", "cells"), [(80, 2**21), (55, 2**21), (80, 4), (100, 2**21)]
)
def test_matches_brute_force(spark, generator, monkeypatch, percent, cells):
    monkeypatch.setattr(line_dedup, "COUNT_CELLS", cells)
    common_line = generate_words(generator, 25)
    long_line = generate_words(generator, 2000, 10**6)
    base_lines = [
        generate_words(generator, generator.randint(5, 40)) for _ in range(60)
    ]
    lines = [
        *(
            apply_random_edits(generator, common_line, generator.randint(0, 3))
            for _ in range(300)
        ),
        *(
            apply_random_edits(
                generator, generator.choice(base_lines), generator.randint(0, 4)
            )
            for _ in range(400)
        ),
        *(
            generator.choice(base_lines)[generator.randint(0, 4) :][::-1]
            for _ in range(200)
        ),
        *(generate_words(generator, generator.randint(0, 8), 9) for _ in range(300)),
        *(
            apply_random_edits(generator, long_line, n_edits)
            for n_edits in (0, 100, 400)
        ),
    ]
    generator.shuffle(lines)
    lines = [generator.choice([" ", "\t", "  "]).join(words) for words in lines]
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    rows = list(enumerate(texts + corpora.make_edge_case_texts(generator), -30))
    actual = remove_similar_lines(make_corpus_df(spark, rows), percent).collect()
    assert to_sorted_tuples(actual) == brute_force_line_dedup(rows, percent)
    corpora.assert_extra_columns_kept(actual)


def test_removes_lines_similar_to_already_removed_lines(spark):
    rows = [(1, "a b c d"), (2, "a b c d e"), (3, "a b c d e f\r\n\nx")]
    assert to_sorted_tuples(
        remove_similar_lines(make_corpus_df(spark, rows)).collect()
    ) == [
        (1, "a b c d", 1, 0),
        (2, "", 1, 1),
        (3, "\nx", 2, 1),
    ]


def test_finds_duplicates_despite_truncated_hash_collision(spark):
    words_df = spark.range(300_000).selectExpr("'w' || id AS word")
    buckets_df = words_df.groupBy(expr("xxhash64(word) >> 32")).agg(
        collect_list("word").alias("all")
    )
    line = " ".join([*buckets_df.filter("size(all) = 2").first().all, "a", "b"])
    actual = remove_similar_lines(
        make_corpus_df(spark, [(1, line), (2, f"{line} c")])
    ).collect()
    assert to_sorted_tuples(actual) == [(1, line, 1, 0), (2, "", 1, 1)]


def test_words_in_same_count_bucket_have_separate_posting_lists(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "COUNT_CELLS", 4)
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "'a' || id || ' b' || id AS text"
    )
    signatures_df = line_dedup._compute_signatures(
        line_dedup._distinct_lines(docs_df), 80
    )
    words = [
        row.word
        for row in line_dedup._build_postings(checkpoint(signatures_df)).collect()
    ]
    assert len(set(words)) == len(words) == 2000


def test_deduplicates_identical_lines_before_hashing_words(spark, capsys):
    docs_df = spark.range(9).selectExpr("id AS doc_id", "'a b' || id % 2 AS text")
    hashed_df = line_dedup._distinct_lines(docs_df)
    hashed_df.explain()
    after_shuffle, before_shuffle = capsys.readouterr().out.split("Exchange")
    assert (
        before_shuffle.count("array_except"),
        after_shuffle.count("array_except"),
    ) == (0, 1)
    assert sorted((row.doc_id, len(row.hashes)) for row in hashed_df.collect()) == [
        (0, 2),
        (1, 2),
    ]


def test_int32_prefix_codes_sort_rare_words_first_and_preserve_frequency_bounds(spark):
    counts = (1, 2, 31, 32, 127, 128)
    rows = [
        (n, " ".join([f"own{n}", *(f"w{c}" for c in counts if n < c)]))
        for n in range(128)
    ]
    signatures_df = line_dedup._compute_signatures(
        line_dedup._distinct_lines(make_corpus_df(spark, rows)), 1
    )
    assert dict(signatures_df.dtypes)["prefix"] == "array<int>"
    line = signatures_df.filter("doc_id = 0").first()
    bounds = (line.shared, line.banded, line.crowded)
    assert [sum(code >= bound for bound in bounds) for code in line.prefix] == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
    ]


def test_null_and_duplicate_ids(spark):
    rows = [(None, "a\na"), (1, "a\nb\na"), (1, "a\nb\na"), (2, "b\nc"), (2, "d\na")]
    assert to_sorted_tuples(
        remove_similar_lines(make_corpus_df(spark, rows)).collect()
    ) == [
        (0, "a\na", 2, 0),
        (1, "a\nb", 3, 1),
        (1, "a\nb", 3, 1),
        (2, "c", 2, 1),
        (2, "d", 2, 1),
    ]


def test_empty_table(spark):
    assert remove_similar_lines(make_corpus_df(spark, [])).collect() == []
