from itertools import combinations, pairwise

import pytest

from skysieve.llm.components import connected_components
from skysieve.llm.grouping import TILE_KEYS, tiles_across_classes
from skysieve.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from skysieve.storage import ScratchSpace, create_local_table
from tests.llm import corpora
from tests.llm.corpora import (
    apply_random_edits,
    make_corpus_df,
    find_connected_components,
    generate_words,
)


def make_shingles(text: str | None, length: int) -> set[tuple]:
    words = corpora.words_of((text or "").encode().lower().decode())
    starts = range(max(len(words) - length + 1, 1)) if words else ()
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_near_duplicates(rows, settings: SimilaritySettings) -> list[tuple]:
    shingles = {
        doc_id: make_shingles(text, settings.shingle_words) for doc_id, text in rows
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= settings.percent * (len(a) + len(b) - overlap)
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (n, len(shingles[n]), components[n], components[n] == n) for n in shingles
    )


@pytest.mark.parametrize(
    ("likeness", "block_weight"),
    [(SimilaritySettings(3, 85), 12_000), (SimilaritySettings(5, 80), 400_000)],
)
def test_classes_match_brute_force(spark, generator, likeness, block_weight):
    tight_base, loose_base, template = (
        generate_words(generator, n) for n in (300, 200, 90)
    )
    edit_chain = [generate_words(generator, 150)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(generator, edit_chain[-1], 3))
    word_lists = [
        *(apply_random_edits(generator, tight_base, 2) for _ in range(80)),
        *(
            apply_random_edits(generator, loose_base, generator.randint(2, 5))
            for _ in range(80)
        ),
        *(
            template + generate_words(generator, generator.randint(1, 40))
            for _ in range(60)
        ),
        *(generate_words(generator, generator.randint(1, 12), 4) for _ in range(80)),
        *[generate_words(generator, 50)] * 150,
        *edit_chain,
    ]
    texts = [*map(" ".join, word_lists), *corpora.make_edge_case_texts(generator)]
    generator.shuffle(texts)
    rows = list(enumerate(texts, -20))
    actual_df = near_duplicate_classes(
        make_corpus_df(spark, rows), likeness, block_weight
    )
    assert sorted(map(tuple, actual_df.collect())) == brute_force_near_duplicates(
        rows, likeness
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(2002)]
    rows = [
        (n, " ".join(part)) for n, part in enumerate((words, words[:1702], words[301:]))
    ]
    actual_df = near_duplicate_classes(
        make_corpus_df(spark, rows), SimilaritySettings(3, 85)
    )
    assert sorted(actual_df.collect()) == [
        (0, 2000, 0, True),
        (1, 1700, 0, False),
        (2, 1699, 2, True),
    ]


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A\tB"),
        (2, "c d"),
        (3, "c d"),
        (4, None),
    ]
    actual = drop_near_duplicates(make_corpus_df(spark, rows)).collect()
    assert sorted(row.doc_id or 0 for row in actual) == [0, 1, 1, 4]
    corpora.assert_extra_columns_kept(actual)


def test_empty_table(spark):
    assert near_duplicate_classes(make_corpus_df(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        SimilaritySettings(percent=10, sketch_size=8)


def test_connected_components_on_long_path_and_star_graphs(spark, generator):
    path = generator.sample(range(-1000, 1000), 600)
    edges = [
        *pairwise(path),
        *((9000, leaf) for leaf in range(2000, 2500)),
        (7777, 7777),
    ]
    with ScratchSpace(spark) as scratch:
        edges_df = create_local_table(spark, edges, "one long, other long")
        actual = connected_components(edges_df, scratch).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_large_class_is_not_paired_with_itself(spark):
    members_df = spark.range(3000).selectExpr(
        "id DIV 2000 AS group", "id", "1 AS weight", "IF(id < 5, id, 5) AS class"
    )
    tiles = tiles_across_classes(members_df, 100).toPandas()
    assert set(tiles.id) == set(range(2000))
    assert len(tiles) < 2200
    assert tiles.groupby([*TILE_KEYS]).size().max() < 150
