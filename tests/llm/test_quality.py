from itertools import product

import numpy as np
import pytest

from skysieve.llm import crf
from skysieve.llm.quality import (
    QualityTrainingSettings,
    drop_low_quality_documents,
    fit_quality_model,
    score_quality,
)
from skysieve.storage import create_local_table
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df, generate_words, words_of

LABELS_SCHEMA = "doc_id long, quality int"


def good_line(generator) -> str:
    return (
        " ".join(generate_words(generator, generator.randint(10, 40))).capitalize()
        + "."
    )


def bad_line(generator) -> str:
    """Generate a synthetic low-quality line."""
    words = generate_words(generator, generator.randint(10, 40))
    return generator.choice(
        [" | ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 30]
    )


def test_crf_marginals_and_loss_match_brute_force():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 3))
    parameters = rng.normal(size=7)
    offsets = np.array([0, 1, 5, 9])
    labels = rng.integers(0, 2, 9)
    paths = np.array(list(product((0, 1), repeat=9)))
    non_start_indices = np.array([2, 3, 4, 6, 7, 8])
    transition_scores = parameters[3:][
        2 * paths[:, non_start_indices - 1] + paths[:, non_start_indices]
    ]
    path_probs = np.exp(
        paths @ features @ parameters[:3] + transition_scores.sum(axis=1)
    )
    path_probs /= path_probs.sum()
    np.testing.assert_allclose(
        crf.marginals(parameters, features, offsets), path_probs @ paths
    )

    loss, gradient = crf.loss(parameters, features, labels, offsets, 0)
    assert loss == pytest.approx(
        -np.log(path_probs[(paths == labels).all(axis=1)][0]) / 9
    )
    perturbed_losses = [
        crf.loss(parameters + 1e-7 * e, features, labels, offsets, 0)[0]
        for e in np.eye(7)
    ]
    np.testing.assert_allclose(
        (np.array(perturbed_losses) - loss) / 1e-7, gradient, atol=1e-5
    )


def test_lines_are_labelled_and_weighted_by_length(spark, generator):
    line_factories = [bad_line, good_line, good_line]
    texts = [
        "\n".join(line_factories[n % 3](generator) for _ in range(1 + n % 7))
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(300)),
        (None, 0),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    documents_df = make_corpus_df(spark, [*enumerate(texts), (0, texts[0]), (4, None)])
    model = fit_quality_model(
        documents_df, create_local_table(spark, labels, LABELS_SCHEMA)
    )

    retained_rows = drop_low_quality_documents(
        documents_df.filter("doc_id >= 300"), model
    ).collect()
    assert sorted(row.doc_id for row in retained_rows) == [
        n for n in range(300, 400) if n % 3
    ]
    corpora.assert_extra_columns_kept(retained_rows)

    lines = [
        make_line(generator)
        for make_line in [good_line] * 4 + [bad_line] * 3 + [good_line] * 4
    ]
    (mixed_row,) = score_quality(
        make_corpus_df(spark, [(1, "\n\n".join(lines))]), model
    ).collect()
    assert np.round(mixed_row.line_scores).tolist() == [1] * 4 + [0] * 3 + [1] * 4
    byte_lengths = [len(line.encode()) for line in lines]
    assert mixed_row.score == pytest.approx(
        np.average(mixed_row.line_scores, weights=byte_lengths)
    )

    edge_case_texts = [*corpora.make_edge_case_texts(generator), "short line\n" * 5000]
    baseline_scores, repartitioned_scores = (
        {
            row.text: row.score
            for row in score_quality(make_corpus_df(spark, rows, n), model).collect()
        }
        for rows, n in (
            (list(enumerate(edge_case_texts)), 1),
            ([(None, text) for text in edge_case_texts * 2], 22),
        )
    )
    assert baseline_scores == pytest.approx(repartitioned_scores)
    assert all(
        0 <= score <= bool(words_of(text)) for text, score in baseline_scores.items()
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, generator):
    rows = [(n, (bad_line, good_line)[n % 2](generator)) for n in range(200)]
    labels_df = create_local_table(
        spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA
    )
    baseline_model, repartitioned_model, larger_sample_model = (
        fit_quality_model(
            make_corpus_df(spark, rows, n),
            labels_df,
            QualityTrainingSettings(max_documents=limit),
        )
        for n, limit in ((1, 30), (6, 30), (1, 31))
    )
    assert (
        baseline_model.tolist()
        == repartitioned_model.tolist()
        != larger_sample_model.tolist()
    )


def test_no_training_data_yields_no_model_and_default_scores(spark):
    documents_df = make_corpus_df(spark, [(1, "Some words."), (2, "")])
    assert (
        fit_quality_model(
            documents_df, create_local_table(spark, [(2, 1)], LABELS_SCHEMA)
        )
        is None
    )
    assert (
        fit_quality_model(
            make_corpus_df(spark, []), create_local_table(spark, [], LABELS_SCHEMA)
        )
        is None
    )
    assert [
        row.score for row in sorted(score_quality(documents_df, None).collect())
    ] == [0.5, 0]
    assert score_quality(make_corpus_df(spark, []), None).collect() == []
