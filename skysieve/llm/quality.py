"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from its own features and those of its neighbours. A document's score is
the length-weighted mean probability that its lines are good.

Labels exist only at document level. For training, an excerpt of each document inherits its label,
and the excerpts are concatenated into sequences. This exposes the model to transitions between
good and bad lines, like those on a web page.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from skysieve.llm import crf
from skysieve.llm.line_features import Lines, with_neighbour_features
from skysieve.llm.texts import (
    list_array,
    sizes_to_offsets,
    parent_indices,
    slice_batches,
)

# Minimum score (inclusive) for a document to be accepted.
MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class QualityTrainingSettings:
    """Settings for training on up to ``max_documents`` excerpts of up to ``excerpt_lines`` lines."""

    max_documents: int = 10_000
    excerpt_lines: int = 12
    excerpts_per_chain: int = 2
    penalty: float = 1e-5
    steps: int = 100
    seed: int = 0


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: QualityTrainingSettings = QualityTrainingSettings(),
) -> np.ndarray | None:
    """Fit the CRF on ``labels`` (``doc_id`` and a ``quality`` of 0 or 1) and return its parameters.

    Null or invalid labels are ignored, as are texts without words. Conflicting labels resolve to 0.
    Returns None if no training data remains.
    """
    sample_key = xxhash64(lit(settings.seed), "doc_id")
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", sample_key)
        .orderBy("draw")
        .limit(settings.max_documents)
    )

    def extract_excerpt_features(batches):
        for batch in slice_batches(batches):
            lines = Lines(batch["text"])
            max_starts = np.maximum(np.diff(lines.offsets) - settings.excerpt_lines, 0)
            starts = lines.offsets[:-1] + batch["draw"].to_numpy() % (max_starts + 1)
            ends = np.minimum(starts + settings.excerpt_lines, lines.offsets[1:])
            features = [
                lines.features[start:end].tobytes() for start, end in zip(starts, ends)
            ]
            columns = (
                batch["draw"],
                batch["quality"],
                pa.array(ends - starts),
                pa.array(features),
            )
            yield pa.record_batch(
                [*columns], ["draw", "quality", "n_lines", "features"]
            )

    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = (
        labelled_df.mapInArrow(
            extract_excerpt_features,
            "draw long, quality int, n_lines long, features binary",
        )
        .filter("n_lines > 0")
        .distinct()
        .orderBy("draw", "features")
        .take(settings.max_documents)
    )
    if not sample:
        return None
    _, excerpt_labels, n_lines, features = zip(*sample)
    features = np.frombuffer(b"".join(features)).reshape(sum(n_lines), -1)
    chain_offsets = np.append(
        sizes_to_offsets(n_lines)[: -1 : settings.excerpts_per_chain], len(features)
    )
    inputs = with_neighbour_features(features, chain_offsets)
    line_labels = np.repeat(excerpt_labels, n_lines)
    return crf.fit(inputs, line_labels, chain_offsets, settings.penalty, settings.steps)


def score_quality(documents: DataFrame, model: np.ndarray | None) -> DataFrame:
    """Add a document ``score`` and ``line_scores`` for the lines that contain words.

    Scores depend only on the text, which is never truncated; null and duplicate ids have no effect.
    A text that is null or has no words scores 0. Without a model, all other texts score 0.5.
    Existing columns with either output name are replaced; other columns pass through.
    """
    prediction = _predict_quality(model)
    return documents.withColumns(
        {name: prediction[name] for name in ("score", "line_scores")}
    )


def drop_low_quality_documents(
    documents: DataFrame, model: np.ndarray | None, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Filter to rows that ``score_quality`` scores at least ``min_score``, leaving them unchanged."""
    return documents.filter(_predict_quality(model)["score"] >= min_score)


def _predict_quality(model: np.ndarray | None) -> Column:
    def score_texts(texts: pa.Array) -> pa.StructArray:
        lines = Lines(texts)
        inputs = with_neighbour_features(lines.features, lines.offsets)
        parameters = np.zeros(inputs.shape[1] + 4) if model is None else model
        line_scores = crf.marginals(parameters, inputs, lines.offsets)
        text_indices = parent_indices(np.diff(lines.offsets))
        weighted_sums = np.bincount(text_indices, line_scores * lines.sizes, len(texts))
        scores = weighted_sums / np.maximum(
            np.bincount(text_indices, lines.sizes, len(texts)), 1
        )
        fields = {
            "score": scores,
            "line_scores": list_array(line_scores, lines.offsets),
        }
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("score double, line_scores array<double>")
    def quality_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([score_texts(batch["text"]) for batch in batches])

    return quality_udf("text")
