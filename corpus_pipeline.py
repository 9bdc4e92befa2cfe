"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>

Each stage reads the output of the previous one. All but the last preserve the input schema.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from skysieve.llm.fragments import vocabulary_path
from skysieve.llm.line_dedup import remove_similar_lines
from skysieve.llm.near_duplicates import SimilaritySettings, drop_near_duplicates
from skysieve.llm.packing import pack_documents
from skysieve.llm.personal_data import redact_personal_data
from skysieve.llm.quality import drop_low_quality_documents, fit_quality_model
from skysieve.llm.queries import PACKING_TOKENIZER, read_corpus_table, training_labels
from skysieve.session import build_session
from skysieve.storage import make_unique_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including null and blank texts."""
    return drop_low_quality_documents(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents with no lines remaining.

    Texts that were already null or blank pass through unchanged.
    """
    deduped_df = remove_similar_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    updated_row = col("original").withField("text", col("text"))
    return _recompute_n_chars(
        retained_df.select(updated_row.alias("row")).select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts are always kept."""
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped."""
    return _recompute_n_chars(redact_personal_data(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences. A null text yields only the EOS token."""
    return pack_documents(
        docs, vocabulary_path(PACKING_TOKENIZER), sequence_length=1024
    )


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a directory named after its stage.

    If ``output_dir`` is not set, results are written to a new directory on shared storage.
    """
    base_dir = output_dir or make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), *sys.argv[1:])
