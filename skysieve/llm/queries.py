"""Jobs that run each operator on the tables in a directory and return a compact per-row report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from skysieve.llm import bpe
from skysieve.llm.fragments import vocabulary_path
from skysieve.llm.identifiers import LEARNED_KIND, SEED_KINDS
from skysieve.llm.line_dedup import remove_similar_lines
from skysieve.llm.near_duplicates import SimilaritySettings, near_duplicate_classes
from skysieve.llm.neighbour_descent import near_duplicate_vectors
from skysieve.llm.packing import pack_documents
from skysieve.llm.personal_data import find_personal_data
from skysieve.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from skysieve.llm.repeats import remove_repeats
from skysieve.llm.sharding import shuffle_into_shards

PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Storage overhead per record in bytes, excluding the text.
_RECORD_OVERHEAD = 16


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 85%."""
    return near_duplicate_classes(
        read_corpus_table(spark, data_dir),
        SimilaritySettings(shingle_words=3, percent=85),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences; return each piece's position and token checksum."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path, 1024, end_id=0
    ).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed span counts by kind, a digest of those spans, and all PII spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", entries)

    seed_spans = F.filter("spans", lambda span: span.kind != LEARNED_KIND)
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in SEED_KINDS
        ),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 35+ words; return per-document word counts and a digest of the result."""
    normalised_text = trim(
        regexp_replace(_text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return remove_repeats(read_corpus_table(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir)
    model = fit_quality_model(documents, training_labels(spark, data_dir))
    return score_quality(documents, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% held out for model evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 shards balanced by row count and return the manifest."""
    text_bytes = _text_or_empty().cast("binary")
    return shuffle_into_shards(read_corpus_table(spark, data_dir), 40).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + _RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    ranks = bpe.read_ranks(vocabulary_path(MULTILINGUAL_RANKS, tokenizer_dir))
    return bpe.decode(
        bpe.encode(read_corpus_table(spark, data_dir), ranks), ranks
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the lines that are at least 80% similar to an earlier line."""
    deduplicated_df = remove_similar_lines(
        read_corpus_table(spark, data_dir), percent=80
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
