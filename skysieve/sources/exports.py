"""Read standard CSV files exported by spreadsheets, databases and DataFrame libraries.

Each file is one log. If all files are under ``file_id=<n>`` partition directories, ``file_id`` is
the partition value. Otherwise it is the file's zero-based index in the sorted paths.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, regexp_replace

from skysieve.operators.joins import lookup_join
from skysieve.sources import logs
from skysieve.sources.dialects import EXPORT_DIALECT
from skysieve.storage import ScratchSpace, create_local_table

_FILE_ROW_BYTES = 1024


def read_exports(
    spark: SparkSession, path: str, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the file listing (including empty files) and validated lines, stored in ``scratch``."""
    raw_df = logs.read_lines(spark, path)
    listing_df = create_local_table(
        spark, enumerate(sorted(raw_df.inputFiles())), "file_id bigint, path string"
    )
    if listing_df.filter(logs.extract_partition_value("file_id").isNull()).isEmpty():
        listing_df = listing_df.withColumn(
            "file_id", logs.extract_partition_value("file_id")
        )
    files_df = scratch.table(
        listing_df.withColumn("path", _canonical_path()).coalesce(1)
    )
    lines_df = logs.parse_csv_lines(raw_df, EXPORT_DIALECT).withColumns(
        {
            "path": _canonical_path(),
            "text": expr("IF(verdict != 'accepted', text, NULL)"),
        }
    )
    joined_df = lookup_join(
        lines_df, files_df, ["path"], row_bytes=_FILE_ROW_BYTES, stored=True
    )
    return files_df, scratch.table(joined_df)


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return rejected lines from valid files, including repeated headers, with the reason."""
    rejected_df = lines_df.filter("verdict != 'accepted'").withColumnRenamed(
        "verdict", "reason"
    )
    output_cols = ["file_id", "path", "text", "reason"]
    return rejected_df.select(output_cols).exceptAll(
        rejected_df.filter("is_header").select(output_cols).distinct()
    )


def summarize_files(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each file's ``status`` and accepted and rejected line counts, excluding its header."""
    accepted_count = count_if(col("verdict") == "accepted")
    counts_df = lines_df.groupBy("path", "status").agg(
        accepted_count.alias("n_accepted"),
        (count("*") - accepted_count - 1).alias("n_rejected"),
    )
    summary_df = files_df.join(counts_df, "path", "left").select(
        "file_id", *counts_df.columns
    )
    return summary_df.fillna({"status": "empty", "n_accepted": 0, "n_rejected": 0})


def rejected_files(summary_df: DataFrame) -> DataFrame:
    """Return files that are empty or lack a valid header, with the rejection reason."""
    return summary_df.filter("status != 'ok'").selectExpr(
        "file_id", "path", "status AS reason"
    )


def _canonical_path() -> Column:
    """Normalize ``scheme:///`` to ``scheme:/``, since Spark's file listings and scans differ."""
    return regexp_replace("path", r"\A(\w+):///", "$1:/")
