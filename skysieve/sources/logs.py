"""Parse and validate raw CSV receiver logs.

Column order varies between receivers, so columns are resolved by name from each file's header. A
``Dialect`` defines how fields are split and keys are parsed. Lines end in LF or CRLF. A leading
byte-order mark, spaces around values and blank lines are ignored. A malformed file or line never
fails a job: its ``status`` or ``verdict`` records why it was rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from skysieve.operators.joins import lookup_join
from skysieve.schema import LOG_COLUMNS, MEASURES, REAL_MEASURES
from skysieve.sources.dialects import DECIMAL_PATTERN, UPLOAD_DIALECT, Dialect
from skysieve.sources.tables import read_table, nullify_non_finite

REJECTION_REASONS = ("bad_fields", "bad_time", "bad_channel")

# Fast path: with only these characters, a cast accepts exactly what the much slower regex does.
_PLAIN_LINE_PATTERN = r"\A[0-9.,eE+ch -]*+\z"

_BOM_PATTERN = r"\A\x{FEFF}"
_LINE_END_PATTERN = r"\r?\n"
# Estimated size of a file's path and layout. Headers are unbounded, so only a digest is stored.
_LAYOUT_ROW_BYTES = 1024


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``log_files`` table, partitioned for parsing on all cores."""
    return repartition_uploads(read_table(spark, data_dir, "log_files"))


def repartition_uploads(files_df: DataFrame) -> DataFrame:
    """Repartition uploads if there are fewer partitions than cores, as parsing dominates the cost."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, "file_id")
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )


def load_uploaded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploads in the ``log_files`` table and return the accepted readings."""
    return get_accepted_readings(parse_uploaded_lines(read_uploads(spark, data_dir)))


def parse_uploaded_lines(files_df: DataFrame) -> DataFrame:
    """Parse and validate every line of uploads that store a whole log in ``body``.

    Returns one row per line after the header, with the upload's other columns and:

    - the file's ``status``: ``ok``, ``empty`` or ``bad_header``;
    - zero-based ``line_no`` and ``text``; a file with no data lines yields one row with both null;
    - the line's ``verdict`` if the file is ok: ``accepted`` or one of ``REJECTION_REASONS``;
    - ``time``, ``channel`` and the measures, which are only meaningful on accepted lines.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    logs_df = files_df.select(
        *passthrough_cols, _evaluate_once(_split_body_lines()).alias("lines")
    )
    with_layout_df = logs_df.select("*", inline(array(_parse_header(get("lines", 0)))))
    data_lines = F.slice("lines", 2, array_size("lines"))
    exploded_df = with_layout_df.select(
        "*", posexplode_outer(data_lines).alias("line_no", "text")
    )
    return _validate_lines(exploded_df.drop("lines"))


def parse_csv_lines(raw_df: DataFrame, dialect: Dialect = UPLOAD_DIALECT) -> DataFrame:
    """Parse and validate every line from ``read_lines``, supporting files of any size.

    The columns match ``parse_uploaded_lines``, with the file's ``path`` and no ``line_no``. Headers,
    including repeated ones, are validated like other lines and marked ``is_header``. A blank file
    yields no rows.
    """
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("piece"),
        F.expr(
            "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS text"
        ),
    ).filter(_is_non_blank(col("text")))

    # Spark reads each file split sequentially, so this finds the header however the file is split.
    first_line = min_by("text", struct("piece", "place")).alias("header")
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
    headers_df = indexed_df.groupBy("path").agg(first_line)
    layouts_df = headers_df.select(
        "path",
        octet_length("header").alias("header_length"),
        sha2("header", 256).alias("header_digest"),
        inline(array(_parse_header(col("header"), dialect))),
    )
    with_layout_df = lookup_join(
        lines_df.drop("piece"), layouts_df, ["path"], row_bytes=_LAYOUT_ROW_BYTES
    )
    is_header = F.expr(
        "octet_length(text) = header_length AND sha2(text, 256) = header_digest"
    )
    with_header_flag_df = with_layout_df.withColumn("is_header", is_header).drop(
        "header_length", "header_digest"
    )
    return _validate_lines(with_header_flag_df, dialect)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a file, or recursively from all files in a directory."""
    return spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)


def extract_partition_value(name: str) -> Column:
    """Extract ``n`` from a ``<name>=<n>`` partition directory in ``path``, or null if absent."""
    return regexp_extract("path", f".*/{name}=(-?[0-9]+)/", 1).try_cast("bigint")


def get_accepted_readings(lines_df: DataFrame) -> DataFrame:
    """Return typed readings from accepted lines. Invalid measures are null; duplicates are kept."""
    return lines_df.filter(col("verdict") == "accepted").drop(
        "status", "text", "verdict"
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return rejected lines from valid files, with the rejection reason."""
    rejected_df = lines_df.filter(col("verdict").isin(*REJECTION_REASONS))
    return rejected_df.select("file_id", "text", col("verdict").alias("reason"))


def rejected_files(files_df: DataFrame) -> DataFrame:
    """Return uploads that are empty or lack a valid header, with all columns plus ``status``."""
    with_header_df = files_df.select(
        "*", _evaluate_once(get(_split_body_lines(), 0)).alias("header")
    )
    validated_df = with_header_df.withColumn(
        "status", _parse_header(col("header"))["status"]
    )
    return validated_df.filter(col("status") != "ok").drop("header")


def summarize_line_counts(lines_df: DataFrame) -> DataFrame:
    """Count each file's total lines, lines per verdict and null measures in accepted lines."""
    verdict = col("verdict")
    null_count = F.expr(" + ".join(f"int({name} IS NULL)" for name in MEASURES))
    return lines_df.groupBy("file_id", "receiver_id", "status").agg(
        count("text").alias("n_lines"),
        *(
            count_if(verdict == name).alias(f"n_{name}")
            for name in (*REJECTION_REASONS, "accepted")
        ),
        F.sum(when(verdict == "accepted", null_count).otherwise(0)).alias(
            "n_null_measures"
        ),
    )


def _parse_header(header: Column, dialect: Dialect = UPLOAD_DIALECT) -> Column:
    """Parse a header into a struct of file status, field count and one-based log column positions."""

    def build_layout(names: Column) -> Column:
        required_cols = lit(list(LOG_COLUMNS))
        is_valid = forall(
            required_cols, lambda name: size(F.filter(names, lambda n: n == name)) == 1
        )
        status = (
            when(header.isNull(), "empty").when(is_valid, "ok").otherwise("bad_header")
        )
        positions = transform(
            required_cols, lambda name: array_position(names, name).cast("int")
        )
        return struct(
            status.alias("status"),
            size(names).alias("n_fields"),
            positions.alias("positions"),
        )

    names = transform(dialect.fields(header), lambda name: trim(name))
    return transform(array(names), build_layout)[0]


def _validate_lines(
    lines_df: DataFrame, dialect: Dialect = UPLOAD_DIALECT
) -> DataFrame:
    """Add ``verdict`` and the typed columns to lines that already include their file's layout."""
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("n_fields", "positions")
    ]
    fields_df = lines_df.select(
        "*", _evaluate_once(dialect.fields(col("text"))).alias("fields")
    ).selectExpr(
        *passthrough_cols,
        "array_size(fields) = n_fields AS fits",
        f"text RLIKE r'{_PLAIN_LINE_PATTERN}' AS plain",
        *(
            f"trim(get(fields, positions[{index}] - 1)) AS {name.lower()}"
            for index, name in enumerate(LOG_COLUMNS)
        ),
    )
    verdict_expr = f"""CASE
        WHEN status != 'ok' OR text IS NULL THEN NULL
        WHEN fits IS NULL THEN 'bad_quotes'
        WHEN NOT fits THEN 'bad_fields'
        WHEN {dialect.time} IS NULL THEN 'bad_time'
        WHEN {dialect.channel} IS NULL THEN 'bad_channel'
        ELSE 'accepted' END"""
    # The generator blocks predicate pushdown, so later filters don't extract the fields again.
    typed_df = fields_df.select(inline(array(struct("*")))).selectExpr(
        *passthrough_cols,
        f"{verdict_expr} AS verdict",
        f"{dialect.time} AS time",
        f"{dialect.channel} AS channel",
        f"{dialect.prn} AS prn",
        *(
            f"IF(plain AND {name} != '' OR {name} RLIKE r'{DECIMAL_PATTERN}',"
            f" try_cast({name} AS double), NULL) AS {name}"
            for name in REAL_MEASURES
        ),
    )
    return nullify_non_finite(typed_df)


def _split_body_lines() -> Column:
    return F.filter(
        split(regexp_replace("body", _BOM_PATTERN, ""), _LINE_END_PATTERN),
        _is_non_blank,
    )


def _is_non_blank(line: Column) -> Column:
    return trim(line) != ""


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so downstream filters reuse its result without recomputing it."""
    return explode(array(expr))
