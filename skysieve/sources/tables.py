"""Readers for the fleet's Parquet tables, each a file or folder ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from skysieve.schema import REAL_MEASURES
from skysieve.storage import is_folder

_READING_SCHEMA = "receiver_id bigint, time bigint, channel int, prn int, " + ", ".join(
    f"{name} double" for name in REAL_MEASURES
)

SCHEMAS = {
    "observations": f"{_READING_SCHEMA}, received_at timestamp",
    "corrections": f"correction_id bigint, {_READING_SCHEMA}, received_at timestamp",
    "log_files": "file_id bigint, receiver_id bigint, uploaded_at timestamp, body string",
    "injection_plans": (
        "plan_id bigint, receiver_id bigint, start_time bigint, end_time bigint, "
        "cn0_offset double, ec_offset double, range_offset double, doppler_offset double"
    ),
    "remote_scores": (
        "receiver_id bigint, time bigint, detector string, score double, scored_at timestamp"
    ),
    "forest_nodes": (
        "tree_id bigint, node_no bigint, feature_no int, split_value double, sample_size int"
    ),
    "network_weights": "tensor_name string, dims array<int>, weights array<float>",
}

# Maximum micro-batch size when a stream is catching up on a backlog.
BYTES_PER_BATCH = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, replacing NaN and infinities with null."""
    return nullify_non_finite(
        spark.read.schema(SCHEMAS[name]).parquet(_get_table_path(data_dir, name))
    )


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the channel readings from the ``observations`` table."""
    return read_table(spark, data_dir, "observations")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_table``, but return a stream that processes each of the table's files once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    path = _get_table_path(data_dir, name)
    if not is_folder(spark, path):
        # The file source accepts only directories and globs, so match a single file with a glob.
        path = _get_table_path(data_dir, f"{{{name}}}")
    return nullify_non_finite(reader.parquet(path))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, as all operators expect of their input.

    Spark orders NaN above all numbers, so one NaN would corrupt a mean and exceed every threshold.
    """
    return df.selectExpr(
        *(
            (
                f"IF(abs(`{name}`) < double('inf'), `{name}`, NULL) AS `{name}`"
                if dtype == "double"
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
