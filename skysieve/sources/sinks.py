"""Output writers. Each result is written to its own named folder and overwritten on rerun."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skysieve.schema import DETECTION_COLUMNS, EPOCH_KEYS
from skysieve.storage import glob_paths

DETECTIONS_SCHEMA = "receiver_id bigint, time bigint, spoofed int, confidence double"
# Format time without scientific notation or trailing zeros when it fits a decimal losslessly.
_PLAIN_TIME_EXPR = """IF(
    abs(time) BETWEEN 1e-2 AND 1e17 OR time = 0,
    regexp_replace(string(try_cast(time AS decimal(38, 20))), '[.]?0*$', ''),
    string(time))"""


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target folder, regardless of cluster defaults.

    It always writes a ``_SUCCESS`` marker, which restarts use to detect completed output.
    Dictionary encoding is disabled for measurements, which rarely repeat; this halves write time.
    """
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(
            **{f"parquet.enable.dictionary#{name}": "false" for name in double_columns}
        )
    )


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to the Parquet table ``<folder>/<name>.parquet`` and read it back."""
    path = f"{folder}/{name}.parquet"
    parquet_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table_once(
    spark: SparkSession, compute: Callable[[], DataFrame], folder: str, name: str
) -> DataFrame:
    """Return ``<folder>/<name>.parquet``, computing it only if no earlier run completed it."""
    if glob_paths(spark, f"{folder}/{name}.parquet/_SUCCESS"):
        return spark.read.parquet(f"{folder}/{name}.parquet")
    return write_table(compute(), folder, name)


def write_detections(
    detections: DataFrame, folder: str, name: str = "detections"
) -> DataFrame:
    """Write detections to ``<folder>/<name>`` as CSV with a header and read them back.

    The part files are range-partitioned by receiver and time, so reading them in filename order
    gives a globally sorted result even though each task sorts only its own partition.
    """
    path = f"{folder}/{name}"
    sorted_df = detections.select(*DETECTION_COLUMNS).orderBy(*EPOCH_KEYS)
    sorted_df.write.mode("overwrite").csv(path, header=True)
    return read_detections(detections.sparkSession, path)


def write_detections_per_log(
    detections: DataFrame, folder: str, name: str
) -> DataFrame:
    """Like ``write_detections``, but with one ``file_id=<n>`` partition per receiver log.

    The files contain only ``time``, ``spoofed`` and ``confidence``. Times may be fractional.
    """
    path = f"{folder}/{name}"
    sorted_df = detections.withColumnRenamed("receiver_id", "file_id").orderBy(
        "file_id", "time"
    )
    output_df = sorted_df.selectExpr(
        "file_id", f"{_PLAIN_TIME_EXPR} AS time", "spoofed", "confidence"
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy("file_id").csv(path, header=True)
    schema = "time double, spoofed int, confidence double, file_id bigint"
    written_df = detections.sparkSession.read.csv(
        path, schema, header=True, mode="FAILFAST"
    )
    return written_df.select(*output_df.columns)


def read_detections(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_detections``, failing on malformed records."""
    return spark.read.csv(path, DETECTIONS_SCHEMA, header=True, mode="FAILFAST")
