"""Intermediate results and output folders on the cluster's shared storage.

Data that a job reads more than once is checkpointed under ``spark.checkpoint.dir``, so losing an
executor only requires retrying the tasks that were running on it.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OUTPUT_ROOT_SETTING = "spark.skysieve.output.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under the cluster's checkpoint directory.

    If no directory is configured, only a local session falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skysieve-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise the job's folder under the output root.

    If neither is set, each run gets a new scratch folder, so nothing is overwritten or resumed.
    """
    if output_dir:
        return str(output_dir).rstrip("/")
    if root := spark.conf.get(OUTPUT_ROOT_SETTING, None):
        return f"{root.rstrip('/')}/{job_name}"
    folder = make_unique_path(spark, job_name)
    log.info("%s is not set, so %s writes to %s", OUTPUT_ROOT_SETTING, job_name, folder)
    return folder


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path on shared storage."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and clean up the upstream shuffle files."""
    get_shared_folder(rows.sparkSession)
    df = rows.select("*")
    checkpointed_df = df.checkpoint()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


class ScratchSpace:
    """Temporary Parquet tables on shared storage, scoped to a ``with`` block.

    Unlike checkpoints, these tables are compressed and support column pruning. They are written
    to a new folder, and only that folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_unique_path(spark, "scratch")
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        remove_owned_path(self._spark, self._folder)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex[:12]}"
        # Hashes and measurements have high cardinality, so dictionary encoding only adds overhead.
        with _shuffle_cleanup(rows.sparkSession):
            rows.write.option("parquet.enable.dictionary", False).parquet(
                path, compression="zstd"
            )
        table = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables in this scratch space that are no longer needed."""
        for table in tables:
            remove_owned_path(self._spark, self._paths.pop(table))

    def advance(self, previous_table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the next iteration's state and release ``previous_table``."""
        next_table = self.table(rows)
        self.release(previous_table)
        return next_table


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files as soon as its result is written."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` for the duration of a ``with`` block.

    Intended for results as large as the input. Only this checkpoint's files are deleted on exit.
    """
    checkpointed_df = checkpoint(rows)
    checkpoint_path = checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    try:
        yield checkpointed_df
    finally:
        remove_owned_path(rows.sparkSession, checkpoint_path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Iterable], schema: StructType | str
) -> DataFrame:
    """Embed a few rows in the plan as a local relation, so reading them triggers no Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_to_local_table(rows: DataFrame) -> DataFrame:
    """Collect ``rows`` into a local relation. The row count must not grow with the input size."""
    return create_local_table(rows.sparkSession, rows.collect(), rows.schema)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a folder."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    filesystem, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in filesystem.globStatus(path) or ()]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as text."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Write a small file, such as a marker."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    with closing(filesystem.create(path)) as stream:
        stream.write(text.encode())


def remove_owned_path(spark: SparkSession, location: str) -> None:
    """Delete a file or folder that the caller created during this run."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
