"""Shared infrastructure for streaming jobs: output folders, tables and the micro-batch loop."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skysieve.sources.sinks import write_table_once
from skysieve.sources.tables import stream_table
from skysieve.sources.versioned import VersionedTable
from skysieve.storage import collect_to_local_table, resolve_output_folder, staged


@dataclass(frozen=True)
class Pace:
    """Trigger and compaction settings for a stream.

    Without a trigger ``interval``, such as ``"1 minute"``, the stream stops after processing all
    available files. Changed day partitions are compacted every ``compact_every`` micro-batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    compact_every: int = 60


class StreamJob:
    """A streaming job over one input table. Rerunning with the same ``output_dir`` resumes it."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        source_table: str,
        output_dir: str | None,
        name: str,
        schedule: Pace,
    ):
        self.spark, self.pace = spark, schedule
        self.folder = f"{resolve_output_folder(spark, output_dir, 'streams')}/{name}"
        self.source = stream_table(
            spark, data_dir, source_table, schedule.files_per_batch
        )
        self._tables: list[VersionedTable] = []

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str], **options
    ) -> VersionedTable:
        """Register a table for this job, passing ``options`` to ``VersionedTable``."""
        table = VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, **options
        )
        self._tables.append(table)
        return table

    def setting(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return a single row, such as thresholds, computed once and persisted across restarts."""
        return collect_to_local_table(
            write_table_once(self.spark, compute, self.folder, name)
        )

    def run(self, process_batch: Callable[[DataFrame, int], None]) -> None:
        """Call ``process_batch`` with each micro-batch and its batch ID until the stream stops."""

        def run_batch(batch_df: DataFrame, number: int) -> None:
            # The previous batch is committed once this one starts, so it is safe to compact.
            if number and number % self.pace.compact_every == 0:
                for table in self._tables:
                    table.compact(as_of=number - 1)
            process_batch(batch_df, number)

        interval = self.pace.interval
        (
            self.source.writeStream.foreachBatch(run_batch)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .start()
            .awaitTermination()
        )


@contextmanager
def merged_with(
    table: VersionedTable,
    news: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
    number: int,
) -> Iterator[DataFrame]:
    """Merge the updates in ``news`` (one row per key) with the matching rows that ``table`` held
    before micro-batch ``number``. The result is valid only inside the ``with`` block.
    """
    with ExitStack() as stack:
        changed_df = stack.enter_context(staged(news))
        if number:
            existing_df = table.read(number - 1, changed_df.select(*table.keys))
            changed_df = stack.enter_context(
                staged(merge(existing_df.unionByName(changed_df)))
            )
        yield changed_df
