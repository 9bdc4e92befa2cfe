"""Merge-on-read Parquet tables, updated by appending changed rows instead of rewriting files.

    _table.json                       table metadata: schema and keys
    version=<n>/day=<d>/              rows changed by version n; committed once _SUCCESS exists
    snapshots/day=<d>/version=<n>/    all rows of that day as of version n
    _compacted/<n>                    marks that the snapshots include all versions up to n

A key's current row is the one with the highest version, unless it is a tombstone (``deleted``).
Rewriting a version overwrites only that version, so an interrupted update is safe to retry.
Lookups and compaction read only the relevant day partitions, so their cost does not grow with
the table's history.
"""

import json
from collections.abc import Sequence
from itertools import count, takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from skysieve.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    day_bucket,
    hour_bucket,
)
from skysieve.operators import joins
from skysieve.sources.sinks import parquet_writer
from skysieve.storage import (
    create_local_table,
    glob_paths,
    read_text,
    remove_owned_path,
    write_text,
)

SALT_BUCKETS_PER_DAY = 32
# Above this many days, prune by a single time range instead of listing each partition.
MAX_LISTED_DAYS = 2000


class VersionedTable:
    """A table with the given ``schema`` and primary key ``keys``. Versions start at 0.

    In a ``daily`` table the last key is a time in seconds, from which day and hour are derived.
    Other tables are stored in a single day partition and should be small. The ``internal`` columns
    are used only by the writer, and ``read_current`` drops them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        daily: bool = True,
        internal: Sequence[str] = (),
    ):
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in keys]
        self.clock = keys[-1] if daily else None
        self.internal = list(internal)
        self._made: set[str] = set()
        self._expiring: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at ``path`` using its stored metadata."""
        metadata = json.loads(read_text(spark, f"{path}/_table.json"))
        return cls(
            spark, str(path), StructType.fromJson(metadata.pop("schema")), **metadata
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df`` as version 0."""
        initial_df = self._arranged(df).withColumn("version", lit(0))
        parquet_writer(initial_df).partitionBy("version", "day").parquet(self.path)
        self._made, self._expiring = {"version=0"}, set()
        self._describe()
        write_text(self.spark, f"{self.path}/version=0/_SUCCESS")

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the changes in ``version``. Rows with ``deleted`` true are tombstones."""
        compacted, versions = self._history()
        if not compacted < version <= max(versions, default=compacted) + 1:
            raise ValueError(
                f"version {version} does not follow on those in {self.path}"
            )
        if version == 0:
            self._describe()
        writer = parquet_writer(self._arranged(df)).partitionBy("day")
        writer.parquet(f"{self.path}/version={version}")
        self._made.add(f"version={version}")

    def synchronize(self, df: DataFrame, version: int, matching: DataFrame) -> None:
        """Replace the rows selected by ``matching`` with ``df``, writing only the differences."""
        if version == 0:
            self.upsert(df, version)
            return
        old_df, new_df = (
            side.select(*self.keys, struct(*self.values).alias(name))
            for name, side in (("old", self.read(version - 1, matching)), ("new", df))
        )
        diff_df = new_df.join(old_df, self.keys, "full").filter("NOT new <=> old")
        self.upsert(
            diff_df.selectExpr(*self.keys, "new.*", "new IS NULL AS deleted"), version
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows inserted or updated in ``version``."""
        return (
            self._updates([version], None)
            .filter("NOT deleted")
            .select(*self.schema.names)
        )

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest version, or version ``as_of`` if no later one has been compacted.

        ``matching`` filters the result with a semi join on its columns: a subset of the keys, or
        ``hour`` or ``day``. If it has a time, hour or day column, only those days are read.
        """
        days, time_filter = None, lit(True)
        if matching is not None:
            days, time_filter, matching = self._scope(matching)
        current_df = self._merged(*self._history(as_of), days, time_filter, matching)
        return current_df.filter("NOT deleted").select(*self.schema.names)

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        compacted, versions = self._history()
        return max(versions, default=compacted)

    def compact(self, as_of: int | None = None) -> None:
        """Write a snapshot of each day that changed since the last compaction, up to ``as_of``.

        Superseded folders are retained for in-flight readers. The next compaction deletes those
        written by this instance. Folders from earlier runs are kept; ``superseded`` lists them.
        """
        compacted, versions = self._history(as_of)
        if not versions:
            return
        days = sorted(
            {day for _, day in self._listed([f"version={n}/day=*" for n in versions])}
        )
        obsolete = {
            f"_compacted/{compacted}",
            *(f"version={version}" for version in versions),
        }
        obsolete |= set(self._snapshot_folders(compacted, days))
        if days:
            # Keep new tombstones for this compaction so a fully deleted day still gets a snapshot.
            snapshot_df = self._arranged(self._merged(compacted, versions, days))
            writer = parquet_writer(
                snapshot_df.withColumn("version", lit(versions[-1]))
            )
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("day", "version").parquet(f"{self.path}/snapshots")
        write_text(self.spark, f"{self.path}/_compacted/{versions[-1]}")
        self._made |= {
            f"_compacted/{versions[-1]}",
            *self._snapshot_folders(versions[-1], days),
        }

        for folder in self._expiring:
            remove_owned_path(self.spark, f"{self.path}/{folder}")
        self._made, self._expiring = self._made - obsolete, self._made & obsolete

    def superseded(self) -> list[str]:
        """List the folders that new readers no longer use, for the table owner to clean up."""
        compacted, _ = self._history()
        folders = {
            f"version={n}" for (n,) in self._listed(["version=*"]) if n <= compacted
        }
        folders |= {
            f"snapshots/day={day}/version={version}"
            for day, version in self._listed(["snapshots/day=*/version=*"])
            if version <= compacted
        }
        obsolete = folders - set(self._snapshot_folders(compacted, None))
        return sorted(f"{self.path}/{folder}" for folder in obsolete)

    def _describe(self) -> None:
        metadata = {
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "daily": bool(self.clock),
            "internal": self.internal,
        }
        write_text(self.spark, f"{self.path}/_table.json", json.dumps(metadata))

    def _arranged(self, df: DataFrame) -> DataFrame:
        deleted = (
            col("deleted") if "deleted" in df.columns else lit(False).alias("deleted")
        )
        output_df = df.select(*self.schema.names, deleted)
        if not self.clock:
            return output_df.withColumn("day", lit(0)).hint("rebalance")
        # Each task writes few days, which avoids small files. Salting spreads skewed days, and
        # Spark splits partitions that are still too large. Sorting by time enables data skipping.
        salt = pmod(
            xxhash64(self.keys[0], hour_bucket(self.clock)), SALT_BUCKETS_PER_DAY
        )
        salted_df = output_df.withColumns({"day": day_bucket(self.clock), "salt": salt})
        rebalanced_df = salted_df.hint("rebalance", "day", "salt").drop("salt")
        return rebalanced_df.sortWithinPartitions("day", self.clock)

    def _history(self, as_of: int | None = None) -> tuple[int, list[int]]:
        """Return the last compacted version (-1 if none) and the committed versions after it."""
        markers = glob_paths(self.spark, f"{self.path}/_compacted/*")
        compacted = max(
            (int(marker.rpartition("/")[2]) for marker in markers), default=-1
        )
        if as_of is not None and as_of < compacted:
            raise ValueError(f"{self.path} is compacted up to version {compacted}")

        def is_visible(version: int) -> bool:
            marker = f"{self.path}/version={version}/_SUCCESS"
            return (as_of is None or version <= as_of) and bool(
                glob_paths(self.spark, marker)
            )

        return compacted, list(takewhile(is_visible, count(compacted + 1)))

    def _scope(self, matching: DataFrame) -> tuple[list[int] | None, Column, DataFrame]:
        """Return the days to read, a time range filter, and ``matching`` (broadcast if small)."""
        seconds_per = {self.clock: 1, "hour": SECONDS_PER_HOUR, "day": SECONDS_PER_DAY}
        unit = next((name for name in seconds_per if name in matching.columns), None)
        if not unit:
            return None, lit(True), joins.broadcast_if_small(matching, matching.count())
        starts = matching.select((col(unit) * seconds_per[unit]).alias("start"))
        aggs = [
            *map(expr, ("min(start) AS first", "max(start) AS last", "count(*) AS n"))
        ]
        stats = (
            starts.groupBy(day_bucket("start").alias("day"))
            .agg(*aggs)
            .take(MAX_LISTED_DAYS + 1)
        )
        days = [row.day for row in stats]
        if len(days) > MAX_LISTED_DAYS:
            days, stats = None, starts.agg(*aggs).collect()
        min_time = min((row.first for row in stats), default=0)
        max_time = min(
            max((row.last for row in stats), default=0) + seconds_per[unit] - 1,
            2**63 - 1,
        )
        lookup_df = joins.broadcast_if_small(matching, sum(row.n for row in stats))
        return days, col(self.clock).between(min_time, max_time), lookup_df

    def _merged(
        self,
        compacted: int,
        versions: Sequence[int],
        days: Sequence[int] | None,
        time_filter: Column | str = "true",
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones from ``versions``."""

        def apply_filters(df: DataFrame) -> DataFrame:
            if matching is not None:
                keyed_df = (
                    df.withColumn("hour", hour_bucket(self.clock)) if self.clock else df
                )
                df = keyed_df.filter(time_filter).join(
                    matching, matching.columns, "left_semi"
                )
            return df.select(*self.keys, *self.values, "deleted", "version")

        if compacted < 0:
            base_df = apply_filters(self._updates(versions[:1], days))
            versions = versions[1:]
        else:
            snapshots = self._scan("snapshots", self._snapshot_folders(compacted, days))
            base_df = apply_filters(snapshots.filter("NOT deleted"))
        if not versions:
            return base_df
        # Deduplicate only the later changes; the base rows just need an anti join against them.
        changes_df = apply_filters(self._updates(versions, days))
        latest = max_by(struct(*self.values, "deleted", "version"), "version").alias(
            "newest"
        )
        latest_df = (
            changes_df.groupBy(*self.keys).agg(latest).select(*self.keys, "newest.*")
        )
        return base_df.join(
            changes_df.select(*self.keys), self.keys, "left_anti"
        ).union(latest_df)

    def _updates(
        self, versions: Sequence[int], days: Sequence[int] | None
    ) -> DataFrame:
        if days is None:
            return self._scan("", [f"version={version}" for version in versions])
        day_list = ",".join(map(str, days))
        partitions = self._listed(
            [f"version={n}/day={{{day_list}}}" for n in versions if days]
        )
        return self._scan(
            "", [f"version={version}/day={day}" for version, day in partitions]
        )

    def _snapshot_folders(
        self, compacted: int, days: Sequence[int] | None
    ) -> list[str]:
        patterns = [
            f"snapshots/day={day}/version=*"
            for day in (["*"] if days is None else days)
        ]
        latest = {
            day: version
            for day, version in self._listed(patterns)
            if version <= compacted
        }
        return [
            f"snapshots/day={day}/version={version}" for day, version in latest.items()
        ]

    def _listed(self, patterns: Sequence[str]) -> list[tuple[int, ...]]:
        """Return the sorted partition values of the folders matching the glob patterns."""
        return sorted(
            tuple(
                int(name.partition("=")[2])
                for name in path.split("/")[-pattern.count("=") :]
            )
            for pattern in patterns
            for path in glob_paths(self.spark, f"{self.path}/{pattern}")
        )

    def _scan(self, base_dir: str, folders: Sequence[str]) -> DataFrame:
        schema = self.schema.toNullable().add("deleted", "boolean")
        schema.add("day", "long").add("version", "long")
        if not folders:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{base_dir}"
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the versioned table at ``path``, using the keys in its metadata."""
    table = VersionedTable.open(spark, path)
    return table.read().drop(*table.internal)
