"""Find the time ranges of a log that may need recomputing after a micro-batch.

A result over a row-based window changes when a row in its frame is added or retracted, however
distant in time. Two small index tables locate the affected rows without scanning the history.
A calendar with one row per receiver identifies the days in range, and the hourly row counts of
those days narrow the range down to hours.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from skysieve.functions.clock import SECONDS_PER_HOUR, day_bucket, hour_bucket
from skysieve.schema import RECEIVER_KEYS
from skysieve.sources.versioned import VersionedTable
from skysieve.storage import staged
from skysieve.streaming.runner import StreamJob

_HOUR_KEYS = [*RECEIVER_KEYS, "hour"]


def get_distinct_hours(epochs: DataFrame) -> DataFrame:
    """Return the distinct (receiver, hour) pairs in ``epochs``."""
    return epochs.select(*RECEIVER_KEYS, hour_bucket().alias("hour")).distinct()


@dataclass(frozen=True)
class RecomputeScope:
    """The ``hours`` to recompute, and the input ``rows`` from those and the neighbouring hours."""

    hours: DataFrame
    rows: DataFrame
    has_neighbours: bool

    def trim(self, results: DataFrame) -> DataFrame:
        """Drop the results for neighbouring hours, whose window frames were not fully read."""
        return (
            results.join(self.hours, _HOUR_KEYS, "left_semi")
            if self.has_neighbours
            else results
        )


class RecomputePlanner:
    """Plans recomputation for a window of ``before`` preceding and ``after`` following rows.

    Window offsets count only the rows of ``stored`` that satisfy the ``counted`` predicate.
    """

    def __init__(
        self,
        job: StreamJob,
        stored: VersionedTable,
        counted: Column,
        before: int,
        after: int = 0,
    ):
        self.stored = stored
        self.counted = counted
        self.before = before
        self.after = after
        table_name = stored.path.rpartition("/")[2]
        self.sizes = job.table(
            f"{table_name}_per_hour",
            "receiver_id bigint, hour_start bigint, size bigint",
            (*RECEIVER_KEYS, "hour_start"),
        )
        self.calendar = job.table(
            f"{table_name}_calendar",
            "receiver_id bigint, days array<struct<day: bigint, size: bigint>>",
            RECEIVER_KEYS,
            daily=False,
        )

    @contextmanager
    def around(
        self, changed_hours: DataFrame, version: int
    ) -> Iterator[RecomputeScope]:
        """Update the index tables for ``version`` and yield the scope to recompute."""
        if version == 0:
            rows = self.stored.read(version)
            self.sizes.upsert(self._hour_sizes(rows, changed_hours.limit(0)), version)
            self.calendar.upsert(self._day_sizes(self.sizes.read(version)), version)
            yield RecomputeScope(changed_hours, rows, has_neighbours=False)
            return

        self.sizes.upsert(
            self._hour_sizes(self.stored.read(version, changed_hours), changed_hours),
            version,
        )
        changed_keys = self.sizes.changes(version).select(
            *self.sizes.keys, lit(True).alias("touched")
        )
        with ExitStack() as stack:
            calendars = stack.enter_context(
                staged(self._calendars(changed_keys, version))
            )
            self.calendar.upsert(calendars.filter("differs"), version)
            days = stack.enter_context(
                staged(self._in_reach(self._nearby_days(calendars), "day"))
            )
            counts = self.sizes.read(version, days.drop("revised"))
            counts = counts.join(changed_keys, self.sizes.keys, "left")
            hours = self._in_reach(
                counts.withColumn("hour", hour_bucket("hour_start")), "hour"
            )
            hours = stack.enter_context(staged(hours))
            rows = stack.enter_context(
                staged(self.stored.read(version, hours.drop("revised")))
            )
            yield RecomputeScope(
                hours.filter("revised").drop("revised"), rows, has_neighbours=True
            )

    def _hour_sizes(self, df: DataFrame, hours: DataFrame) -> DataFrame:
        """Count qualifying rows per receiver and hour, including zeros for empty ``hours``."""
        flags = df.select(
            *RECEIVER_KEYS, hour_bucket(self.stored.clock).alias("hour"), self.counted
        )
        flags = hours.withColumn("counts", lit(False)).union(flags)
        by_hour = flags.groupBy(
            *RECEIVER_KEYS, (col("hour") * SECONDS_PER_HOUR).alias("hour_start")
        )
        return by_hour.agg(count_if("counts").alias("size"))

    def _day_sizes(self, hourly_counts: DataFrame) -> DataFrame:
        """Collect daily counts per receiver, capped at the window span so they rarely change."""
        capped_count = least(F.sum("size"), lit(self.before + self.after)).alias("size")
        days = hourly_counts.groupBy(
            *RECEIVER_KEYS, day_bucket("hour_start").alias("day")
        ).agg(capped_count)
        entries = sort_array(collect_list(struct("day", "size")))
        return days.groupBy(*RECEIVER_KEYS).agg(entries.alias("days"))

    def _calendars(self, changed_keys: DataFrame, version: int) -> DataFrame:
        """Return ``touched_days``, updated ``days`` and a ``differs`` flag per changed receiver."""
        days = changed_keys.select(
            *RECEIVER_KEYS, day_bucket("hour_start").alias("day")
        )
        updates_df = self._day_sizes(self.sizes.read(version, days)).toDF(
            *RECEIVER_KEYS, "new"
        )
        existing_df = self.calendar.read(
            version - 1, changed_keys.select(*RECEIVER_KEYS)
        ).toDF(*RECEIVER_KEYS, "old")
        unchanged = "filter(coalesce(old, new), entry -> NOT array_contains(new.day, entry.day))"
        merged_df = updates_df.join(
            existing_df, list(RECEIVER_KEYS), "left"
        ).selectExpr(
            *RECEIVER_KEYS,
            "old",
            "new.day AS touched_days",
            f"sort_array({unchanged} || new) AS days",
        )
        return merged_df.withColumn("differs", expr("NOT days <=> old")).drop("old")

    def _nearby_days(self, calendars: DataFrame) -> DataFrame:
        """Return days within the window span of a changed day, assuming one row per active day."""
        window_span = self.before + self.after

        def build_bound_expr(comparison: str, index: int) -> str:
            active_days = f"filter(days, entry -> entry.size > 0 AND entry.day {comparison} touched_day)"
            return f"try_element_at({active_days}, {index}).day"

        bounds_df = calendars.withColumn(
            "touched_day", explode("touched_days")
        ).selectExpr(
            "*",
            f"coalesce({build_bound_expr('<', -window_span)}, days[0].day) AS first",
            f"coalesce({build_bound_expr('>', window_span)}, element_at(days, -1).day) AS last",
        )
        entries = (
            "inline(filter(days, entry -> entry.day >= first AND entry.day <= last))"
        )
        days = bounds_df.selectExpr(*RECEIVER_KEYS, "touched_day", entries)
        is_changed = expr("bool_or(day = touched_day) AS touched")
        return days.groupBy(*RECEIVER_KEYS, "day", "size").agg(is_changed)

    def _in_reach(self, periods: DataFrame, unit: str) -> DataFrame:
        """Return the days or hours to read, with those to recompute flagged as ``revised``."""
        running_total = F.sum("size").over(
            Window.partitionBy(*RECEIVER_KEYS).orderBy(unit)
        )
        return (
            periods.withColumn("through", running_total)
            .withColumn(
                "revised",
                _is_near_marked_period(
                    "touched", unit, later=self.before, earlier=self.after
                ),
            )
            .withColumn(
                "needed",
                _is_near_marked_period(
                    "revised", unit, later=self.after, earlier=self.before
                ),
            )
            .filter("needed")
            .select(*RECEIVER_KEYS, unit, "revised")
        )


def _is_near_marked_period(
    flag_col: str, unit: str, later: int, earlier: int
) -> Column:
    """Check if a period is flagged, or within ``later`` rows after or ``earlier`` before one."""
    end_offset = col("through")
    start_offset = col("through") - col("size")
    preceding_window, following_window = (
        Window.partitionBy(*RECEIVER_KEYS)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc(unit), desc(unit))
    )
    gap_to_previous = start_offset - F.max(when(col(flag_col), end_offset)).over(
        preceding_window
    )
    gap_to_next = (
        F.min(when(col(flag_col), start_offset)).over(following_window) - end_offset
    )
    return col(flag_col) | (gap_to_previous < later) | (gap_to_next < earlier)
