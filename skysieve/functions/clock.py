"""Hour and day buckets for partitioning logs, counted from the Unix epoch."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def hour_bucket(time_col: str = "time") -> Column:
    """Return the hour bucket for the epoch seconds in ``time_col``."""
    return _floor_divide(time_col, SECONDS_PER_HOUR)


def day_bucket(time_col: str = "time") -> Column:
    """Return the day bucket for the epoch seconds in ``time_col``."""
    return _floor_divide(time_col, SECONDS_PER_DAY)


def _floor_divide(col_name: str, divisor: int) -> Column:
    """Floor-divide in integer arithmetic, since a double can't represent every 64-bit timestamp."""
    floored = f"floor({col_name})"
    return expr(f"{floored} div {divisor} - IF({floored} % {divisor} < 0, 1, 0)")
