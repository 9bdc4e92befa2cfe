"""Per-reading signal features.

A spoofed signal overlaps the authentic one, which skews the correlation peak, moves power from the
in-phase to the quadrature component and shifts the apparent travel time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, try_divide

from skysieve.functions.numeric import finite_or_null

# Added to denominators and logarithm arguments, since idle channels report zeros.
EPSILON = 1e-6

SIGNAL_MEASURES = ("rx_time", "tow", "ec", "lc", "pc", "pip", "pqp")
SIGNAL_FEATURES = (
    "corr_symmetry",
    "ec_pc_diff",
    "lc_pc_diff",
    "power_ratio",
    "power_total",
    "power_log_ratio",
    "time_gap",
    "ec_ratio",
    "lc_ratio",
)


def correlator_diff(left_col: str, right_col: str) -> Column:
    """Return the absolute difference between two correlator outputs."""
    return finite_or_null(F.abs(col(left_col) - col(right_col)))


def corr_symmetry() -> Column:
    """Return the early-late correlator imbalance, which is near 0 for an undistorted peak."""
    return correlator_diff("ec", "lc")


def prompt_ratio(correlator_col: str) -> Column:
    """Return the ratio of the early or late correlator to the prompt correlator."""
    return _safe_ratio(correlator_col, "pc")


def power_ratio() -> Column:
    """Return the ratio of the in-phase component to the quadrature component."""
    return _safe_ratio("pip", "pqp")


def power_total() -> Column:
    """Return the signed sum of the in-phase and quadrature components."""
    return finite_or_null(col("pip") + col("pqp"))


def power_log_ratio() -> Column:
    """Return the natural logarithm of the power ratio, or null if the ratio is negative."""
    return ln(power_ratio() + EPSILON)


def time_gap() -> Column:
    """Return receive time minus transmit time, in seconds."""
    return finite_or_null(col("rx_time") - col("tow"))


def signal_columns() -> dict[str, Column]:
    """Return all ``SIGNAL_FEATURES`` as a ``withColumns`` mapping. Undefined results are null."""
    return {
        "corr_symmetry": corr_symmetry(),
        "ec_pc_diff": correlator_diff("ec", "pc"),
        "lc_pc_diff": correlator_diff("lc", "pc"),
        "power_ratio": power_ratio(),
        "power_total": power_total(),
        "power_log_ratio": power_log_ratio(),
        "time_gap": time_gap(),
        "ec_ratio": prompt_ratio("ec"),
        "lc_ratio": prompt_ratio("lc"),
    }


def _safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    return finite_or_null(
        try_divide(col(numerator_col), col(denominator_col) + EPSILON)
    )
