"""Column names and the layout of an epoch's feature vector.

A *reading* is one row from a receiver channel. An *epoch* is one receiver at one ``time``, in whole
seconds. It is *complete* when it has exactly one reading on each of the eight channels.
"""

RECEIVER_KEYS = ("receiver_id",)
EPOCH_KEYS = ("receiver_id", "time")
READING_KEYS = ("receiver_id", "time", "channel")

CHANNELS = tuple(range(8))
CHANNEL_COLUMNS = tuple(f"ch{channel}" for channel in CHANNELS)

# Measure column names as they appear in receiver log headers.
LOG_MEASURES = (
    "PRN",
    "Carrier_Doppler_hz",
    "Pseudorange_m",
    "RX_time",
    "TOW",
    "Carrier_phase",
    "EC",
    "LC",
    "PC",
    "PIP",
    "PQP",
    "TCD",
    "CN0",
)
LOG_COLUMNS = ("time", "channel", *LOG_MEASURES)

# Tables use lowercase names. The satellite number (PRN) is an integer; the others are doubles.
MEASURES = tuple(name.lower() for name in LOG_MEASURES)
REAL_MEASURES = MEASURES[1:]

# Quantities aggregated across an epoch's satellites, keyed by their mean/std column prefix.
COMPARED_QUANTITIES = {
    "cn0": "cn0",
    "range": "pseudorange_m",
    "doppler": "carrier_doppler_hz",
    "tcd": "tcd",
    "sym": "corr_symmetry",
}
STATISTICS = tuple(
    f"{prefix}_{stat}" for prefix in COMPARED_QUANTITIES for stat in ("mean", "std")
)

CHANNEL_FEATURES = tuple(
    f"{name}_{channel}" for channel in CHANNEL_COLUMNS for name in MEASURES
)
FEATURES = (*CHANNEL_FEATURES, *STATISTICS)

# The neural networks take two extra inputs: the rule flag and the forest-or-rule flag.
NUM_NETWORK_INPUTS = len(FEATURES) + 2
SEQUENCE_LENGTH = 20

DETECTION_COLUMNS = (*EPOCH_KEYS, "spoofed", "confidence")
