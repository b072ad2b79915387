"""Control, cleaning and feature settings shared by every job.

The numbers here define the results: they are the operating rules of the
urea dosing loop and the cleaning and feature conventions of its models.
Everything is a plain frozen value so that Spark can fold it into the plan
as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sampling step of the historian and of the serving grid, in seconds.
STEP_SEC = 5

# Plant presets: which temperature the process model uses.
PRESET_INNER = "SRS1"  # model temperature is the furnace inner temperature
PRESET_OUTLET = "SRDD"  # model temperature is the outlet temperature; no inner sensor

# Per-plant defaults used where a plant leaves an override NULL.
DEFAULT_TARGET_NOX = 10.0
DEFAULT_P_FEASIBLE = 0.90
DEFAULT_HZ_MIN = 38.0
DEFAULT_HZ_MAX = 54.0
DEFAULT_FALLBACK_HZ = 43.0

# z multiplier of the upper confidence bound: (minimum probability, z), the
# first row whose probability is at or below p wins; below all rows z is 0.
Z_TABLE = ((0.95, 1.60), (0.90, 1.2816), (0.85, 1.036), (0.80, 0.8416))

# Oxygen bands: (upper oxygen limit inclusive, lowest speed, highest speed),
# first match wins. Above the last limit the speed is pinned to 38; a
# missing oxygen reading leaves the global range 38-54.
OXYGEN_BANDS = (
    (4.0, 49.0, 54.0),
    (5.0, 47.0, 54.0),
    (6.0, 45.0, 54.0),
    (7.0, 43.0, 49.0),
    (8.0, 40.0, 46.0),
    (9.0, 38.0, 44.0),
    (10.0, 38.0, 42.0),
    (11.0, 38.0, 40.0),
    (12.0, 38.0, 39.0),
)
OXYGEN_ABOVE_BANDS = (38.0, 38.0)
GLOBAL_HZ_RANGE = (38.0, 54.0)

# Process rules (dynamic bounds), checked in this order.
RULE_COLD_TEMP = 850.0  # inner or outlet temperature at or below: minimum speed
RULE_HIGH_NOX = 40.0  # measured NOx above: maximum speed
RULE_LOW_NOX = 7.0  # measured NOx at or below: minimum speed
RULE_HIGH_O2 = 10.0  # oxygen above: minimum speed
RULE_HOT_INNER = 1200.0  # inner temperature at or above: maximum speed
RULE_HOT_OUTLET = 1000.0  # outlet temperature at or above: maximum speed
RULE_LOW_O2 = 5.0  # oxygen at or below: maximum speed

# Forecast override (stage 4).
OVERRIDE_NOX = 30.0  # forecast NOx above this is a spike
OVERRIDE_SLOW_HZ = 40.0  # stage 3 below this counts as slow
OVERRIDE_HOT_TEMP = 850.0  # every present temperature above this counts as hot
OVERRIDE_HZ = 54.0

# Advisory band on a NOx forecast: above HIGH dose more, below LOW dose less.
ADVICE_HIGH = 12.0
ADVICE_LOW = 8.0

# Valid ranges of the preset SRS1 (inclusive); SRDD accepts [0, +inf].
RANGES_SRS1 = {
    "hz": (20.0, 60.0),
    "o2": (0.001, 20.0),
    "temp_in": (400.0, 1200.0),
    "temp_out": (400.0, 1200.0),
    "nox": (0.0, 200.0),
}
RANGE_OPEN = (0.0, float("inf"))

# Hard limits of the hourly quality gate (strictly outside is a violation).
QUALITY_RANGES = {
    "temp_in": (400.0, 1200.0),
    "o2": (0.001, 20.0),
    "nox": (0.0, 200.0),
    "hz": (20.0, 60.0),
}

# Cleaning.
FFILL_LIMIT_SEC = 20
STATUS_SHIFT_SEC = 30  # blank guarded values this long after a calibration pulse
NULL_RUN_SEC = 600  # runs of all-missing guarded values at least this long
OUTAGE_CODE = 1.0
OUTAGE_MARGIN_MIN = 40
INTERPOLATE_LIMIT_SEC = 30

# Rolling features: mean/std windows and momentum windows (seconds).
MEAN_STD_WINDOWS = (60, 180, 300, 600)
MOMENTUM_WINDOWS = (15, 30, 60)

# Spike weighting of the forecast label.
LABEL_DELTA_SEC = 60
EPISODE_GAP_SEC = 30
SPIKE_LOW = 25.0
SPIKE_HIGH = 40.0
SPIKE_LOOKBACK_SEC = 300
SPIKE_WEIGHT = 10.0
DEFAULT_WEIGHT = 1.0
HIGH_BAND = (35.0, 42.5)
HIGH_BAND_WEIGHT = 3.0

# Process model (Gaussian process).
GP_SAMPLE_SIZE = 1000
GP_SEED = 42
GP_MIN_ROWS = 8
GP_RESTARTS = 5
GP_CONSTANT_BOUNDS = (1e-3, 1e3)
GP_NOISE_BOUNDS = (1e-6, 1e2)
GP_JITTER = 1e-6

# Forecast model (boosted trees).
FOREST_TREES = 200
FOREST_SEED = 42

# Envelope constants of published setpoints.
ENVELOPE_CONSTANTS = (
    ("_data_source", "lambda"),
    ("_schema_version", "0.1"),
    ("_model_version", "20241201"),
    ("_model_type", "urea_gp"),
)

# Local wall time of the plants (UTC+9, no daylight saving).
PLANT_TIME_ZONE = "Asia/Seoul"


@dataclass(frozen=True)
class SpikeSettings:
    """Spike-weighted label settings."""

    delta_sec: int = LABEL_DELTA_SEC
    step_sec: int = EPISODE_GAP_SEC
    low: float = SPIKE_LOW
    high: float = SPIKE_HIGH
    lookback_sec: int = SPIKE_LOOKBACK_SEC
    spike_weight: float = SPIKE_WEIGHT
    default_weight: float = DEFAULT_WEIGHT
    band: tuple[float, float] = HIGH_BAND
    band_weight: float = HIGH_BAND_WEIGHT


# Time chunk of long per-unit series: windows run per (unit, chunk) so that one
# unit's history spreads over many tasks, with a halo copied across edges.
CHUNK_SEC = 6 * 3600
