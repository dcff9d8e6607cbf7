"""Constants of the grid model, gathered in one place.

The values define the results: changing one changes what the forecast,
stress and ingestion rules return.
"""

from __future__ import annotations

from dataclasses import dataclass

# Stress rule: an hour is stressed when load > capacity * STRESS_THRESHOLD.
STRESS_THRESHOLD = 0.85

# Ingestion limits for one uploaded file.
MAX_UPLOAD_BYTES = 25 * 1024 * 1024  # 26,214,400 bytes
MAX_UPLOAD_ROWS = 500_000
LOAD_FLOOR_KW = 0.0
LOAD_CAP_KW = 500.0

# Required header columns per upload kind.
REQUIRED_COLUMNS = {
    "readings": ("household_id", "zone_id", "archetype", "timestamp", "load_kw"),
    "zones": ("zone_id", "zone_name", "capacity_kw"),
    "households": ("household_id", "zone_id", "name", "email", "archetype"),
}

# The five household archetypes known to the recommendation templates.
ARCHETYPES = ("family", "single_professional", "wfh", "retired", "small_business")
DEFAULT_ARCHETYPE = "unknown"


@dataclass(frozen=True)
class ForecastSettings:
    """Parameters of the seasonal forecast with a decaying anomaly multiplier."""

    periods: int = 24
    min_points: int = 24  # fewer hourly points than this: no forecast
    full_points: int = 72  # fewer than this: the low-data method label
    single_sample_std_ratio: float = 0.15  # std of a one-sample profile cell
    tail_rows: int = 24  # ratios use the latest rows of the history
    multiplier_floor: float = 0.4
    multiplier_cap: float = 3.0
    default_volatility: float = 0.1  # ratio std when fewer than two ratios
    half_life_hours: float = 6.0
    band_z: float = 1.28


FORECAST = ForecastSettings()

METHOD_FULL = "seasonal_trend"
METHOD_LOW_DATA = "seasonal_trend_low_data"

# Backtest defaults: origins current_day - test_days .. current_day - 1, never below 2.
BACKTEST_CURRENT_DAY = 30
BACKTEST_TEST_DAYS = 3
BACKTEST_MIN_ORIGIN = 2
BACKTEST_MIN_ACTUAL_KW = 0.01

# Contributors ranked per stressed zone-day.
TOP_CONTRIBUTORS = 8
DEFAULT_NUDGES = 6

# Temperature effect on load: degrees count outside this range, and a zone's own
# fit weighs as much as the common one at this many squared degree hours.
COOLING_ABOVE_C = 24.0
HEATING_BELOW_C = 12.0
WEATHER_PRIOR = 300.0
