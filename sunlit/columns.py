"""Column roles and the fixed rules of the readings data model.

These lists fix what the cleaning and feature code expects: the
measurement and category names, the physical ranges readings are clamped
to, and the indicator names removed after one-hot encoding.
"""

from __future__ import annotations

# The 12 measurement columns of a reading, in their declared order.
MEASUREMENTS = [
    "temperature", "irradiance", "humidity", "panel_age", "maintenance_count",
    "soiling_ratio", "voltage", "current", "module_temperature",
    "cloud_coverage", "wind_speed", "pressure",
]

# The 3 category columns of a reading.
CATEGORIES = ["string_id", "error_code", "installation_type"]

LABEL = "efficiency"

# Measurements that may arrive as text and need numeric parsing.
TEXT_MEASUREMENTS = ["humidity", "wind_speed", "pressure"]

# Physical ranges: column -> (lower, upper); None means unbounded.
RANGE_RULES = {
    "irradiance": (20.0, 1300.0),
    "humidity": (0.0, 100.0),
    "panel_age": (0.0, 30.0),
    "maintenance_count": (0.0, None),
}

# Columns whose negative values are replaced by the column median.
NEGATIVE_TO_MEDIAN = ["voltage", "current"]

# Columns whose post-cleaning median is recorded as fitted state.
VALID_MEDIAN_COLUMNS = [
    "irradiance", "voltage", "current", "panel_age", "maintenance_count", "humidity",
]

# The 13 derived physical features, in feature order.
DERIVED_FEATURES = [
    "power", "temp_differential", "power_irradiance_ratio", "soiling_impact",
    "maintenance_frequency", "age_efficiency_factor",
    "humidity_temperature_interaction", "wind_cooling_effect",
    "performance_efficiency", "soiling_degradation", "environmental_stress",
    "wind_chill_effect", "pressure_normalized_power",
]

# Columns dropped after one-hot encoding whenever they are present.
DROPPED_FEATURES = [
    "maintenance_count", "error_code_E01", "error_code_E02",
    "installation_type_fixed", "installation_type_tracking",
    "string_id_B2", "string_id_C3", "string_id_D4",
]

# Clipped columns: the measurements and the derived features (25).
CLIPPED_COLUMNS = MEASUREMENTS + DERIVED_FEATURES

# Scaled columns: clipped columns that survive the drop list (24).
SCALED_COLUMNS = [c for c in CLIPPED_COLUMNS if c not in DROPPED_FEATURES]

# Input schema of a scoring file: identifiers plus the declared columns.
INPUT_SCHEMA = ["id", "panel_id"] + MEASUREMENTS + CATEGORIES

# Content of a reading used to recognise repeated deliveries.
CONTENT_COLUMNS = ["id", "panel_id", "read_at"] + MEASUREMENTS + CATEGORIES + [LABEL]

# Tokens an uploaded file may use for a missing value.
MISSING_TOKENS = ["", "NA", "null", "None", "NaN"]
