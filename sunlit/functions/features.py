"""The 13 derived physical features of a cleaned reading.

All expressions are built-in Spark columns, so they fuse into the scan's
whole-stage code.  A zero guard ``nz(x, e)`` replaces an exact zero by ``e``.
Division by zero never raises: a nonzero numerator over zero gives an
infinity with the numerator's sign, and 0/0 (or a null operand) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nz(col: Column, eps: float) -> Column:
    """Replace an exact zero by ``eps``."""
    return F.when(col == 0, F.lit(eps)).otherwise(col)


def safe_divide(num: Column, den: Column) -> Column:
    """IEEE division that never raises under ANSI mode."""
    return (
        F.when(den != 0, num / den)
        .when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .otherwise(F.lit(None).cast("double"))
    )


def derived_feature_columns(c=F.col) -> dict[str, Column]:
    """Expressions for the 13 derived features, keyed by name, in feature order.

    ``c`` resolves a base column name to a Column, so the same formulas serve
    plain tables and prefixed structs.
    """
    voltage, current = c("voltage"), c("current")
    irradiance, panel_age = c("irradiance"), c("panel_age")
    temperature, module_temperature = c("temperature"), c("module_temperature")
    humidity, soiling = c("humidity"), c("soiling_ratio")
    wind, pressure = c("wind_speed"), c("pressure")
    power = voltage * current
    temp_differential = module_temperature - temperature
    safe_irradiance = nz(irradiance, 0.001)
    return {
        "power": power,
        "temp_differential": temp_differential,
        "power_irradiance_ratio": safe_divide(power, safe_irradiance),
        "soiling_impact": soiling * irradiance,
        "maintenance_frequency": safe_divide(c("maintenance_count"), nz(panel_age, 0.0001)),
        "age_efficiency_factor": panel_age * soiling,
        "humidity_temperature_interaction": humidity * temperature,
        "wind_cooling_effect": wind * temp_differential,
        "performance_efficiency": safe_divide(power, safe_irradiance * (F.lit(1.0) + panel_age)),
        "soiling_degradation": soiling * panel_age,
        "environmental_stress": humidity * temperature * c("cloud_coverage"),
        "wind_chill_effect": safe_divide(wind, module_temperature + F.lit(1.0)),
        "pressure_normalized_power": safe_divide(power, nz(pressure, 1.0)),
    }
