"""Physical measures derived from the five sensors, defined once for storage, training and scoring."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlewatch.schema import SENSORS

# Each measure is null if an operand is null or its divisor is 0. Dividing by 9550 converts Nm * rpm to kW.
MEASURES = {
    "temp_diff_k": "process_temp_k - air_temp_k",
    "power_kw": "torque_nm * rotational_speed_rpm / 9550",
    "wear_rate": "try_divide(tool_wear_min, rotational_speed_rpm + 1e-6)",
    "temp_ratio": "try_divide(process_temp_k, air_temp_k)",
    "torque_per_rpm": "try_divide(torque_nm, rotational_speed_rpm + 1e-6)",
    "temp_x_speed": "(process_temp_k - air_temp_k) * rotational_speed_rpm",
    "torque_x_wear": "torque_nm * tool_wear_min",
}

# Formulas for unvalidated readings: power uses the exact angular speed, and the rpm divisor has a larger epsilon.
DOMAIN_MEASURES = {
    "temp_diff_k": MEASURES["temp_diff_k"],
    "temp_ratio": MEASURES["temp_ratio"],
    "power_kw": "torque_nm * (double(rotational_speed_rpm) * 2 * pi() / 60) / 1000",
    "torque_per_rpm": "try_divide(torque_nm, rotational_speed_rpm + 1e-5)",
    "torque_toolwear_interaction": MEASURES["torque_x_wear"],
}

CLEANED_MEASURES = ("temp_diff_k", "power_kw", "wear_rate")
STORED_MEASURES = ("temp_diff_k", "power_kw", "temp_ratio", "torque_per_rpm")


def measure(name: str) -> Column:
    """Return the named measure as an expression over the sensor columns."""
    return F.expr(MEASURES[name])


def with_measures(df: DataFrame, names: Iterable[str] = tuple(MEASURES)) -> DataFrame:
    """Add the named measures, recomputing any that ``df`` already has."""
    return df.withColumns({name: measure(name) for name in names})


def derivable_measures(df: DataFrame, formulas: Mapping[str, str]) -> dict[str, Column]:
    """Return expressions for the ``formulas`` whose sensor columns are all present in ``df``."""
    missing_sensors = set(SENSORS) - set(df.columns)
    return {
        name: F.expr(formula)
        for name, formula in formulas.items()
        if not any(sensor in formula for sensor in missing_sensors)
    }
