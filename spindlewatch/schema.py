"""Column names, schemas and allowed values for the sensor data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SEED = 42

LABEL = "machine_failure"
SENSORS = (
    "air_temp_k",
    "process_temp_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
)

# Failure modes, in the canonical order used for listing and numbering.
MODE_DESCRIPTIONS = {
    "twf": "Tool Wear Failure",
    "hdf": "Heat Dissipation Failure",
    "pwf": "Power Failure",
    "osf": "Overstrain Failure",
    "rnf": "Random Failure",
}
MODES = tuple(MODE_DESCRIPTIONS)
FLAGS = (LABEL, *MODES)

# Quality variants of the machines.
TYPE_DESCRIPTIONS = {
    "L": "Low quality variant",
    "M": "Medium quality variant",
    "H": "High quality variant",
}
TYPES = tuple(TYPE_DESCRIPTIONS)
TYPE_INDICATORS = {f"type_{variant.lower()}": variant for variant in sorted(TYPES)}

READING_SCHEMA = StructType(
    [
        StructField("udi", LongType()),
        StructField("product_id", StringType()),
        StructField("type", StringType()),
        StructField("air_temp_k", DoubleType()),
        StructField("process_temp_k", DoubleType()),
        StructField("rotational_speed_rpm", IntegerType()),
        StructField("torque_nm", DoubleType()),
        StructField("tool_wear_min", IntegerType()),
        *(StructField(flag, IntegerType()) for flag in FLAGS),
    ]
)
READING_COLUMNS = tuple(READING_SCHEMA.names)

FEED_SCHEMA = StructType(
    [
        StructField("arrival_id", LongType()),
        StructField("received_at", TimestampType()),
        *READING_SCHEMA,
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("type", StringType()),
        *(StructField(sensor, DoubleType()) for sensor in SENSORS),
    ]
)


def build_schema_ddl(*columns: str) -> str:
    """Build a DDL schema string, using the declared type for feed columns and double for derived columns."""
    feed_types = {field.name: field.dataType.simpleString() for field in FEED_SCHEMA}
    return ", ".join(f"{name} {feed_types.get(name, 'double')}" for name in columns)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing any required columns missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
