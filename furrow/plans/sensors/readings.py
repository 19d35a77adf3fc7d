"""Data quality checks for sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from furrow.functions.time import DAY, add_seconds

SENSOR_TELEMETRY = "sensor_telemetry"
MEASURES = ("temperature", "humidity", "soil_fertility")


def drop_null_sensor_ids(readings: DataFrame) -> DataFrame:
    """Drop readings with a null `sensor_id`."""
    return readings.filter(col("sensor_id").isNotNull())


def is_plausible(measure: str) -> Column:
    """Return a range check that rejects NaN, infinities and fault codes such as -999 and 255."""
    return col(measure).between(-100, 100)


def null_if_implausible(measure: str) -> Column:
    """Replace values of `measure` outside the plausible range with null."""
    return when(is_plausible(measure), col(measure))


def has_valid_timestamp() -> Column:
    """Return a predicate that rejects clock skew of over a day between sensor and producer, e.g. after a reset."""
    return col("measured_at").between(
        add_seconds("record_ts", -DAY), add_seconds("record_ts", DAY)
    )
