"""Constants and filters shared by the temperature jobs."""

from pyspark.sql import DataFrame

from furrow.functions.columns import all_not_null
from furrow.operators.changelog import drop_tombstones

TEMPERATURE_TELEMETRY = "temperature_telemetry"
TEMPERATURE_TOPIC = "temperature-telemetry"


def filter_keyed_readings(records: DataFrame) -> DataFrame:
    """Drop tombstones and records with a null key or temperature."""
    return drop_tombstones(records).filter(all_not_null("record_key", "temperature"))
