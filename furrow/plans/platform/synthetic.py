"""Synthetic topics for load testing. Row counts default to those of the corresponding input tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from furrow.sources.generator import (
    Iteration,
    Options,
    Pattern,
    Range,
    Rule,
    generate,
    rules_from_schema,
)
from furrow.streaming.job import Job, Settings


@dataclass(frozen=True)
class Preset:
    """Default generation rules for a topic, and the input table that sets its default row count."""

    sized_like: str
    key_field: str
    rules: Mapping[str, Rule]


# ID patterns, categories and value ranges for each topic.
PRESETS = {
    "sensor-telemetry": Preset(
        "sensor_telemetry",
        "sensor_id",
        {
            "sensor_id": Pattern("sensor_0[0-1][0-9]"),
            "measured_at": Iteration(start=1780272000000, step=30000, type="timestamp"),
            "temperature": Range(-2, 40, "float"),
            "humidity": Range(0, 80, "float"),
            "soil_fertility": Range(30, 90, "float"),
        },
    ),
    "transactions": Preset(
        "transaction_feed",
        "transaction_id",
        {
            "transaction_id": Pattern("tx[1-9]{5}"),
            "product_id": Pattern("prod_[1-9]{3}"),
            "category": Options(
                ("fertilizers", "seeds", "pesticides", "equipment", "supplies", "soil")
            ),
            "quantity": Range(1, 10, "int"),
            "price": Range(10, 200, "float"),
        },
    ),
    "temperature-telemetry": Preset(
        "temperature_telemetry",
        "id",
        {"id": Iteration(start=1, last=100), "temperature": Range(10, 45, "int")},
    ),
    "devices": Preset(
        "device_changes",
        "id",
        {
            "id": Iteration(start=1, last=100),
            "serial": Pattern("SN[A-Z0-9]{8}"),
            "firmware": Pattern(r"v[4-5]\.[0-2]\.[0-9]"),
            "model": Pattern("PROBE-[A-E]"),
            "temperature_threshold": Range(35, 40, "int"),
            "latitude": Range(37, 60),
            "longitude": Range(-10, 38),
        },
    ),
    "users": Preset(
        "user_registrations",
        "userid",
        {
            "registertime": Range(1750000000000, 1780000000000, "bigint"),
            "userid": Pattern("User_[1-9]"),
            "regionid": Pattern("Region_[1-9]"),
            "gender": Options(("MALE", "FEMALE", "OTHER")),
        },
    ),
}


def generate_topic(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    topic: str,
    rows: int | None = None,
    seed: int = 0,
    key_field: str | None = None,
    rules: Mapping[str, Rule | Mapping[str, Any]] | None = None,
    schema_json: str | None = None,
) -> DataFrame:
    """Generate a deterministic keyed topic from per-column rules. Omitted arguments default to the topic's preset.

    Rules can also be supplied as annotations in the Avro schema `schema_json`; see `rules_from_schema`.
    """
    preset = PRESETS.get(topic)
    rules = rules_from_schema(schema_json) if schema_json else rules
    if preset is None and None in (rows, key_field, rules):
        raise ValueError(
            f"give rows, key_field and rules, or choose a topic from {', '.join(PRESETS)}"
        )
    with Job("generate_topic", spark, data_dir, settings) as job:
        rows = job.table(preset.sized_like).count() if rows is None else rows
        records_df = generate(
            spark, rules or preset.rules, rows, seed, key_field or preset.key_field
        )
        return job.create_topic(topic, records_df)


def generate_sensor_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    rows: int | None = None,
    seed: int = 0,
    key_field: str | None = None,
    rules: Mapping[str, Rule | Mapping[str, Any]] | None = None,
) -> DataFrame:
    """Generate synthetic sensor readings, matching the input table's row count by default. See `generate_topic`."""
    return generate_topic(
        spark,
        data_dir,
        settings,
        topic="sensor-telemetry",
        rows=rows,
        seed=seed,
        key_field=key_field,
        rules=rules,
    )
