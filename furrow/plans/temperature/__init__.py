"""Device temperature pipelines: routing, tables, windowed aggregation, threshold alerts and publishing."""

from furrow.plans.temperature.alerting import (
    critical_temperature,
    critical_temperature_wire,
)
from furrow.plans.temperature.critical import (
    critical_alerts_by_model,
    readings_asof_join,
    readings_lookup_join,
    threshold_backtest,
)
from furrow.plans.temperature.fanout import (
    low_temperature_wire,
    max_temperature_wire,
    temperature_topic_fanout,
)
from furrow.plans.temperature.publishing import (
    table_auto_evolve,
    temperature_avro_publish,
    temperature_json_publish,
)
from furrow.plans.temperature.routing import (
    high_temperature,
    high_temperature_wire,
    last_low_temperature,
    low_temperature,
    low_temperature_changelog,
    low_temperature_table,
)
from furrow.plans.temperature.windows import (
    grace_period_sweep,
    late_readings,
    max_temperature,
)

__all__ = [
    "critical_alerts_by_model",
    "critical_temperature",
    "critical_temperature_wire",
    "grace_period_sweep",
    "high_temperature",
    "high_temperature_wire",
    "last_low_temperature",
    "late_readings",
    "low_temperature",
    "low_temperature_changelog",
    "low_temperature_table",
    "low_temperature_wire",
    "max_temperature",
    "max_temperature_wire",
    "readings_asof_join",
    "readings_lookup_join",
    "table_auto_evolve",
    "temperature_avro_publish",
    "temperature_json_publish",
    "temperature_topic_fanout",
    "threshold_backtest",
]
