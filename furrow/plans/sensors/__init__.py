"""Field sensor pipelines: alerting, deduplication, aggregation and baseline models."""

from furrow.plans.sensors.alerts import (
    sensor_alert_documents,
    sensor_alert_episodes,
    sensor_alerts,
    sensor_alerts_wire,
    sensor_flow_metrics,
)
from furrow.plans.sensors.correlation import heat_with_dry_alerts
from furrow.plans.sensors.models import (
    heat_alert_forecast,
    sensor_anomalies,
    sensor_climate_clusters,
)
from furrow.plans.sensors.monitoring import (
    sensor_hourly_stats,
    sensor_resend_dedup,
    sensor_silences,
    sensor_smoothed_temperature,
)
from furrow.plans.sensors.statistics import (
    arrival_delay_quantiles,
    sensor_clipped_baseline,
    sensor_quantiles_approx,
    soil_fertility_trend,
)

__all__ = [
    "arrival_delay_quantiles",
    "heat_alert_forecast",
    "heat_with_dry_alerts",
    "sensor_alert_documents",
    "sensor_alert_episodes",
    "sensor_alerts",
    "sensor_alerts_wire",
    "sensor_anomalies",
    "sensor_climate_clusters",
    "sensor_clipped_baseline",
    "sensor_flow_metrics",
    "sensor_hourly_stats",
    "sensor_quantiles_approx",
    "sensor_resend_dedup",
    "sensor_silences",
    "sensor_smoothed_temperature",
    "soil_fertility_trend",
]
