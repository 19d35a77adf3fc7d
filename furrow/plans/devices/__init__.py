"""Device registry jobs: current state, change history, and groups of IDs that share hardware."""

from furrow.plans.devices.history import (
    device_change_events,
    device_history,
    device_identity_groups,
    devices_snapshot_diff,
)
from furrow.plans.devices.register import device_fleet_counts, devices_table

__all__ = [
    "device_change_events",
    "device_fleet_counts",
    "device_history",
    "device_identity_groups",
    "devices_snapshot_diff",
    "devices_table",
]
