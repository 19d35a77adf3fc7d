"""User registration jobs: derived streams, running counts, reports and exports."""

from furrow.plans.users.export import users_export, users_export_v2
from furrow.plans.users.reports import (
    active_users_approx,
    user_first_ten,
    users_latest_ten,
)
from furrow.plans.users.streams import (
    frequent_registrants,
    user_push_query,
    user_sessions,
    users_registration,
    users_registrations_count,
    users_registrations_per_minute,
    users_running_total,
)

__all__ = [
    "active_users_approx",
    "frequent_registrants",
    "user_first_ten",
    "user_push_query",
    "user_sessions",
    "users_export",
    "users_export_v2",
    "users_latest_ten",
    "users_registration",
    "users_registrations_count",
    "users_registrations_per_minute",
    "users_running_total",
]
