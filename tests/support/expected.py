"""Expected results for jobs with exact output, from their SQL definitions or reference implementations."""

import tomllib
from pathlib import Path

import pyarrow as pa
from furrow.plans.catalog import JOBS
from furrow.plans.definitions import load_sql_definitions
from tests.support.brute_force import REFERENCE_IMPLEMENTATIONS

# Jobs whose reference has a different name. Wall-clock columns are nondeterministic and only checked for nulls.
_REFERENCE_JOB_ALIASES = {
    "critical_temperature": "critical_alerts",
    "all_flows": "all_jobs_launch",
}
_WALL_CLOCK_COLUMN = "alert_timestamp"

EXACT_JOBS = sorted(
    {*load_sql_definitions(), *REFERENCE_IMPLEMENTATIONS, *_REFERENCE_JOB_ALIASES}
    & JOBS.keys()
)
RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text(encoding="utf-8")
)
