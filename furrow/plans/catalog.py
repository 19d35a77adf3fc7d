"""Registry of all jobs by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from furrow.plans import (
    devices,
    platform,
    productions,
    sales,
    schemas,
    sensors,
    temperature,
    topics,
    users,
)

JOB_MODULES = (
    sensors,
    sales,
    temperature,
    devices,
    users,
    productions,
    topics,
    schemas,
    platform,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
