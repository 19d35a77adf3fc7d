"""Spark jobs for keyed event logs and the tables derived from them."""

from furrow.session import build_session
from furrow.streaming.job import Job, Settings

__all__ = ["Job", "Settings", "build_session"]
