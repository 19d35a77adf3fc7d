"""Long-running stages for jobs in follow mode, with graceful shutdown between batches."""

import logging
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.streaming import StreamingQuery

_log = logging.getLogger(__name__)
_CHECK_INTERVAL_SECONDS = 0.02


class StreamStage:
    """A streaming query with a processing-time trigger."""

    def __init__(self, query: StreamingQuery):
        self._query = query

    def is_running(self) -> bool:
        return self._query.isActive

    def catch_up(self) -> None:
        self._query.processAllAvailable()

    def stop(self, grace_seconds: float) -> None:
        """Wait for the in-flight batch to finish, then stop. Raises if the query had already failed.

        A batch that exceeds the grace period is interrupted and replayed on the next run.
        """
        deadline = time.monotonic() + grace_seconds
        last_batch_id = self._last_batch()
        while (
            self._is_busy()
            and self._last_batch() == last_batch_id
            and time.monotonic() < deadline
        ):
            time.sleep(_CHECK_INTERVAL_SECONDS)
        error = self._query.exception()
        self._query.stop()
        if error:
            raise error

    def _is_busy(self) -> bool:
        status = self._query.status
        return self._query.isActive and (
            status["isTriggerActive"] or status["message"].startswith("Initializing")
        )

    def _last_batch(self) -> int | None:
        progress = self._query.lastProgress
        return progress["batchId"] if progress else None


class PollStage:
    """A background polling loop for sources that Spark cannot stream."""

    def __init__(self, poll_fn: Callable[[], object], interval_seconds: float):
        self._poll = poll_fn
        self._turn = threading.Lock()
        self._stopping = threading.Event()
        executor = ThreadPoolExecutor(max_workers=1, thread_name_prefix="furrow-poll")
        self._loop = executor.submit(self._repeat, interval_seconds)
        executor.shutdown(wait=False)

    def is_running(self) -> bool:
        return not self._loop.done()

    def catch_up(self) -> None:
        with self._turn:
            self._poll()

    def stop(self, grace_seconds: float) -> None:
        """Stop polling and wait up to `grace_seconds` for the in-flight poll. Raises if a poll failed."""
        self._stopping.set()
        try:
            self._loop.result(grace_seconds)
        except TimeoutError:
            _log.warning("a poll is still running; it commits all of its rows or none")

    def _repeat(self, interval_seconds: float) -> None:
        while not self._stopping.is_set():
            self.catch_up()
            self._stopping.wait(interval_seconds)
