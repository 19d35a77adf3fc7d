"""Process a backlog in log order, regardless of file order."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, input_file_name, percentile_approx, struct

from furrow.folders import Folder
from furrow.operators.chunks import with_range_index
from furrow.session import materialize, with_intermediate_cleanup


class OrderedBatcher:
    """Splits each trigger's input into batches by `position` range and processes them in order.

    There is one batch per `files_per_batch` files, or a single batch if unset. Boundaries are persisted before any
    batch is processed, so a restart resumes from the first unfinished batch with the same boundaries and batch IDs.
    """

    def __init__(
        self,
        folder: Folder,
        position: Column,
        files_per_batch: int | None,
        handler: Callable[[DataFrame, int], object],
    ):
        self._folder = folder
        self._position = position.cast("long")
        self._files_per_batch = files_per_batch
        self._process = with_intermediate_cleanup(handler)

    def __call__(self, backlog: DataFrame, trigger_id: int) -> None:
        if not (self._folder / f"{trigger_id}.json").exists():
            first_batch_id, previous_boundaries = (
                self._plan(trigger_id - 1) if trigger_id else (-1, [])
            )
            self._folder.write_text(
                f"{trigger_id}.json",
                json.dumps(
                    [first_batch_id + len(previous_boundaries) + 1, self._cut(backlog)]
                ),
            )
        first_batch_id, boundaries = self._plan(trigger_id)
        if not boundaries:
            self._process(backlog, first_batch_id)
            return

        df = backlog.withColumn("_place", struct(self._position.alias("position")))
        df = with_range_index(
            df,
            "_place",
            [json.dumps({"position": boundary}) for boundary in boundaries],
            "batch_number",
        )
        batches = materialize(df.drop("_place"), ["batch_number"])
        for index in range(len(boundaries) + 1):
            if not (
                self._folder / (done_marker := f"{trigger_id}.{index}.done")
            ).exists():
                self._process(
                    batches.filter(col("batch_number") == index).drop("batch_number"),
                    first_batch_id + index,
                )
                self._folder.write_text(done_marker, "")

    def _plan(self, trigger_id: int) -> tuple[int, list[int]]:
        """Load a trigger's first batch ID and the start positions of its subsequent batches."""
        return json.loads(self._folder.read_text(f"{trigger_id}.json"))

    def _cut(self, backlog: DataFrame) -> list[int]:
        if not self._files_per_batch:
            return []
        num_batches = math.ceil(
            backlog.select(input_file_name()).distinct().count() / self._files_per_batch
        )
        if num_batches < 2:
            return []
        quantiles = [index / num_batches for index in range(1, num_batches)]
        return sorted(
            set(
                backlog.agg(percentile_approx(self._position, quantiles)).first()[0]
                or []
            )
        )
