"""Incrementally export new table rows using cursor-based polling."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.types import TimestampType

from furrow.sinks.record_log import RecordLog
from furrow.sinks.relational import Cursor

# Returns a current snapshot of the full table. The optional cursor indicates where new rows start.
TableReader = Callable[[Cursor | None], DataFrame]


class TablePoller:
    """Appends a table's new rows to a topic.

    `cursor` lists timestamp or integer columns whose composite value increases with every commit. A timestamp
    alone misses rows committed later with the same timestamp, so include an ID column if the table has one.

    The cursor is committed atomically with the exported rows, so a crash causes no data loss or duplicates.
    """

    def __init__(
        self,
        read_table: TableReader,
        cursor: Sequence[str],
        topic: RecordLog,
        transform: Callable[[DataFrame], DataFrame],
    ):
        self._read_table = read_table
        self._cursor = list(cursor)
        self.topic = topic
        self._shape = transform

    def poll(self) -> bool:
        """Export the rows after the saved cursor. Return False if there are none."""
        pending_df = self.unexported()
        cursor_cols = [
            (
                unix_micros(name).alias(name)
                if _is_timestamp_column(pending_df, name)
                else name
            )
            for name in self._cursor
        ]
        end_cursor = pending_df.agg(F.max(struct(*cursor_cols))).first()[0]
        if end_cursor is None:
            return False
        # Fix the upper bound first, so rows committed during the export are left for the next poll.
        batch_df = pending_df.filter(~_is_after_cursor(pending_df, end_cursor.asDict()))
        return self.topic.append(
            self._shape(batch_df),
            self.topic.next_batch_id(),
            note=json.dumps(end_cursor.asDict()),
        )

    def unexported(self) -> DataFrame:
        """Return the rows after the saved cursor, using a predicate pushed down to the files or database."""
        cursor_json = self.topic.last_note()
        if cursor_json is None:
            return self._read_table(dict.fromkeys(self._cursor))
        position = json.loads(cursor_json)
        if list(position) != self._cursor:
            raise ValueError(
                f"{self.topic.folder} was exported with the cursor {list(position)}, not {self._cursor}"
            )
        df = self._read_table(position)
        return df.filter(_is_after_cursor(df, position))


def _is_timestamp_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, TimestampType)


def _is_after_cursor(df: DataFrame, position: dict[str, int]) -> Column:
    is_after = lit(False)
    for name, value in reversed(position.items()):
        bound = (
            timestamp_micros(lit(value))
            if _is_timestamp_column(df, name)
            else lit(value)
        )
        is_after = (col(name) > bound) | ((col(name) == bound) & is_after)
    return is_after
