"""Relational table sinks with automatic table creation and additive schema evolution."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit
from pyspark.sql.types import StructField, StructType

from furrow.folders import Folder
from furrow.formats.schemas import SchemaError
from furrow.functions.columns import all_of, all_not_null
from furrow.session import cached
from furrow.sinks.quarantine import Quarantine, filter_accepted
from furrow.sinks.record_log import RecordLog, to_nullable_schema

# Per-column high-water marks for incremental reads. Timestamps are in microseconds; None reads from the beginning.
Cursor = Mapping[str, int | None]

# Lossless type widening: maps each source type to the wider types that can store it.
_WIDER_TYPES = {"int": ("bigint", "double"), "float": ("double",)}


@dataclass(frozen=True)
class Constraints:
    """Primary key, NOT NULL and maximum length constraints for a table. Text lengths are in code points."""

    primary_key: Sequence[str] = ()
    required: Sequence[str] = ()
    text_lengths: Mapping[str, int] = field(default_factory=dict)

    def allow_row(self) -> Column:
        """Return a predicate that is true for rows meeting the row-level constraints. Uniqueness is not checked."""
        length_checks = [
            coalesce(length(name), lit(0)) <= max_len
            for name, max_len in self.text_lengths.items()
        ]
        return all_not_null(*self.primary_key, *self.required) & all_of(length_checks)


class RelationalTable(ABC):
    """A named table with idempotent loads: each load ID is applied at most once."""

    @abstractmethod
    def columns(self) -> StructType | None:
        """Return the table schema, or None if the table does not exist."""

    @abstractmethod
    def read(self, cursor: Cursor | None = None) -> DataFrame:
        """Read all rows. `cursor` is only a partitioning hint for callers that will filter to the rows after it."""

    @abstractmethod
    def last_id(self, column: str) -> int:
        """Return the maximum of an integer column that increases with every load, or 0 if the table is empty."""

    @abstractmethod
    def _create(self, schema: StructType, constraints: Constraints) -> None: ...

    @abstractmethod
    def _add_columns(
        self, table_schema: StructType, new_columns: Sequence[StructField]
    ) -> None: ...

    @abstractmethod
    def _insert(self, df: DataFrame, load_id: int) -> None: ...

    def ensure(
        self, schema: StructType | str, constraints: Constraints = Constraints()
    ) -> StructType:
        """Create the table if needed, add missing columns as nullable, and return the resulting schema.

        Existing columns are never dropped or retyped. Raises `SchemaError` if one cannot store the incoming
        type losslessly.
        """
        schema, table_schema = to_nullable_schema(schema), self.columns()
        if table_schema is None:
            self._create(schema, constraints)
            return schema
        for column in schema:
            if column.name in table_schema.names and not self._holds(
                table_schema[column.name], column
            ):
                target_type = table_schema[column.name].dataType.simpleString()
                raise SchemaError(
                    f"column {column.name!r} is {target_type} and cannot take {column.dataType.simpleString()}"
                )
        new_columns = [
            column for column in schema if column.name not in table_schema.names
        ]
        if new_columns:
            self._add_columns(table_schema, new_columns)
        return StructType([*table_schema, *new_columns])

    def load(self, df: DataFrame, load_id: int) -> None:
        """Append `df`, first creating the table or evolving its schema. Repeating a completed load is a no-op."""
        table_schema = self.ensure(df.schema)
        self._insert(
            df.to(
                to_nullable_schema(
                    StructType([table_schema[name] for name in df.columns])
                )
            ),
            load_id,
        )

    def load_checked(
        self, tagged_df: DataFrame, load_id: int, quarantine: Quarantine
    ) -> None:
        """Load accepted rows and quarantine rejected rows, caching the input to avoid recomputing it."""
        with cached(tagged_df):
            self.load(filter_accepted(tagged_df), load_id)
            quarantine.append(tagged_df, load_id)

    def _holds(self, target_field: StructField, source_field: StructField) -> bool:
        target_type = target_field.dataType.simpleString()
        source_type = source_field.dataType.simpleString()
        return target_type == source_type or target_type in _WIDER_TYPES.get(
            source_type, ()
        )


class FileTable(RelationalTable):
    """A Parquet-backed relational table that every executor can access without a database.

    Parquet does not enforce constraints, so the job that loads the table must enforce them.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._definitions = folder / "_columns"

    def columns(self) -> StructType | None:
        versions = [
            name for name in self._definitions.names() if name.endswith(".json")
        ]
        return (
            StructType.fromJson(json.loads(self._definitions.read_text(versions[-1])))
            if versions
            else None
        )

    def read(self, cursor: Cursor | None = None) -> DataFrame:
        return self._loads().read()

    def last_id(self, column: str) -> int:
        loads = self._loads()
        max_ids = (
            loads.read_batch(load_id).agg(F.max(column)).first()[0]
            for load_id in reversed(loads.batch_ids())
        )
        return next((max_id for max_id in max_ids if max_id is not None), 0)

    def load_checked(
        self, tagged_df: DataFrame, load_id: int, quarantine: Quarantine
    ) -> None:
        """Load accepted rows and quarantine rejected rows, in a single uncached write if no casts are needed."""
        source_schema = filter_accepted(tagged_df).schema
        table_schema = self.ensure(source_schema)
        if all(
            table_schema[column.name].dataType == column.dataType
            for column in source_schema
        ):
            quarantine.sift(tagged_df, load_id, self._loads())
        else:
            super().load_checked(tagged_df, load_id, quarantine)

    def _loads(self) -> RecordLog:
        schema = self.columns()
        if schema is None:
            raise FileNotFoundError(f"no table at {self._folder}")
        return RecordLog(self._folder, schema)

    def _create(self, schema: StructType, constraints: Constraints) -> None:
        self._define(schema)

    def _add_columns(
        self, table_schema: StructType, new_columns: Sequence[StructField]
    ) -> None:
        self._define(StructType([*table_schema, *new_columns]))

    def _insert(self, df: DataFrame, load_id: int) -> None:
        RecordLog(self._folder, df.schema).append(df, load_id)

    def _define(self, schema: StructType) -> None:
        """Write a new schema version. Columns are only ever added, so the column count is the version number."""
        self._definitions.write_text(f"{len(schema):06d}.json", schema.json())
