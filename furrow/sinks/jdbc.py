"""A relational database table accessed through Spark's JDBC data source."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, reflect
from pyspark.sql.types import IntegralType, StructField, StructType, TimestampType

from furrow.functions.columns import quoted
from furrow.operators.running import count, with_running_aggregates
from furrow.session import get_jvm_class, materialize
from furrow.sinks.relational import Constraints, Cursor, RelationalTable

# Standard SQL fallbacks for Spark types that the JDBC dialect does not map.
_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "string": "TEXT",
    "binary": "BLOB",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
}

# MySQL stores only whole seconds unless the column specifies a fractional precision.
_MYSQL_TYPES = {"timestamp": "TIMESTAMP(6)", "timestamp_ntz": "DATETIME(6)"}

_LEDGER_COLUMNS = (
    "writer CHAR(32) NOT NULL, load_id BIGINT NOT NULL, first_row BIGINT NOT NULL, last_row BIGINT NOT NULL, "
    "PRIMARY KEY (writer, load_id, first_row)"
)

# Each staged row has a row number within the load and a UUID that distinguishes duplicates from task retries.
_ROW, _STAMP = "staged_row", "staged_stamp"
_STAGING_CONSTRAINTS = Constraints(
    primary_key=[_ROW, _STAMP], text_lengths={_STAMP: 36}
)

_TIME_TYPES = {"timestamp", "timestamp_ntz"}
_DEFAULT_CONNECTIONS = 8


class JdbcTable(RelationalTable):
    """A database table. `options` are Spark JDBC options; `numPartitions` limits concurrent connections.

    Executors write each load to a staging table in parallel. The rows, ordered by all columns, are then
    copied to the target table in slices of at most `slice_rows`. Each slice is inserted and recorded in the
    `<table>_slices` ledger in one transaction, so a retried load resumes after the last committed slice.
    Load IDs are scoped to `writer`, so multiple jobs can share a table.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        name: str,
        writer: str = "",
        slice_rows: int = 100_000,
    ):
        self._slice_rows = slice_rows
        self._spark = spark
        self._writer = uuid.uuid5(uuid.NAMESPACE_URL, writer).hex
        self._options = {"numPartitions": str(_DEFAULT_CONNECTIONS), **options}
        self._name = name
        self._dialect = get_jvm_class(
            spark, "org.apache.spark.sql.jdbc.JdbcDialects"
        ).get(options["url"])

    def columns(self) -> StructType | None:
        return (
            self._reader(self._name).load().schema if self._exists(self._name) else None
        )

    def read(self, cursor: Cursor | None = None) -> DataFrame:
        """Read all rows, partitioned across connections. Filters are pushed down to the database.

        The partition column is the first integer or timestamp column in the cursor (or in the primary key if
        there is no cursor), falling back to the first in the table. Partition bounds start at the cursor position.
        """
        reader = self._reader(self._name)
        cursor = cursor or {}
        types = {column.name: column.dataType for column in reader.load().schema}
        ts_cols = {
            name
            for name, data_type in types.items()
            if isinstance(data_type, TimestampType)
        }
        candidates = [*(cursor or self._primary_key()), *types]
        partition_col = next(
            (
                c
                for c in candidates
                if c in ts_cols or isinstance(types[c], IntegralType)
            ),
            None,
        )
        if partition_col is None:
            return reader.load()
        start = cursor.get(partition_col)
        if start is not None and partition_col in ts_cols:
            start = get_jvm_class(self._spark, "java.sql.Timestamp")(start // 1000)
        lower_bound, upper_bound = self._range_of(partition_col, start)
        if lower_bound == upper_bound:
            return reader.load()
        return reader.options(
            partitionColumn=partition_col,
            lowerBound=lower_bound,
            upperBound=upper_bound,
        ).load()

    def last_id(self, column: str) -> int:
        return self._numbers(
            f"SELECT MAX({self._quote(column)}) FROM {self._quote(self._name)}"
        )[0]

    def _holds(self, target_field: StructField, source_field: StructField) -> bool:
        """Also treat timestamps with and without a time zone as compatible; many databases use one type for both."""
        type_names = {
            target_field.dataType.simpleString(),
            source_field.dataType.simpleString(),
        }
        return type_names <= _TIME_TYPES or super()._holds(target_field, source_field)

    def _create(self, schema: StructType, constraints: Constraints) -> None:
        self._execute(self._create_statement(self._name, schema, constraints))

    def _add_columns(
        self, table_schema: StructType, new_columns: Sequence[StructField]
    ) -> None:
        table = self._quote(self._name)
        self._execute(
            *[
                f"ALTER TABLE {table} ADD {self._definition(column, Constraints())}"
                for column in new_columns
            ]
        )

    def _insert(self, df: DataFrame, load_id: int) -> None:
        ledger_table = self._quote(f"{self._name}_slices")
        if not self._exists(f"{self._name}_slices"):
            self._execute(f"CREATE TABLE {ledger_table} ({_LEDGER_COLUMNS})")
        load_filter = f"writer = '{self._writer}' AND load_id = {load_id:d}"
        committed_count = self._numbers(
            f"SELECT MAX(last_row) FROM {ledger_table} WHERE {load_filter}"
        )[0]
        # Order by all columns when numbering rows so that slices are deterministic across retries.
        numbered_df = materialize(
            with_running_aggregates(
                df, [], list(map(quoted, df.columns)), {_ROW: count()}
            )
        )
        row_count = numbered_df.count()
        if committed_count >= row_count:
            return
        column_list = ", ".join(map(self._quote, df.columns))
        row_col = self._quote(_ROW)
        uuid_col = self._quote(_STAMP)
        with self._staged(numbered_df.filter(col(_ROW) > committed_count)) as staging:
            dedup_query = f"SELECT 1 FROM {staging} b WHERE b.{row_col} = a.{row_col} AND b.{uuid_col} < a.{uuid_col}"
            for first_row in range(
                committed_count + 1, row_count + 1, self._slice_rows
            ):
                last_row = min(first_row + self._slice_rows - 1, row_count)
                self._execute(
                    f"INSERT INTO {ledger_table} VALUES ('{self._writer}', {load_id:d}, {first_row}, {last_row})",
                    f"INSERT INTO {self._quote(self._name)} ({column_list}) SELECT {column_list} FROM {staging} a "
                    f"WHERE a.{row_col} BETWEEN {first_row} AND {last_row} AND NOT EXISTS ({dedup_query})",
                )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a temporary staging table and yield its quoted name.

        The table may contain duplicates if a task is retried after committing.
        """
        # Spark's built-in `uuid` is seeded, so a retried task would generate the same UUIDs.
        df = df.withColumn(_STAMP, reflect(lit("java.util.UUID"), lit("randomUUID")))
        name = f"staging_{uuid.uuid4().hex}"
        staging = self._quote(name)
        self._execute(self._create_statement(name, df.schema, _STAGING_CONSTRAINTS))
        try:
            df.write.format("jdbc").options(**self._options, dbtable=staging).mode(
                "append"
            ).save()
            yield staging
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _primary_key(self) -> list[str]:
        with self._connect() as connection:
            keys = connection.getMetaData().getPrimaryKeys(
                connection.getCatalog(), connection.getSchema(), self._name
            )
            return [keys.getString("COLUMN_NAME") for _ in iter(keys.next, False)]

    def _range_of(self, name: str, start: Any) -> tuple[str | None, str | None]:
        """Return a column's min and max as database-formatted strings, ignoring values below `start` if given."""
        column = self._quote(name)
        query = f"SELECT MIN({column}), MAX({column}) FROM {self._quote(self._name)}"
        with self._connect() as connection:
            statement = connection.prepareStatement(
                query if start is None else f"{query} WHERE {column} >= ?"
            )
            if start is not None:
                statement.setObject(1, start)
            result = statement.executeQuery()
            result.next()
            return result.getString(1), result.getString(2)

    def _create_statement(
        self, name: str, schema: StructType, constraints: Constraints
    ) -> str:
        definitions = [self._definition(column, constraints) for column in schema]
        if constraints.primary_key:
            definitions.append(
                f"PRIMARY KEY ({', '.join(map(self._quote, constraints.primary_key))})"
            )
        return f"CREATE TABLE {self._quote(name)} ({', '.join(definitions)})"

    def _definition(self, column: StructField, constraints: Constraints) -> str:
        spark_type = column.dataType.simpleString()
        dialect_type = self._dialect.getJDBCType(self._jvm_type(column))
        if column.name in constraints.text_lengths:
            sql_type = f"VARCHAR({constraints.text_lengths[column.name]})"
        elif spark_type in _MYSQL_TYPES and self._options["url"].startswith(
            "jdbc:mysql:"
        ):
            sql_type = _MYSQL_TYPES[spark_type]
        elif dialect_type.isDefined():
            sql_type = dialect_type.get().databaseTypeDefinition()
        else:
            sql_type = _SQL_TYPES.get(spark_type, spark_type.upper())
        is_required = column.name in (*constraints.primary_key, *constraints.required)
        return (
            f"{self._quote(column.name)} {sql_type}{' NOT NULL' if is_required else ''}"
        )

    def _jvm_type(self, column: StructField) -> Any:
        return get_jvm_class(
            self._spark, "org.apache.spark.sql.types.DataType"
        ).fromJson(column.dataType.json())

    def _quote(self, name: str) -> str:
        return self._dialect.quoteIdentifier(name)

    def _reader(self, name: str) -> DataFrameReader:
        return self._spark.read.format("jdbc").options(
            **self._options, dbtable=self._quote(name)
        )

    def _connect(self) -> closing:
        """Open a connection through Spark's connection factory, so the same options and JARs apply."""
        params = {**self._options, "dbtable": self._quote(self._name)}
        params = get_jvm_class(
            self._spark, "org.apache.spark.api.python.PythonUtils"
        ).toScalaMap(params)
        options = get_jvm_class(
            self._spark, "org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions"
        )(params)
        return closing(self._dialect.createConnectionFactory(options).apply(-1))

    def _exists(self, name: str) -> bool:
        with self._connect() as connection:
            tables = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), name, None
            )
            while tables.next():
                if tables.getString("TABLE_NAME") == name:
                    return True
            return False

    def _numbers(self, query: str) -> list[int]:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [
                result.getLong(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
