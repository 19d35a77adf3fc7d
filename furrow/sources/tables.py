"""Input table schemas, with batch and streaming readers.

Each table is stored at `<data_dir>/<name>.parquet`, either a single file or a directory that receives new files.
"""

from pyspark.sql import DataFrame, SparkSession

from furrow.folders import Folder

# A record's position within its topic, and the arrival order of records across partitions.
POSITION_COLUMNS = ("log_partition", "log_offset")
ARRIVAL_ORDER = ("log_offset", "log_partition")

TOPIC_RECORDS = "topic_records"
SCHEMA_VERSIONS = "schema_versions"
SCHEMA_ADDITIONS = "schema_additions"

RAW_COLUMNS = (
    "topic",
    *POSITION_COLUMNS,
    "record_ts",
    "ts_type",
    "record_key",
    "record_value",
    "headers",
)

_LOG_SCHEMA = "log_partition int, log_offset bigint, record_ts timestamp"
_SALE_SCHEMA = "transaction_id string, product_id string, category string, quantity int"
_REGISTRY_ENTRY_SCHEMA = (
    "schema_id bigint, subject string, schema_version int, schema_json string"
)

SCHEMAS = {
    "sensor_telemetry": (
        f"{_LOG_SCHEMA}, sensor_id string, measured_at timestamp, temperature float, humidity float, soil_fertility float"
    ),
    "temperature_telemetry": (
        f"{_LOG_SCHEMA}, record_key string, is_tombstone boolean, schema_version int, device_id bigint, "
        "temperature int, humidity int, read_at timestamp_ntz"
    ),
    "device_changes": (
        "log_offset bigint, record_ts timestamp, record_key string, is_tombstone boolean, device_id bigint, "
        "serial_no string, firmware string, model string, temperature_threshold int, latitude double, longitude double"
    ),
    "sales_transactions": f"row_id bigint, {_SALE_SCHEMA}, price decimal(10,2), sold_at timestamp",
    "transaction_feed": f"{_LOG_SCHEMA}, {_SALE_SCHEMA}, price float",
    "user_registrations": f"{_LOG_SCHEMA}, registertime bigint, userid string, regionid string, gender string",
    "title_changes": f"{_LOG_SCHEMA}, title_id bigint, is_tombstone boolean, title string",
    "production_changes": f"{_LOG_SCHEMA}, record_key string, record_value string",
    "console_lines": "file_name string, line_no bigint, line_text string",
    "topic_records": (
        f"topic string, {_LOG_SCHEMA}, ts_type int, record_key binary, record_value binary, "
        "headers array<struct<header_key: string, header_value: binary>>"
    ),
    "schema_versions": _REGISTRY_ENTRY_SCHEMA,
    "schema_additions": _REGISTRY_ENTRY_SCHEMA,
    "consumer_offsets": (
        "consumer_group string, topic string, log_partition int, next_offset bigint, committed_at timestamp"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table declared in `SCHEMAS`."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; choose from {', '.join(SCHEMAS)}")
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table's current contents using its declared schema."""
    path = table_path(data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read schema registry entries from `schema_versions` and, if it exists, `schema_additions`."""
    entries = read_table(spark, data_dir, SCHEMA_VERSIONS)
    if Folder(spark, table_path(data_dir, SCHEMA_ADDITIONS)).exists():
        return entries.union(read_table(spark, data_dir, SCHEMA_ADDITIONS))
    return entries


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table's files, oldest first. By default, each micro-batch reads all new files."""
    path = table_path(data_dir, name)
    if Folder(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        path = path.removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
