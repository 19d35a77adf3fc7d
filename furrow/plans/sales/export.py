"""Jobs that export the sales table to a topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from furrow.formats.avro_encode import encode
from furrow.functions.money import exact_price
from furrow.functions.text import encode_utf8, decode_utf8, value_hex
from furrow.operators.transforms import TransformChain, apply_transforms
from furrow.plans.sales.table import SALE_VALUES, SALES_TABLE
from furrow.sinks.record_log import RecordLog
from furrow.sinks.topics import to_topic_records
from furrow.streaming.job import Job, Settings
from furrow.streaming.polling import TablePoller, TableReader

KEY_BY_TRANSACTION: TransformChain = (
    {"type": "value_to_key", "fields": ["transaction_id"]},
    {"type": "extract_key_field", "field": "transaction_id"},
)
WITH_FLOAT_PRICE: TransformChain = (
    *KEY_BY_TRANSACTION,
    {"type": "cast_fields", "types": {"price": "float"}},
)

COMMIT_ORDER = ("row_id",)
EXACT_TOPIC = "sales-exact"


def create_sales_poller(
    job: Job,
    read_sales: TableReader,
    cursor: Sequence[str] = COMMIT_ORDER,
    transforms: TransformChain = WITH_FLOAT_PRICE,
    topic_prefix: str = "",
) -> TablePoller:
    """Create a poller that transforms new sales and publishes them to the topic `topic_prefix + SALES_TABLE`."""
    topic_name = topic_prefix + SALES_TABLE

    def to_records(sales: DataFrame) -> DataFrame:
        records = apply_transforms(sales, transforms)
        return records.select(
            lit(topic_name).alias("topic"),
            "record_key",
            "transaction_id",
            *SALE_VALUES,
            "sold_at",
        )

    return TablePoller(
        read_sales,
        cursor,
        job.topic(topic_name, to_records(read_sales(None)).schema),
        to_records,
    )


def sales_incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    cursor: Sequence[str] = COMMIT_ORDER,
    transforms: TransformChain = WITH_FLOAT_PRICE,
    topic_prefix: str = "",
) -> DataFrame:
    """Poll the sales table for new rows and publish each once, keyed by transaction id, with a float price.

    Reads from the database in `Settings.jdbc` if configured, and otherwise from the input table. The
    default cursor captures every row. `["sold_at", "row_id"]` misses sales that commit late. `["sold_at"]`, for
    tables without an id, also misses new sales in the same second as the last exported row.
    """
    with Job("sales_incremental_ingest", spark, data_dir, settings) as job:
        poller = create_sales_poller(
            job, _create_sales_reader(job), cursor, transforms, topic_prefix
        )
        job.poll(poller.poll)
    return poller.topic.read()


def start_encoded_export(job: Job, cursor: Sequence[str] = COMMIT_ORDER) -> RecordLog:
    """Start a stage that polls sales into a framed Avro topic, keyed by transaction id and timestamped by `sold_at`."""
    schema = job.registry.schema(SALES_TABLE)
    envelope = {
        "record_ts": col("sold_at"),
        "record_key": encode_utf8("transaction_id"),
    }

    def to_records(sales: DataFrame) -> DataFrame:
        return encode(
            sales.withColumn("timestamp", col("sold_at")), schema
        ).withColumns(envelope)

    topic = job.numbered_topic(SALES_TABLE, order=COMMIT_ORDER, extra="row_id bigint")
    job.poll(TablePoller(_create_sales_reader(job), cursor, topic, to_records).poll)
    return topic


def sales_ingest_wire(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    cursor: Sequence[str] = COMMIT_ORDER,
) -> DataFrame:
    """Poll the sales table into an encoded topic, which any decoding job can read through `Settings.producers`."""
    with Job("sales_ingest_wire", spark, data_dir, settings) as job:
        topic = start_encoded_export(job, cursor)
    return topic.read().select(
        "row_id",
        "record_ts",
        decode_utf8("record_key").alias("record_key"),
        value_hex(),
    )


def sales_decimal_publish(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Publish sales as framed Avro with exact decimal prices, flagging prices that would lose precision as floats."""
    loses_precision = ~exact_price(col("price").cast("float")).eqNullSafe(col("price"))
    with Job("sales_decimal_publish", spark, data_dir, settings) as job:
        sales = job.stream(SALES_TABLE).withColumnRenamed("sold_at", "timestamp")
        records = encode(sales, job.registry.schema(EXACT_TOPIC)).select(
            lit(0).alias("log_partition"),
            col("row_id").alias("log_offset"),
            col("timestamp").alias("record_ts"),
            encode_utf8("transaction_id").alias("record_key"),
            "record_value",
            loses_precision.alias("float_would_differ"),
        )
        topic = job.publish(EXACT_TOPIC, to_topic_records(records, EXACT_TOPIC))
    key = decode_utf8("record_key").alias("record_key")
    return topic.read().select(
        col("log_offset").alias("row_id"), key, value_hex(), "float_would_differ"
    )


def _create_sales_reader(job: Job) -> TableReader:
    return (
        job.relational_table(SALES_TABLE).read
        if job.settings.jdbc
        else lambda _: job.table(SALES_TABLE)
    )
