"""Quantity and revenue totals per category and window, with different policies for late-arriving sales."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    window,
)

from furrow.formats.avro_decode import UNDECODED_COLUMNS, decode, drop_raw_tombstones
from furrow.formats.avro_encode import encode
from furrow.functions.money import exact_price, revenue, sum_or_zero
from furrow.functions.text import encode_utf8, value_hex
from furrow.functions.time import (
    DAY,
    MINUTE,
    floor_time,
    timestamp_literal,
    seconds_to_micros,
    add_seconds,
    utc_date,
)
from furrow.operators.changelog import latest_by_key
from furrow.operators.folds import ordered_fold
from furrow.operators.running import count, total, with_running_aggregates
from furrow.operators.windows import (
    WINDOW_COLUMNS,
    StreamTimeSpec,
    GracePeriodWindows,
    with_tumbling_window,
)
from furrow.plans.sales.export import start_encoded_export
from furrow.plans.sales.table import SALES_TABLE
from furrow.session import cached
from furrow.sinks.quarantine import filter_accepted, reject_all, tag_rejected
from furrow.sinks.record_log import RecordLog
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.sources.tables import read_table
from furrow.streaming.job import Job, Settings
from furrow.streaming.state import (
    BY_WINDOW_DAY,
    LateRecordFilter,
    merge_window_aggregates,
)

SUMMARY_TOPIC = "sales-summary"

_CATEGORY_STREAM_TIME = StreamTimeSpec(["category"], "row_id", "sold_at")
_GLOBAL_STREAM_TIME = StreamTimeSpec([], "row_id", "sold_at")
_GROUP_KEYS = ["category", *WINDOW_COLUMNS]
_SUMMARY_SCHEMA = "category string, window_start timestamp, window_end timestamp, total_quantity bigint, total_revenue decimal(38,2)"
_SUMMARY_RECORD_SCHEMA = f"record_key string, {_SUMMARY_SCHEMA}"


def summarise_sales(sales: DataFrame, window_seconds: float = MINUTE) -> DataFrame:
    """Aggregate a batch or stream of sales by category and tumbling window, including late sales."""
    totals = [aggregate.alias(name) for name, aggregate in _totals().items()]
    return (
        _to_partial_summaries(with_tumbling_window(sales, "sold_at", window_seconds))
        .groupBy(*_GROUP_KEYS)
        .agg(*totals)
    )


def start_summary(
    job: Job, sales: DataFrame, window_seconds: float = MINUTE
) -> KeyedTable:
    """Start a stage that publishes updated totals for a stream of sales, including late sales."""
    return _publish_revisions(job, summarise_sales(sales, window_seconds))


def sales_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
    grace_seconds: float = 0,
) -> DataFrame:
    """Publish updated totals as sales arrive, and return the latest revision per category and window.

    Stream time is tracked per category. A sale is dropped as late if its category's stream time has
    already reached the end of the sale's window plus the grace period.
    """
    with Job("sales_summary", spark, data_dir, settings) as job:
        job.pin(window_seconds=window_seconds, grace_seconds=grace_seconds)
        sales = _read_sales_stream(job)
        topic = _summary_topic(job, BY_WINDOW_DAY)
        windows = GracePeriodWindows(
            _CATEGORY_STREAM_TIME, window_seconds, [grace_seconds]
        )
        late_filter = LateRecordFilter(job, SALES_TABLE, windows, sales)

        def update_totals(batch: DataFrame, batch_id: int) -> None:
            with late_filter.on_time(batch, batch_id) as on_time_sales:
                merge_window_aggregates(
                    topic,
                    _key_by_category(_to_partial_summaries(on_time_sales)),
                    batch_id,
                    _totals(),
                )

        job.for_each_in_order("summarise", sales, "row_id", update_totals)
    return topic.read().drop("record_key")


def sales_summary_closed(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
    grace_seconds: float = 5 * MINUTE,
) -> DataFrame:
    """Publish each window's totals once, when global stream time reaches the window end plus the grace period."""
    with Job("sales_summary_closed", spark, data_dir, settings) as job:
        job.pin(window_seconds=window_seconds, grace_seconds=grace_seconds)
        sales = _read_sales_stream(job)
        topic = job.topic(f"{SUMMARY_TOPIC}-closed", _SUMMARY_RECORD_SCHEMA)
        windows = GracePeriodWindows(
            _GLOBAL_STREAM_TIME, window_seconds, [grace_seconds]
        )
        late_filter = LateRecordFilter(job, SALES_TABLE, windows, sales)
        totals = KeyedTable(
            job.state_folder("totals"), _SUMMARY_SCHEMA, _GROUP_KEYS, BY_WINDOW_DAY
        )

        def publish_closed_windows(batch: DataFrame, batch_id: int) -> None:
            with late_filter.on_time(batch, batch_id) as on_time_sales:
                merge_window_aggregates(
                    totals, _to_partial_summaries(on_time_sales), batch_id, _totals()
                )
            was_closed = col("window_end") <= add_seconds(
                late_filter.time_before(batch_id), -grace_seconds
            )
            is_closed = col("window_end") <= add_seconds(
                late_filter.time_before(batch_id + 1), -grace_seconds
            )
            is_newly_closed = is_closed & ~coalesce(was_closed, lit(False))
            topic.append(
                _key_by_category(
                    totals.read(before=batch_id + 1, where=is_newly_closed)
                ),
                batch_id,
            )

        job.for_each_in_order("summarise", sales, "row_id", publish_closed_windows)
    return topic.read().drop("record_key")


def sales_summary_live(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
    grace_seconds: float = 5 * MINUTE,
    publish_seconds: float = 0.25,
) -> DataFrame:
    """Publish updated totals once per trigger interval, using Spark's watermark to bound lateness.

    This is the cheapest summary to run continuously: it needs no ordering and evicts a window's state once the
    watermark passes it. The watermark advances only between batches, so which late sales count depends on timing.
    """
    run_seconds = settings.run_seconds if settings.follow else 0
    live_settings = replace(
        settings, follow=True, trigger_seconds=publish_seconds, run_seconds=run_seconds
    )
    with Job("sales_summary_live", spark, data_dir, live_settings) as job:
        job.pin(window_seconds=window_seconds)
        revisions = (
            job.stream(SALES_TABLE)
            .withWatermark(
                "sold_at", f"{seconds_to_micros(grace_seconds)} microseconds"
            )
            .groupBy(
                "category",
                window("sold_at", f"{seconds_to_micros(window_seconds)} microseconds"),
            )
            .agg(
                F.sum("quantity").alias("total_quantity"),
                F.sum(revenue()).alias("total_revenue"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )
        topic = _publish_revisions(job, revisions)
        if not settings.follow:
            job.catch_up()
    return topic.read().drop("record_key")


def start_encoded_summary(
    job: Job, records: DataFrame, window_seconds: float
) -> tuple[KeyedTable, RecordLog]:
    """Start a stage that aggregates raw sales records by record time. Return the exact totals and the output topic.

    Each revision is keyed by category and timestamped with its window start. Records that cannot be decoded or have
    no usable price are quarantined. Revisions that overflow the output schema's narrower types are also
    quarantined instead of wrapping around.
    """
    job.pin(window_seconds=window_seconds)
    output_schema = job.registry.schema(SUMMARY_TOPIC)
    records = decode(
        drop_raw_tombstones(records), job.registry, SALES_TABLE
    ).withColumn("price", exact_price("payload.price"))
    records = records.withColumn(
        "reason", coalesce("reason", when(isnull("price"), "unusable_price"))
    )
    sales = tag_rejected(
        records,
        ["payload.category", "payload.quantity", "price", "record_ts"],
        UNDECODED_COLUMNS,
    )
    totals = job.keyed_table(
        "sales_summary", _SUMMARY_SCHEMA, _GROUP_KEYS, BY_WINDOW_DAY
    )
    topic = job.numbered_topic(SUMMARY_TOPIC, order=["window_start", "category"])
    envelope = {"record_ts": col("window_start"), "record_key": encode_utf8("category")}
    overflow_reason = lit("value_out_of_range")
    sales_quarantine = job.quarantine(SALES_TABLE, sales)
    overflow_quarantine = job.quarantine(
        SUMMARY_TOPIC, reject_all(totals.read(before=0), overflow_reason)
    )

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            sales_quarantine.append(batch, batch_id)
            windowed = with_tumbling_window(
                filter_accepted(batch), "record_ts", window_seconds
            )
            merge_window_aggregates(
                totals, _to_partial_summaries(windowed), batch_id, _totals()
            )
        revisions = encode(totals.written_by(batch_id), output_schema)
        overflow_rows = revisions.filter(isnull("record_value")).drop("record_value")
        overflow_quarantine.append(reject_all(overflow_rows, overflow_reason), batch_id)
        topic.append(
            revisions.filter(isnotnull("record_value")).withColumns(envelope), batch_id
        )

    job.for_each_batch("summarise", sales, update_totals)
    return totals, topic


def sales_summary_wire(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
) -> DataFrame:
    """Aggregate the encoded sales topic by record time, publish encoded revisions, and return the exact totals."""
    with Job("sales_summary_wire", spark, data_dir, settings) as job:
        totals, _ = start_encoded_summary(job, job.records(SALES_TABLE), window_seconds)
    return totals.read()


def sales_topic_chain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
) -> DataFrame:
    """Export the sales table to an encoded topic, and aggregate that topic into encoded totals per window.

    Chains the stages of `sales_ingest_wire` and `sales_summary_wire`, each of which resumes independently. Returns
    the exact totals with the last value published for each, or null if the total overflows the output schema.
    """
    with Job("sales_topic_chain", spark, data_dir, settings) as job:
        totals, topic = start_encoded_summary(
            job, start_encoded_export(job).read_stream(), window_seconds
        )
    key_columns = [
        col("record_key").cast("string").alias("category"),
        col("record_ts").alias("window_start"),
    ]
    revisions = topic.read().select(*key_columns, "log_offset", value_hex())
    published = latest_by_key(revisions, ["category", "window_start"], ["log_offset"])
    encoded_totals = encode(totals.read(), job.registry.schema(SUMMARY_TOPIC))
    return encoded_totals.join(published, ["category", "window_start"], "left").select(
        *totals.schema.names,
        when(isnotnull("record_value"), col("value_hex")).alias("value_hex"),
    )


def sales_summary_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Recompute the summary from the sales table, including late sales, and overwrite the affected daily partitions.

    `first_day` and `last_day` (ISO dates, UTC, inclusive) limit the backfill to windows that start in that range.
    """
    with Job("sales_summary_backfill", spark, data_dir, settings) as job:
        sales = job.table(SALES_TABLE)
        window_start = floor_time("sold_at", window_seconds)
        if first_day:
            sales = sales.filter(
                (col("sold_at") >= timestamp_literal(first_day))
                & (window_start >= timestamp_literal(first_day))
            )
        if last_day:
            range_end = add_seconds(timestamp_literal(last_day), DAY)
            sales = sales.filter(
                (col("sold_at") < add_seconds(range_end, window_seconds))
                & (window_start < range_end)
            )
        summary = summarise_sales(sales, window_seconds).withColumn(
            "day", utc_date("window_start")
        )
        first_date = date.fromisoformat(first_day or str(date.min))
        last_date = date.fromisoformat(last_day or str(date.max))
        table = job.versioned_table("sales_summary", summary.schema, partition_by="day")
        return (
            table.replace(
                summary, covers=lambda day: str(first_date) <= day <= str(last_date)
            )
            .read()
            .drop("day")
        )


def sales_summary_revisions(
    spark: SparkSession, data_dir: str, *, window_seconds: float = MINUTE
) -> DataFrame:
    """Return the full revision history of `sales_summary`: the running window totals after each accepted sale."""
    sales = read_table(spark, data_dir, SALES_TABLE)
    windows = GracePeriodWindows(_CATEGORY_STREAM_TIME, window_seconds)
    on_time_sales = _to_partial_summaries(
        windows.judge(sales).filter(~windows.is_late())
    )
    running_aggs = {
        "revision": count(),
        "total_quantity": total("total_quantity"),
        "total_revenue": total("total_revenue"),
    }
    group_keys = ["category", "window_start"]
    revisions = with_running_aggregates(
        on_time_sales,
        group_keys,
        ["row_id"],
        running_aggs,
        sample_from=with_tumbling_window(sales, "sold_at", window_seconds),
    )
    return revisions.select("row_id", *group_keys, *running_aggs)


def late_sales_loss(
    spark: SparkSession,
    data_dir: str,
    *,
    window_seconds: float = MINUTE,
    grace_seconds: float = 0,
) -> DataFrame:
    """Report the late sales that `sales_summary` drops per day and category, to identify days that need a backfill."""
    windows = GracePeriodWindows(_CATEGORY_STREAM_TIME, window_seconds, [grace_seconds])
    sales = windows.judge(read_table(spark, data_dir, SALES_TABLE))
    return sales.groupBy(utc_date("sold_at").alias("sale_date"), "category").agg(
        F.count("*").alias("sale_count"),
        count_if(windows.is_late()).alias("late_sales"),
        F.sum(revenue()).alias("total_revenue"),
        sum_or_zero(when(windows.is_late(), revenue())).alias("late_revenue"),
    )


def sales_float_drift(
    spark: SparkSession, data_dir: str, *, window_seconds: float = MINUTE
) -> DataFrame:
    """Sum revenue as 32-bit floats in arrival order, and return it with the exact total for comparison."""
    return ordered_fold(
        with_tumbling_window(
            read_table(spark, data_dir, SALES_TABLE), "sold_at", window_seconds
        ),
        keys=["category", "window_start"],
        order=["row_id"],
        value=col("price").cast("float") * col("quantity").cast("float"),
        initial=lit(0).cast("float"),
        step=lambda acc, amount: acc + amount,
        name="float_revenue",
        sums={"sale_count": lit(1), "exact_revenue": revenue()},
    )


def _read_sales_stream(job: Job) -> DataFrame:
    return job.stream(SALES_TABLE, in_order=True).select(
        "row_id", "category", "quantity", "price", "sold_at"
    )


def _to_partial_summaries(sales: DataFrame) -> DataFrame:
    """Convert each sale to a single-row partial aggregate."""
    return sales.withColumns(
        {"total_quantity": col("quantity").cast("long"), "total_revenue": revenue()}
    )


def _totals() -> dict[str, Column]:
    return {name: F.sum(name) for name in ("total_quantity", "total_revenue")}


def _key_by_category(summary: DataFrame) -> DataFrame:
    return summary.withColumn("record_key", col("category"))


def _summary_topic(job: Job, partition_spec: PartitionSpec | None = None) -> KeyedTable:
    return job.revised_topic(
        SUMMARY_TOPIC,
        _SUMMARY_RECORD_SCHEMA,
        ["record_key", *_GROUP_KEYS],
        partition_spec,
    )


def _publish_revisions(job: Job, summary: DataFrame) -> KeyedTable:
    topic = _summary_topic(job)
    job.for_each_update("summarise", _key_by_category(summary), topic.upsert)
    return topic
