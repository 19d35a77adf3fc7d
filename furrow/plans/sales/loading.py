"""Jobs that load the transaction feed into the sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    lit,
    max_by,
    raise_error,
    struct,
    try_add,
    when,
)

from furrow.functions.time import build_time_range_filter
from furrow.operators.joins import filter_by_keys, lookup_join
from furrow.operators.running import count, with_running_aggregates
from furrow.plans.sales.table import (
    SALE_KEY,
    SALE_VALUES,
    SALES_CONSTRAINTS,
    SALES_TABLE,
    TRANSACTION_FEED,
    feed_to_sales,
)
from furrow.session import cached
from furrow.sinks.quarantine import reject_all
from furrow.sinks.relational import RelationalTable
from furrow.sinks.tables import KeyedTable, PartitionSpec
from furrow.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS, SCHEMAS
from furrow.streaming.job import Job, Settings
from furrow.streaming.state import OUT_OF_ORDER

_INITIAL_LOAD_ID = 0


def create_sales_table(job: Job) -> RelationalTable:
    """Return the job's sales table, creating it if it does not exist."""
    table = job.relational_table(SALES_TABLE)
    table.ensure(SCHEMAS[SALES_TABLE], SALES_CONSTRAINTS)
    return table


def start_loader(job: Job, table: RelationalTable) -> KeyedTable:
    """Start a stage that inserts the feed into `table`, and return an audit table with each record's outcome.

    The audit table is committed first, and the sales table and quarantine are populated from it. A replayed
    batch therefore keeps its original outcomes and ids, even if its rows are already in the sales table.

    When records share a primary key, the first in log order is inserted. If it is delivered after
    another has already been inserted, its outcome is out_of_order.
    """
    feed = feed_to_sales(job.stream(TRANSACTION_FEED, in_order=True))
    audit_schema = f"{feed.schema.toDDL()}, outcome string, ids_above bigint"
    audit_table = job.keyed_table(
        "transaction_outcomes",
        audit_schema,
        ["sold_at", *POSITION_COLUMNS],
        PartitionSpec.by_day("sold_at"),
    )
    quarantine = job.quarantine(TRANSACTION_FEED, reject_all(feed, lit("invalid")))
    is_inserted = col("outcome") == "inserted"

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        time_filter = build_time_range_filter(batch, "sold_at")
        prior_outcomes = audit_table.read(
            batch_id, matching=batch.select("sold_at"), where=time_filter
        )
        stored = table.read().filter(time_filter)
        new_records = filter_by_keys(
            batch, prior_outcomes.select(*POSITION_COLUMNS), "left_anti"
        )
        with cached(
            _find_conflicting_keys(
                new_records,
                stored.select(*SALE_KEY),
                prior_outcomes.filter(is_inserted),
            )
        ) as conflicts:
            outcomes = _with_outcome(new_records, conflicts)
            audit_table.upsert(
                outcomes.withColumn("ids_above", lit(table.last_id("row_id"))), batch_id
            )

        committed = audit_table.written_by(batch_id)
        table.load(
            _with_row_ids(committed.filter(is_inserted)).select(stored.columns),
            _INITIAL_LOAD_ID + 1 + batch_id,
        )
        rejected = (
            committed.filter(~is_inserted)
            .drop("ids_above")
            .withColumnRenamed("outcome", "reason")
        )
        quarantine.append(reject_all(rejected, "reason"), batch_id)

    job.for_each_in_order("load", feed, "log_offset", load_batch)
    return audit_table


def transactions_load(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Insert the transaction feed into a copy of the sales table, and return each record's outcome."""
    with Job("transactions_load", spark, data_dir, settings) as job:
        table = create_sales_table(job)
        table.load(job.table(SALES_TABLE), _INITIAL_LOAD_ID)
        audit_table = start_loader(job, table)
    return audit_table.read().select(*POSITION_COLUMNS, *SALE_KEY, "price", "outcome")


def join_feed_with_stored(sales: DataFrame, stored: DataFrame) -> DataFrame:
    """Full outer join on the primary key, with the latest feed values in `feed` and the table values in `stored`."""
    values = struct(*SALE_VALUES)
    feed_rows = sales.select(
        *SALE_KEY, values.alias("feed"), struct(*ARRIVAL_ORDER).alias("arrival")
    )
    table_rows = stored.select(*SALE_KEY, values.alias("stored"))
    return (
        feed_rows.unionByName(table_rows, allowMissingColumns=True)
        .groupBy(*SALE_KEY)
        .agg(max_by("feed", "arrival").alias("feed"), F.max("stored").alias("stored"))
    )


def merge_sales(sales: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert valid feed records into the stored rows, and return the result with each row's `merge_action`."""
    new, old = col("feed"), col("stored")
    action = (
        when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    merged = join_feed_with_stored(sales, stored).withColumn("sale", coalesce(new, old))
    return merged.select(*SALE_KEY, "sale.*", action.alias("merge_action"))


def transactions_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Upsert the feed into a copy of the sales table, so corrections overwrite rows and replays are idempotent."""
    is_valid = SALES_CONSTRAINTS.allow_row()
    with Job("transactions_upsert", spark, data_dir, settings) as job:
        sales = feed_to_sales(job.table(TRANSACTION_FEED))
        job.save_quarantine(
            TRANSACTION_FEED, reject_all(sales.filter(~is_valid), lit("invalid"))
        )
        return job.save_table(
            SALES_TABLE, merge_sales(sales.filter(is_valid), job.table(SALES_TABLE))
        )


def _find_conflicting_keys(
    sales: DataFrame, stored_keys: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Return the primary keys of valid feed records that conflict with the table or with another feed record.

    `stored_keys` holds the keys in the table, and `loaded` holds the feed records that were already inserted.
    """
    incoming_keys = sales.filter(SALES_CONSTRAINTS.allow_row()).select(
        *SALE_KEY, struct(*ARRIVAL_ORDER).alias("arrival")
    )
    loaded = loaded.select(*SALE_KEY, struct(*ARRIVAL_ORDER).alias("loaded_from"))
    return (
        incoming_keys.unionByName(
            stored_keys.withColumn("is_stored", lit(True)), allowMissingColumns=True
        )
        .unionByName(loaded, allowMissingColumns=True)
        .groupBy("sold_at", "transaction_id")
        .agg(
            F.min("arrival").alias("first_arrival"),
            (F.count("arrival") > 1).alias("is_repeated"),
            bool_or("is_stored").alias("is_stored"),
            F.min("loaded_from").alias("loaded_from"),
        )
        .filter(
            isnotnull("first_arrival")
            & (col("is_repeated") | col("is_stored") | isnotnull("loaded_from"))
        )
    )


def _with_outcome(sales: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Add each record's insert `outcome`, and deduplicate to one row per feed position."""
    outcome = (
        when(~SALES_CONSTRAINTS.allow_row(), "invalid")
        .when(struct(*ARRIVAL_ORDER) < col("loaded_from"), OUT_OF_ORDER)
        .when(isnotnull("loaded_from"), "duplicate")
        .when(col("is_stored"), "exists")
        .when(struct(*ARRIVAL_ORDER) != col("first_arrival"), "duplicate")
        .otherwise("inserted")
    )
    return (
        lookup_join(sales, conflicts, SALE_KEY, "left")
        .select(*sales.columns, outcome.alias("outcome"))
        .distinct()
    )


def _with_row_ids(sales: DataFrame) -> DataFrame:
    """Assign consecutive row ids in arrival order, starting after `ids_above`. Id overflow raises an error."""
    numbered = with_running_aggregates(sales, [], ARRIVAL_ORDER, {"row_id": count()})
    overflow_error = raise_error(lit("the sales table has run out of row ids"))
    return numbered.withColumn(
        "row_id", coalesce(try_add("ids_above", "row_id"), overflow_error)
    )
