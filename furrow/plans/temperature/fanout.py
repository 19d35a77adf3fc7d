"""Decode the encoded readings once and fan them out to downstream topics in the formats their consumers expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from furrow.formats.avro_decode import UNDECODED_COLUMNS, decode, drop_raw_tombstones
from furrow.formats.avro_encode import encode
from furrow.functions.text import key_hex, value_hex
from furrow.functions.time import MINUTE, floor_time
from furrow.operators.changelog import latest_by_key
from furrow.operators.windows import GracePeriodWindows
from furrow.plans.temperature.readings import TEMPERATURE_TOPIC
from furrow.plans.temperature.routing import LOW_TOPIC, WARM_THRESHOLD
from furrow.plans.temperature.windows import (
    DEVICE_WINDOW_KEYS,
    MAXIMA_TOPIC,
    MAXIMUM_SCHEMA,
    PARTITION_STREAM_TIME,
    TIMED_READING_COLUMNS,
    revise_maxima,
)
from furrow.session import cached
from furrow.sinks.quarantine import filter_accepted, tag_rejected
from furrow.sinks.record_log import to_nullable_schema, empty_dataframe
from furrow.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS
from furrow.streaming.job import Job, Settings
from furrow.streaming.state import BY_WINDOW_DAY, LateRecordFilter

_READING_SCHEMA = "log_partition int, log_offset bigint, record_ts timestamp, record_key binary, temperature int"


class _CoolReadingsOutput:
    """Publishes readings below `warm_from` as framed Avro."""

    def __init__(self, job: Job, warm_from: int):
        self._schema = job.registry.schema(LOW_TOPIC)
        self._topic = job.numbered_topic(LOW_TOPIC, order=ARRIVAL_ORDER)
        self._is_cool = col("temperature") < warm_from

    def publish(self, readings: DataFrame, batch_id: int) -> None:
        self._topic.append(
            encode(readings.filter(self._is_cool), self._schema), batch_id
        )

    def read(self) -> DataFrame:
        return _format_for_display(self._topic.read())


class _WindowMaximaOutput:
    """Publishes updates to each device's maximum temperature per window as text, with the latest event time."""

    def __init__(self, job: Job, window_seconds: float, start_from: int | None):
        windows = GracePeriodWindows(PARTITION_STREAM_TIME, window_seconds)
        self._clocks = LateRecordFilter(
            job,
            TEMPERATURE_TOPIC,
            windows,
            empty_dataframe(job.spark, to_nullable_schema(_READING_SCHEMA)),
        )
        self._maxima = job.keyed_table(
            "maxima",
            f"record_key binary, {MAXIMUM_SCHEMA}",
            DEVICE_WINDOW_KEYS,
            BY_WINDOW_DAY,
        )
        self._topic = job.numbered_topic(
            MAXIMA_TOPIC, order=["record_ts", "record_key"]
        )
        self._window_start = floor_time("record_ts", window_seconds)
        self._start_from = start_from

    def publish(self, readings: DataFrame, batch_id: int) -> None:
        revise_maxima(
            self._clocks,
            self._maxima,
            self._start_from,
            readings.select(*TIMED_READING_COLUMNS),
            batch_id,
        )
        self._topic.append(self._maxima.written_by(batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return the latest published maximum for each device and window."""
        updates = self._topic.read().withColumn("window_start", self._window_start)
        return _format_for_display(
            latest_by_key(updates, DEVICE_WINDOW_KEYS, ["log_offset"])
        )


def low_temperature_wire(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    warm_from: int = WARM_THRESHOLD,
) -> DataFrame:
    """Publish the encoded readings below `warm_from` degrees as framed Avro, using the output topic's schema."""
    with Job("low_temperature_wire", spark, data_dir, settings) as job:
        _start_fanout(job, cool_output := _CoolReadingsOutput(job, warm_from))
    return cool_output.read()


def max_temperature_wire(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    window_seconds: float = MINUTE,
    start_from: int | None = 0,
) -> DataFrame:
    """Decode the readings and publish each device's maximum per window as text, dropping late readings."""
    with Job("max_temperature_wire", spark, data_dir, settings) as job:
        job.pin(window_seconds=window_seconds, start_from=start_from)
        _start_fanout(
            job, maxima_output := _WindowMaximaOutput(job, window_seconds, start_from)
        )
    return maxima_output.read()


def temperature_topic_fanout(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    *,
    warm_from: int = WARM_THRESHOLD,
    window_seconds: float = MINUTE,
    start_from: int | None = 0,
) -> DataFrame:
    """Write the topics of `low_temperature_wire` and `max_temperature_wire` in one pass over the encoded readings."""
    with Job("temperature_topic_fanout", spark, data_dir, settings) as job:
        cool_output = _CoolReadingsOutput(job, warm_from)
        maxima_output = _WindowMaximaOutput(job, window_seconds, start_from)
        job.pin(window_seconds=window_seconds, start_from=start_from)
        _start_fanout(job, cool_output, maxima_output)
    return cool_output.read().union(maxima_output.read())


def _start_fanout(
    job: Job, *outputs: _CoolReadingsOutput | _WindowMaximaOutput
) -> None:
    """Start a stage that publishes readings with a non-null key to every output and quarantines undecodable records."""

    def decode_and_tag(records: DataFrame) -> DataFrame:
        columns = [
            *POSITION_COLUMNS,
            "record_ts",
            "record_key",
            "payload.id",
            "payload.temperature",
        ]
        return tag_rejected(
            decode(records, job.registry, TEMPERATURE_TOPIC), columns, UNDECODED_COLUMNS
        )

    stream = drop_raw_tombstones(job.records(TEMPERATURE_TOPIC, in_order=True))
    quarantine = job.quarantine(TEMPERATURE_TOPIC, decode_and_tag(stream))

    def fan_out(records: DataFrame, batch_id: int) -> None:
        with cached(decode_and_tag(records)) as batch:
            quarantine.append(batch, batch_id)
            for output in outputs:
                output.publish(
                    filter_accepted(batch).filter(isnotnull("record_key")), batch_id
                )

    job.for_each_in_order("fan-out", stream, "log_offset", fan_out)


def _format_for_display(records: DataFrame) -> DataFrame:
    return records.select("topic", key_hex(), "record_ts", value_hex())
