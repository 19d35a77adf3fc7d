"""Small synthetic input tables covering nulls, ties, boundary values and malformed records."""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from typing import Any

from tests.support.plain_avro import (
    build_additional_registry_records,
    frame,
    build_registry_records,
)
from tests.support.tables import Record

_MIDNIGHT = datetime(2026, 7, 11, tzinfo=UTC)
_INT_MAX = 2**31 - 1
_EDGE_CASE_FLOATS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    -999.0,
    255.0,
    100.0,
    -100.0,
    35.0,
    30.0,
    0.0,
    -0.0,
)
_EDGE_CASE_MILLIS = (
    0,
    -1,
    1783296000,
    1783296000000000,
    2**63 - 1,
    -(2**63),
    253402300799999,
    253402300800000,
    -30610224000000,
    -30610224000001,
    -62135596800001,
)
_DEVICE_KEYS = (None, "", "07", " 7", "100", "99", "8", "9", "ñ", "😀", "￿")
_CATEGORIES = ("Seeds", "seeds ", "", "soil", "café", "café", "😀" * 100)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    rng = _RandomDataGenerator(seed)
    sales = [
        {"row_id": 5_000_000_000 + 7 * index} | _generate_sale(rng, index)
        for index in range(300)
    ]
    sales = list(
        {(sale["transaction_id"], sale["sold_at"]): sale for sale in sales}.values()
    )
    feed = [
        position | _generate_feed_record(rng, position, sales)
        for position in rng.positions(250)
    ]
    tables = {
        "sensor_telemetry": [
            position | _generate_sensor_reading(rng, position)
            for position in rng.positions(700, 260)
        ],
        "temperature_telemetry": [
            position | _generate_temperature_reading(rng)
            for position in rng.positions(350)
        ],
        "device_changes": [
            position | _generate_device_change(rng, position)
            for position in rng.positions(120, 12, 1)
        ],
        "sales_transactions": sales,
        "transaction_feed": feed + rng.sample(feed, 20) + [feed[0]] * 60,
        "user_registrations": [
            position | _generate_registration(rng)
            for position in rng.positions(250, 100)
        ],
        "title_changes": [
            position | _generate_title_change(rng) for position in rng.positions(80, 12)
        ],
        "production_changes": [
            position | _generate_production_change(rng)
            for position in rng.positions(250)
        ],
        "console_lines": _generate_console_lines(rng),
        "topic_records": _generate_topic_records(rng),
        "schema_versions": build_registry_records(),
        "schema_additions": build_additional_registry_records(),
        "consumer_offsets": [_generate_offset_commit(rng) for _ in range(90)] * 2,
    }
    for records in tables.values():
        rng.shuffle(records)
    return tables


class _RandomDataGenerator(random.Random):
    def mostly(self, typical: Any, *edge_cases: Any, share: float = 0.8) -> Any:
        return typical if self.random() < share else self.choice(edge_cases)

    def time(self, seconds_after_midnight: float) -> datetime:
        """Return a timestamp floored to 20 seconds to force ties and hit window bounds. Some are late or jittered."""
        seconds = seconds_after_midnight // 20 * 20 - self.mostly(
            0, 20, 60, 300, 360, 1800, 7200, 90000
        )
        return _MIDNIGHT + timedelta(
            seconds=seconds, microseconds=self.mostly(0, -1, 1, 999, -1000)
        )

    def positions(
        self, count: int, step_seconds: int = 4, partitions: int = 3
    ) -> list[Record]:
        """Generate partition, offset and timestamp columns around midnight. Offsets overlap across partitions."""
        offsets, positions = [2**32 - 50] * partitions, []
        for index in range(count):
            partition = self.randrange(partitions)
            offsets[partition] += self.randint(1, 3)
            record_ts = self.time((index - 0.7 * count) * step_seconds)
            positions.append(
                {
                    "log_partition": partition,
                    "log_offset": offsets[partition],
                    "record_ts": record_ts,
                }
            )
        return positions


def _generate_sensor_reading(rng: _RandomDataGenerator, position: Record) -> Record:
    sent_at = position["record_ts"]
    day = timedelta(days=1)
    sensor_id = rng.mostly(
        "hot",
        None,
        "",
        "Hot",
        "stuck",
        "b",
        "c",
        "d",
        f"rare {rng.randrange(30)}",
        share=0.35,
    )
    aligned_ts = sent_at.replace(
        minute=sent_at.minute // 15 * 15, second=0, microsecond=0
    )
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_500, UTC)
    return {
        "sensor_id": sensor_id,
        "measured_at": rng.mostly(
            aligned_ts,
            sent_at,
            None,
            before_epoch,
            sent_at + day,
            sent_at - day - timedelta.resolution,
        ),
        "temperature": (
            21.3
            if sensor_id == "stuck"
            else rng.mostly(round(rng.gauss(34, 3), 1), *_EDGE_CASE_FLOATS, share=0.88)
        ),
        "humidity": rng.mostly(round(rng.gauss(31, 5), 1), *_EDGE_CASE_FLOATS),
        "soil_fertility": (
            40.1
            if sensor_id == "stuck"
            else rng.mostly(rng.uniform(30, 90), *_EDGE_CASE_FLOATS)
        ),
    }


def _generate_temperature_reading(rng: _RandomDataGenerator) -> Record:
    in_dst_gap = datetime(2026, 10, 4, 2, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    return {
        "record_key": rng.mostly("7", *_DEVICE_KEYS, "unregistered", share=0.35),
        "is_tombstone": rng.random() < 0.1,
        "schema_version": rng.mostly(rng.randint(1, 3), None, 0, 4),
        "device_id": rng.mostly(7, None, -1, 0, 64, 2**63 - 1, -(2**63)),
        "temperature": rng.mostly(
            rng.randint(25, 45), None, -5, -2, _INT_MAX, -_INT_MAX - 1
        ),
        "humidity": rng.mostly(rng.randint(0, 99), None, -65),
        "read_at": rng.choice([None, in_dst_gap, before_epoch, datetime.max]),
    }


def _generate_device_change(rng: _RandomDataGenerator, position: Record) -> Record:
    return {
        "record_ts": position["record_ts"]
        - timedelta(days=rng.mostly(0, 3, share=0.7)),
        "record_key": rng.mostly(
            "7", *_DEVICE_KEYS, *[f"spare {rng.randrange(12)}"] * 5, share=0.3
        ),
        "is_tombstone": rng.random() < 0.15,
        "device_id": rng.mostly(7, None),
        "serial_no": rng.mostly(
            None,
            "",
            "sn1",
            f"SN{rng.randrange(25)}",
            f"SN{rng.randrange(25)}",
            share=0.4,
        ),
        "firmware": rng.mostly("v1", "V1", "v2", None),
        "model": rng.mostly("probe", "", None),
        "temperature_threshold": rng.mostly(
            35, 40, None, -_INT_MAX - 1, _INT_MAX, share=0.6
        ),
        "latitude": rng.mostly(math.nan, None, 51.5),
        "longitude": rng.mostly(4.25, None, math.inf),
    }


def _generate_sale(rng: _RandomDataGenerator, index: int) -> Record:
    cents = rng.mostly(
        rng.randrange(20000),
        0,
        -1,
        127,
        128,
        -128,
        -129,
        32768,
        16777217,
        9999999999,
        -9999999999,
    )
    return {
        "transaction_id": rng.mostly(f"tx{rng.randrange(200)}", "", "TX1", "é" * 50),
        "product_id": rng.choice(["a", "B", "b", "😀", "￿", ""]),
        "category": rng.mostly("seeds", *_CATEGORIES, share=0.5),
        "quantity": rng.mostly(rng.randint(1, 9), 0, -5, _INT_MAX, 16777217),
        "price": Decimal(cents).scaleb(-2),
        "sold_at": rng.time((max(index, 90) - 200) * 6).replace(microsecond=0),
    }


def _generate_feed_record(
    rng: _RandomDataGenerator, position: Record, sales: list[Record]
) -> Record:
    sale = rng.choice(sales)
    edge_prices = (
        None,
        math.nan,
        math.inf,
        1.005,
        0.125,
        -0.125,
        2.675,
        1e8,
        99999992.0,
        -1e-9,
    )
    record = {
        "record_ts": rng.mostly(
            position["record_ts"],
            sale["sold_at"] + timedelta(milliseconds=999),
            share=0.6,
        ),
        "transaction_id": rng.mostly(
            sale["transaction_id"], None, "é" * 51, "tx1", "tx1", "tx1"
        ),
        "product_id": rng.mostly(
            sale["product_id"], None, "p" * 51, "other", share=0.9
        ),
        "category": rng.mostly(sale["category"], None, "😀" * 101, share=0.9),
        "quantity": rng.mostly(sale["quantity"], None, 3, share=0.9),
        "price": rng.mostly(float(sale["price"]), *edge_prices),
    }
    return rng.mostly(
        record, record | {"record_ts": _MIDNIGHT, "transaction_id": "contested"}
    )


def _generate_registration(rng: _RandomDataGenerator) -> Record:
    event = {
        "registertime": rng.mostly(
            1783296000000 + rng.randrange(1000), None, *_EDGE_CASE_MILLIS
        ),
        "userid": rng.mostly(
            "User_9", None, "", "user_9", "User_9 ", "User_90", "Üser", share=0.4
        ),
        "regionid": rng.mostly("Region_1", None, "", "Region_2", share=0.5),
        "gender": rng.mostly("OTHER", None, "MALE", "male", "FEMALE ", ""),
    }
    return rng.mostly(event, {}, share=0.95)


def _generate_title_change(rng: _RandomDataGenerator) -> Record:
    return {
        "title_id": rng.mostly(3, None, 0, 1, 2, 2**63 - 1, share=0.4),
        "is_tombstone": rng.random() < 0.2,
        "title": rng.mostly(f"Title {rng.randrange(99)}", None, "", " 題名 "),
    }


def _generate_production_change(rng: _RandomDataGenerator) -> Record:
    created_at = f'"{rng.time(rng.randint(-800, 300)):%Y-%m-%d %H:%M:%S}"'
    edge_times = [
        "2026-02-30 00:00:00",
        "2026-07-11 24:00:00",
        "2026-07-11 23:59:60",
        "2026-7-11 00:00:00",
    ]
    edge_times += [
        "0000-01-01 00:00:00",
        "+12026-07-11 00:00:00",
        " 2026-07-11 00:00:00",
        "2026-07-11T00:00:00",
    ]
    edge_times += [
        "2026-07-11 00:00:00.5",
        "2026-07-11 00:00:00Z",
        "1582-10-10 00:00:00",
        "2026-10-04 02:30:00",
    ]
    edge_numbers = (
        "null",
        '"3"',
        "3.0",
        "3e0",
        "-0",
        "true",
        "[3]",
        str(2**63 - 1),
        str(2**63),
        '{"a": 1, "a": 2}',
    )
    json_fields = [
        '"uuid": ' + rng.mostly(str(rng.randrange(999)), *edge_numbers),
        '"title_id": ' + rng.mostly(rng.choice("33312"), *edge_numbers),
        '"change_type": '
        + rng.mostly(
            '"venue"', r'"venue"', r'" a\n\"b\""', '""', '"null"', "7", "null", "{}"
        ),
        '"created_at": '
        + rng.mostly(
            created_at, "null", "1783296000000", *[f'"{text}"' for text in edge_times]
        ),
        rng.choice(
            [
                '"title_id": "again"',
                '"uuid": 1',
                '"UUID": 2',
                '"old": {"uuid": 5}',
                '"change_type": null',
            ]
        ),
    ]
    text = "{" + ",\n".join(rng.sample(json_fields, rng.mostly(5, 4))) + "}"
    edge_values = [
        None,
        "",
        "null",
        "plain text",
        text[:-1],
        f"[{text}]",
        f"{text} x",
        f"{text}]",
        f"{text},{text}",
    ]
    edge_values += [
        text.replace('"', "'"),
        text[:-1] + ",}",
        text[:-1] + ', "n": NaN}',
        f" \n{text}\t",
    ]
    return {
        "record_key": rng.choice([None, "desk-1"]),
        "record_value": rng.mostly(text, *edge_values),
    }


def _generate_console_lines(rng: _RandomDataGenerator) -> list[Record]:
    edge_lines = ("", ",", ",value", "key,", "no separator", ' a ,"b,c" ', "ñ😀,é,")
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": rng.mostly(f"{rng.randrange(5)},{line_no}", *edge_lines),
        }
        for name, line_count in (("long.txt", 120), ("b.txt", 9), ("", 3))
        for line_no in range(1, line_count + 1)
    ]


def _generate_topic_records(rng: _RandomDataGenerator) -> list[Record]:
    registry, records = build_registry_records(), []
    for topic in (
        "temperature-telemetry",
        "sensor-telemetry",
        "sales_transactions",
        "users",
        "devices",
        "no/schema ñ",
    ):
        topic_schemas = [
            schema for schema in registry if schema["subject"] == f"{topic}-value"
        ] or registry[:1]
        for position in rng.positions(130, partitions=1 if topic == "devices" else 3):
            value = frame(
                rng.choice(topic_schemas),
                _generate_payload(rng, has_float_measures=topic == "sensor-telemetry"),
            )
            truncated = value[: rng.randrange(len(value))]
            corrupted = value[:5] + rng.randbytes(rng.randrange(30))
            unknown_id = b"\0\xff\xff\xff\xff" + value[5:]
            edge_values = [
                None,
                b"",
                truncated,
                truncated,
                corrupted,
                corrupted,
                value + b"more",
                b"\xff\xfe",
                unknown_id,
            ]
            edge_values += [
                frame(registry[0], {"id": 1, "temperature": temperature})
                for temperature in (2, 2**31)
            ]
            if topic == "temperature-telemetry":
                fragments = [
                    "30",
                    "30.0",
                    '"30"',
                    str(2**31),
                    '1, "temperature": -2',
                    '3, "humidity": 4',
                    "3} x",
                ]
                edge_values += [
                    f' {{"id": {2**40}, "temperature": {text}}}\n'.encode()
                    for text in fragments
                ] * 2
            client_names = (b"java", b"Java", b"", b"\xff", None)
            client_headers = [
                {"header_key": "client", "header_value": name} for name in client_names
            ]
            headers = rng.choices(
                [*client_headers, {"header_key": "Client", "header_value": b"x"}],
                k=rng.randrange(4),
            )
            record = {
                "topic": topic,
                "ts_type": 0,
                "record_key": rng.mostly(
                    b"7",
                    None,
                    b"",
                    b"\xff",
                    "ñandú".encode(),
                    rng.randbytes(9),
                    share=0.35,
                ),
                "record_value": rng.mostly(value, *edge_values, share=0.65),
                "headers": rng.mostly(headers, None),
            }
            records.append(position | record)
    return records


def _generate_payload(rng: _RandomDataGenerator, has_float_measures: bool) -> Record:
    string_fields = (
        "sensor_id",
        "transaction_id",
        "product_id",
        "userid",
        "regionid",
        "serial",
        "firmware",
        "model",
    )
    payload = {
        name: rng.mostly("text", "", " ñ ", "😀" * 40) for name in string_fields
    } | {
        "id": rng.mostly(7, -1, 2**63 - 1, -(2**63)),
        "temperature": rng.mostly(30, -_INT_MAX - 1, _INT_MAX),
        "humidity": rng.mostly(55, None),
        "temperature_threshold": 35,
        "read_at": rng.choice([None, 1791081000000, *_EDGE_CASE_MILLIS]),
        "timestamp": rng.mostly(1783296000123, *_EDGE_CASE_MILLIS),
        "registertime": rng.mostly(1791081000123, *_EDGE_CASE_MILLIS, share=0.5),
        "gender": rng.mostly("OTHER", "male", "MALE ", ""),
        "category": rng.mostly("seeds", *_CATEGORIES),
        "quantity": rng.mostly(2, -5, _INT_MAX),
        "price": rng.mostly(19.99, math.nan, -math.inf, 1.005, -0.125, 1e8),
        "latitude": rng.choice([51.5, math.nan, 5e-324]),
        "longitude": rng.choice([-0.0, math.inf]),
    }
    if has_float_measures:
        measures = ("temperature", "humidity", "soil_fertility")
        payload |= {
            name: rng.mostly(rng.uniform(25, 40), *_EDGE_CASE_FLOATS[1:])
            for name in measures
        }
    return payload


def _generate_offset_commit(rng: _RandomDataGenerator) -> Record:
    return {
        "consumer_group": rng.choice(["dashboard", "Dashboard", "archiver"]),
        "topic": rng.choice(
            [
                "users",
                "devices",
                "temperature-telemetry",
                "no/schema ñ",
                "without records",
            ]
        ),
        "log_partition": rng.randrange(3),
        "next_offset": rng.mostly(2**32 - 50 + rng.randrange(100), None, -1, 2**63 - 1),
        "committed_at": _MIDNIGHT + timedelta(minutes=rng.randrange(2)),
    }
