"""Record-at-a-time reference Avro codec, written directly from the specification to verify the library."""

import io
import json
import struct
from typing import Any

from tests.support.tables import Record

_TIMESTAMP = {"type": "long", "logicalType": "timestamp-millis"}
_LOCAL_TIMESTAMP = {"type": "long", "logicalType": "local-timestamp-millis"}
_PRICE = {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}
_ALERT_TYPE = {
    "type": "enum",
    "name": "Kind",
    "symbols": ["HIGH_TEMPERATURE", "LOW_HUMIDITY"],
}
_FLOAT_STRUCT_FORMATS = {"float": "<f", "double": "<d"}


def build_record_schema(**types: Any) -> str:
    """Build an Avro record schema as JSON. Union fields whose first branch is null default to null."""
    fields = [{"name": name, "type": avro_type} for name, avro_type in types.items()]
    for field in fields:
        if isinstance(field["type"], list) and field["type"][0] == "null":
            field["default"] = None
    return json.dumps({"type": "record", "name": "Value", "fields": fields})


def build_registry_records() -> list[Record]:
    """Build schema registry entries for the generated tables, including a negative ID and one wider than 16 bits."""
    reading = {"id": "long", "temperature": "int"}
    reading_v2 = reading | {"humidity": ["null", "int"]}
    user = {"userid": "string", "regionid": "string", "gender": "string"}
    sale = {
        "transaction_id": "string",
        "product_id": "string",
        "category": "string",
        "quantity": "int",
    }
    device = {
        "id": "long",
        "serial": "string",
        "firmware": "string",
        "model": "string",
        "temperature_threshold": "int",
    }
    measures = {"temperature": "float", "humidity": "float", "soil_fertility": "float"}
    totals = {"category": "string", "total_quantity": "int", "total_revenue": "float"}
    alert = {
        "sensor_id": "string",
        "alert_type": _ALERT_TYPE,
        "timestamp": _TIMESTAMP,
        "details": "string",
    }
    entries = [
        (1, "temperature-telemetry", 1, reading),
        (2, "temperature-telemetry", 2, reading_v2),
        (
            70000,
            "temperature-telemetry",
            3,
            reading_v2 | {"read_at": ["null", _LOCAL_TIMESTAMP]},
        ),
        (
            -4,
            "sensor-telemetry",
            1,
            {"sensor_id": "string", "timestamp": _TIMESTAMP} | measures,
        ),
        (5, "sensor-alerts", 1, alert),
        (
            8,
            "sales_transactions",
            1,
            sale | {"price": "float", "timestamp": _TIMESTAMP},
        ),
        (
            9,
            "sales-summary",
            1,
            totals | {"window_start": _TIMESTAMP, "window_end": _TIMESTAMP},
        ),
        (10, "sales-exact", 1, sale | {"price": _PRICE, "timestamp": _TIMESTAMP}),
        (17, "users", 1, {"registertime": "long"} | user),
        (12, "users", 2, {"registertime": _TIMESTAMP} | user),
        (23, "devices", 1, device | {"latitude": "double", "longitude": "double"}),
    ]
    return _to_registry_records(entries)


def build_additional_registry_records() -> list[Record]:
    """Build additional schema registry entries for two output topics."""
    reading = {"id": "long", "temperature": "int"}
    threshold_fields = {"temperature_threshold": "int", "excess": "long"}
    alert = (
        reading
        | threshold_fields
        | {"alert_level": "string", "alert_timestamp": _LOCAL_TIMESTAMP}
    )
    entries = [
        (410, "temperature-telemetry-critical-temperature", 1, alert),
        (411, "temperature-telemetry-low-temperature", 1, reading),
    ]
    return _to_registry_records(entries)


def _to_registry_records(entries: list[tuple]) -> list[Record]:
    return [
        dict(
            schema_id=id_,
            subject=f"{topic}-value",
            schema_version=version,
            schema_json=build_record_schema(**types),
        )
        for id_, topic, version, types in entries
    ]


def frame(schema: Record, values: Record) -> bytes:
    fields = json.loads(schema["schema_json"])["fields"]
    body = b"".join(
        _write(field["type"], values.get(field["name"])) for field in fields
    )
    return struct.pack(">bi", 0, schema["schema_id"]) + body


def decode_framed_record(
    record: Record, registry: list[Record]
) -> tuple[str | None, Record | None, Record | None]:
    """Decode a Confluent wire-format value into (error code, writer schema's registry entry, decoded fields)."""
    value = record["record_value"]
    if value is None:
        return None, None, None
    if value[:1] not in (b"", b"\0"):
        return "bad_magic", None, None
    if len(value) < 5:
        return "short_frame", None, None
    schema = next(
        (
            entry
            for entry in registry
            if entry["schema_id"] == struct.unpack(">i", value[1:5])[0]
        ),
        None,
    )
    if schema is None:
        return "unknown_schema", None, None
    if schema["subject"] != record["topic"] + "-value":
        return "wrong_subject", None, None
    try:
        return None, schema, decode_avro_body(schema["schema_json"], value[5:])
    except ValueError:
        return "bad_body", None, None


def decode_avro_body(schema_json: str, body: bytes) -> Record:
    stream = io.BytesIO(body)
    return {
        field["name"]: _read_value(field["type"], stream)
        for field in json.loads(schema_json)["fields"]
    }


def _write(avro_type: Any, value: Any) -> bytes:
    if isinstance(avro_type, list):
        branch = (
            avro_type.index("null") if value is None else 1 - avro_type.index("null")
        )
        return _write("int", branch) + (
            b"" if value is None else _write(avro_type[branch], value)
        )
    if isinstance(avro_type, dict):
        is_enum = avro_type["type"] == "enum"
        return (
            _write("int", avro_type["symbols"].index(value))
            if is_enum
            else _write(avro_type["type"], value)
        )
    if avro_type in ("string", "bytes"):
        data = value.encode() if avro_type == "string" else value
        return _write("long", len(data)) + data
    if avro_type in _FLOAT_STRUCT_FORMATS:
        return struct.pack(_FLOAT_STRUCT_FORMATS[avro_type], value)
    if avro_type == "boolean":
        return bytes([value])
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def _read_value(avro_type: Any, stream: io.BytesIO) -> Any:
    if isinstance(avro_type, list):
        branch = _read_indexed_choice(avro_type, stream)
        return None if branch == "null" else _read_value(branch, stream)
    if isinstance(avro_type, dict):
        return (
            _read_indexed_choice(avro_type["symbols"], stream)
            if avro_type["type"] == "enum"
            else _read_value(avro_type["type"], stream)
        )
    if avro_type in ("string", "bytes"):
        data = _read_bytes(stream, _read_value("long", stream))
        return data.decode() if avro_type == "string" else data
    if avro_type in _FLOAT_STRUCT_FORMATS:
        return struct.unpack(
            _FLOAT_STRUCT_FORMATS[avro_type],
            _read_bytes(stream, struct.calcsize(_FLOAT_STRUCT_FORMATS[avro_type])),
        )[0]
    if avro_type == "boolean":
        return bool([0, 1].index(_read_bytes(stream, 1)[0]))
    zigzag = 0
    for byte_index in range(10):
        byte = _read_bytes(stream, 1)[0]
        zigzag += byte % 128 * 128**byte_index
        if byte < 128:
            if zigzag >= 2 ** (32 if avro_type == "int" else 64):
                break
            return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    raise ValueError("number beyond its type")


def _read_indexed_choice(choices: list, stream: io.BytesIO) -> Any:
    index = _read_value("long", stream)
    if not 0 <= index < len(choices):
        raise ValueError("unknown branch or symbol")
    return choices[index]


def _read_bytes(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise ValueError("bytes missing")
    return stream.read(size)
