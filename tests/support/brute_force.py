"""Row-by-row reference implementations of jobs that cannot be expressed in SQL. Each returns the expected rows."""

import json
import math
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from operator import itemgetter
from typing import Any

import numpy as np

from tests.support.plain_avro import frame
from tests.support.tables import DataFolder, Record

REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[DataFolder], Iterable[tuple]]] = {}

_EPOCH = datetime(1970, 1, 1)
_MILLISECOND = timedelta(milliseconds=1)
_MINUTE = timedelta(minutes=1)
position = itemgetter("log_partition", "log_offset")
arrival_order_key = itemgetter("log_offset", "log_partition")


def job(
    func: Callable[[DataFolder], Iterable[tuple]],
) -> Callable[[DataFolder], Iterable[tuple]]:
    REFERENCE_IMPLEMENTATIONS[func.__name__] = func
    return func


def group_by(items: Iterable, key: Callable) -> dict[Any, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def round_to_cents(price: float | None) -> Decimal | None:
    if price is None or not abs(price) < 1e8:
        return None
    return Decimal(price).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0


def _text(value: bytes | None) -> str | None:
    try:
        return None if value is None else value.decode()
    except UnicodeDecodeError:
        return None


def _from_epoch_millis(millis: int | None) -> datetime | None:
    try:
        return None if millis is None else _EPOCH + millis * _MILLISECOND
    except OverflowError:
        return None


def _to_epoch_millis(timestamp: datetime | None) -> int | None:
    return (
        None
        if timestamp is None
        else (timestamp.replace(tzinfo=None) - _EPOCH) // _MILLISECOND
    )


def _truncate_to_minute(timestamp: datetime) -> datetime:
    return timestamp.replace(second=0, microsecond=0)


def _parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _signed_int_or_none(value: Any, bits: int = 64) -> int | None:
    return (
        value
        if type(value) is int and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def _round_to_float32(number: Decimal) -> float:
    """Return the nearest 32-bit float, avoiding the double rounding caused by converting through float64."""
    approx = np.float32(number)
    candidates = [
        approx,
        np.nextafter(approx, np.float32("inf")),
        np.nextafter(approx, np.float32("-inf")),
    ]
    return float(
        min(
            candidates,
            key=lambda candidate: abs(Fraction(float(candidate)) - Fraction(number)),
        )
    )
