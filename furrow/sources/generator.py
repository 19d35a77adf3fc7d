"""Deterministic synthetic data generation from per-column rules.

Random values are derived from a hash of the seed, column name and row number, so the output does not
depend on partitioning or task retries.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    substring,
    timestamp_millis,
    xxhash64,
)

from furrow.formats.schemas import Field

_PATTERN_TOKEN = re.compile(
    r"(?:\[(?P<set>[^]^\\]+)]|\\(?P<escaped>\W)|(?P<plain>[^][\\{}()|*+?.^$]))(?:\{(?P<times>\d+)})?"
)


@dataclass(frozen=True)
class Range:
    """Generates uniformly distributed values from `low` (inclusive) to `high` (exclusive)."""

    low: float
    high: float
    type: str = "double"

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(f"the range from {self.low} to {self.high} is empty")

    def value(self, seq: Column, draw: Column) -> Column:
        if self.type in ("int", "bigint"):
            return (pmod(draw, lit(int(self.high - self.low))) + int(self.low)).cast(
                self.type
            )
        fraction = shiftrightunsigned(draw, 11) / 2.0**53
        dtype = np.float32 if self.type == "float" else np.float64
        max_value = float(np.nextafter(dtype(self.high), dtype(self.low)))
        return least(fraction * (self.high - self.low) + self.low, lit(max_value)).cast(
            self.type
        )


@dataclass(frozen=True)
class Options:
    """Samples uniformly from the given values."""

    values: Sequence[Any]
    type: str = "string"

    def value(self, seq: Column, draw: Column) -> Column:
        choices = array(*[lit(value).cast(self.type) for value in self.values])
        return get(choices, pmod(draw, lit(len(self.values))).cast("int"))


@dataclass(frozen=True)
class Pattern:
    """Generates strings matching a regex of literals, character classes (`[A-Z0-9]`) and fixed quantifiers (`{8}`)."""

    pattern: str

    def value(self, seq: Column, draw: Column) -> Column:
        tokens = list(_PATTERN_TOKEN.finditer(self.pattern))
        if "".join(token[0] for token in tokens) != self.pattern:
            raise ValueError(
                f"pattern {self.pattern!r} may only use characters, sets and fixed counts"
            )
        alphabets = [
            (
                _expand_character_set(token["set"])
                if token["set"]
                else token["escaped"] or token["plain"]
            )
            for token in tokens
            for _ in range(int(token["times"] or 1))
        ]
        draws = [xxhash64(draw, lit(index)) for index in range(len(alphabets))]
        return concat(*map(_pick_character, alphabets, draws))


@dataclass(frozen=True)
class Iteration:
    """Counts from `start` by `step`, wrapping around after `last` if set. Timestamps use epoch milliseconds."""

    start: int
    step: int = 1
    last: int | None = None
    type: str = "bigint"

    def value(self, seq: Column, draw: Column) -> Column:
        steps = (
            seq
            if self.last is None
            else seq % ((self.last - self.start) // self.step + 1)
        )
        counter = steps * self.step + self.start
        return (
            timestamp_millis(counter)
            if self.type == "timestamp"
            else counter.cast(self.type)
        )


Rule = Range | Options | Pattern | Iteration
_RULE_KINDS = {
    "range": Range,
    "options": Options,
    "pattern": Pattern,
    "iteration": Iteration,
}


def generate(
    spark: SparkSession,
    rules: Mapping[str, Rule | Mapping[str, Any]],
    num_rows: int,
    seed: int,
    key_field: str,
) -> DataFrame:
    """Generate `num_rows` rows with `seq` (0-based), `record_key` (the key field as a string) and a column per rule.

    A rule may also be given as a config mapping, such as `{"rule": "range", "low": 0, "high": 80}`.
    """
    seq = col("seq")
    draws = {name: xxhash64(lit(seed), lit(name), seq) for name in rules}
    columns = {
        name: _as_rule(rule).value(seq, draws[name]) for name, rule in rules.items()
    }
    df = spark.range(num_rows).toDF("seq").withColumns(columns)
    return df.select("seq", col(key_field).cast("string").alias("record_key"), *rules)


def rules_from_schema(schema_json: str) -> dict[str, Rule]:
    """Build rules from an Avro schema whose field types are annotated with `arg.properties`."""
    rules = {}
    for field_spec in json.loads(schema_json)["fields"]:
        field = Field.parse(field_spec)
        match field_spec["type"]:
            case {"arg.properties": {"regex": pattern}}:
                rules[field.name] = Pattern(pattern)
            case {"arg.properties": {"options": values}}:
                rules[field.name] = Options(tuple(values), field.stored_type)
            case {"arg.properties": {"range": {"min": low, "max": high}}}:
                rules[field.name] = Range(low, high, field.stored_type)
            case {"arg.properties": {"iteration": {"start": start} as iteration}}:
                column_type = (
                    "timestamp"
                    if field.logical == "timestamp-millis"
                    else field.stored_type
                )
                rules[field.name] = Iteration(
                    start, iteration.get("step", 1), iteration.get("max"), column_type
                )
            case _:
                raise ValueError(
                    f"field {field.name!r} has no regex, options, range or iteration"
                )
    return rules


def _as_rule(rule: Rule | Mapping[str, Any]) -> Rule:
    if not isinstance(rule, Mapping):
        return rule
    kwargs = dict(rule)
    kind = kwargs.pop("rule", None)
    if kind not in _RULE_KINDS:
        raise ValueError(f"unknown rule {kind!r}; choose from {', '.join(_RULE_KINDS)}")
    return _RULE_KINDS[kind](**kwargs)


def _expand_character_set(character_set: str) -> str:
    return re.sub(
        r"(.)-(.)",
        lambda match: "".join(map(chr, range(ord(match[1]), ord(match[2]) + 1))),
        character_set,
    )


def _pick_character(alphabet: str, draw: Column) -> Column:
    if len(alphabet) == 1:
        return lit(alphabet)
    return substring(lit(alphabet), pmod(draw, lit(len(alphabet))).cast("int") + 1, 1)
