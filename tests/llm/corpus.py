"""Small synthetic text corpora for tests."""

import random
import re

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Disable timing checks because property tests compete for CPU with concurrent Spark tests.
slow_test_settings = settings(
    deadline=None, database=None, suppress_health_check=[HealthCheck.too_slow]
)

_SYLLABLES = "ba ke li mo nu ra se ti vo wu dan fel gor hin jas".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "Écrit écrit \u00a0 \u2003 \u0085 日本語 🙂\x00 end",
    "\n\nlines\n\n\nand\r\nbreaks \n",
    "x" * 70_000,
]

# Column names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "position",
    "count",
    "Score",
    "blocks",
    "copies",
    "order",
    "run",
    "_chunk",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate `num_words` words split into sentences and lines. The output is deterministic for a given seed."""
    rng, parts = random.Random(str(seed)), []
    for index in range(num_words):
        if rng.random() < 0.3:
            word = rng.choice(_FUNCTION_WORDS)
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        parts.append(
            word
            + (
                "."
                if index == num_words - 1
                else rng.choices([" ", ". ", ".\n"], [44, 5, 1])[0]
            )
        )
    return "".join(parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("extra").alias(name) for name in CONFLICTING_COLUMNS])
