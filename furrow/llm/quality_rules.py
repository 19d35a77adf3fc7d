"""Heuristic quality rules: a table of thresholds on ratios, compiled into one projection of built-in functions.

The metrics follow Rae et al., "Scaling Language Models" (2021). No shuffle or Python UDF is needed.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from furrow.functions.columns import any_of, let
from furrow.llm.frames import nest, unnest
from furrow.llm.words import WORD_PATTERN, or_empty, extract_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it was for on with as be by at this are from or an have not".split(),
    "de": "der die das und in den von zu mit ist im dem nicht ein eine sich des auf für als auch es".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur avec ne se".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo es como".split(),
}


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose `measure` metric, divided by the `per` metric if set, is out of bounds.

    Bounds are inclusive. The rule is skipped for texts with fewer than `from_words` words, whose ratios are unreliable.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, metrics: Column) -> Column:
        """Return whether the `metrics` struct violates the rule, using integer arithmetic; null for a null metric."""
        value = metrics[self.measure]
        divisor = metrics[self.per] if self.per else lit(1)

        def compare_to(bound: float) -> Column:
            ratio = Fraction(bound).limit_denominator(10**6)
            return value * ratio.denominator - divisor * ratio.numerator

        below_min = [] if self.least is None else [compare_to(self.least) < 0]
        above_max = [] if self.most is None else [compare_to(self.most) > 0]
        return (metrics["n_words"] >= self.from_words) & any_of(below_min + above_max)


BASE_RULES = (
    QualityRule("too_short", "n_words", least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", most=0.2),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length", "word_chars", per="n_words", least=2.5, most=12, from_words=25
    ),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.15),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.03, from_words=50),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("short_lines", "n_words", per="n_lines", least=3, from_words=50),
)


def with_rule_results(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
    language: str | None = None,
) -> DataFrame:
    """Add metrics for the full `text` (`measures`), failed rule names (`broken_rules`) and a pass flag (`kept`).

    Existing columns with those names are overwritten. A null text is treated as empty, so its metrics are all zero.
    Duplicate rows get the same result. If the column named by `language` holds a language missing from `stop_words`,
    `n_stop_words` is null and fails no rule.
    """
    is_supported = (
        lit(True)
        if language is None
        else coalesce(col(language).isin(*stop_words), lit(True))
    )
    # Emit the metrics through explode so they are computed once, however many downstream filters and columns use them.
    with_metrics = nest(
        docs,
        measures=explode(
            array(_compute_text_metrics(or_empty("text"), stop_words, is_supported))
        ),
    )
    violations = array(
        *[when(rule.is_broken(col("measures")), rule.name) for rule in rules]
    )
    evaluated = with_metrics.withColumn(
        "broken_rules", array_compact(violations.cast("array<string>"))
    )
    return unnest(
        evaluated.withColumn("kept", size("broken_rules") == 0),
        "measures",
        "broken_rules",
        "kept",
    )


def _compute_text_metrics(
    text: Column, stop_words: Mapping[str, Sequence[str]], has_stop_words: Column
) -> Column:
    stop_list = sorted(
        {
            form
            for words in stop_words.values()
            for word in words
            for form in (word, word.capitalize())
        }
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": when(
                has_stop_words, size(F.filter(words, lambda word: word.isin(stop_list)))
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any n-gram of `WINDOW_WORDS` words that occurs more than once in the text.

    Most texts have no duplicate n-grams, which a cheap hash check confirms. Only the rest need their n-grams sorted.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return any_of(
                get(sorted_ngrams, i + offset)["words"] == ngram["words"]
                for offset in (-1, 1)
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        deltas = transform(
            positions,
            lambda start, i: F.least(start - get(positions, i - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(deltas, lit(0), lambda acc, delta: acc + delta)

    def to_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    num_distinct_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(*get_ngram(start))))
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(num_distinct_hashes > size(words) - WINDOW_WORDS, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, to_struct)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
