"""Rule-based quality checks: thresholds compiled into a single projection of built-in functions, with no shuffle.

The default thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from starloom.functions.barriers import expand_struct
from starloom.llm.documents import bind, select_texts

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦▪]\s"

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be have
    der die und in den von zu das mit sich des auf für ist nicht ein
    de la le et les des en un du une que est pour qui dans par
    de la que el en y los se del las un por con no una para
    """.split())


@dataclass(frozen=True)
class Threshold:
    """A rule requiring `count`, or its ratio to the count named by `per`, to be between `low` and `high` inclusive."""

    name: str
    count: str
    per: str | None = None
    low: float = float("-inf")
    high: float = float("inf")

    def is_broken(self) -> Column:
        """Return whether the rule is violated. A ratio with a zero denominator is never a violation."""
        value = try_divide(self.count, self.per) if self.per else col(self.count)
        return coalesce(~value.between(self.low, self.high), lit(False))


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", low=50),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("too_long", "n_words", high=100_000),
    Threshold("odd_word_length", "word_chars", per="n_words", low=3, high=10),
    Threshold("many_symbols", "n_symbols", per="n_words", high=0.1),
    Threshold("few_stop_words", "n_stop_words", per="n_words", low=0.02),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", high=0.3),
    Threshold("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Threshold("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["phrase"].isin(
                get(sorted_trigrams, index - 1)["phrase"],
                get(sorted_trigrams, index + 1)["phrase"],
            )

        positions = transform(
            F.filter(sorted_trigrams, is_duplicate)["start"],
            lambda start: array(start, start + 1, start + 2),
        )
        return size(array_distinct(flatten(positions)))

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    return when(
        size(words) > 3, bind(sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts available to thresholds. Lengths are in code points; blank lines are ignored."""

    def compute_counts(words: Column, lines: Column) -> Column:
        def ends_with_ellipsis(line: Column) -> Column:
            return rtrim(line, lit(" \t\r")).endswith("...") | rtrim(
                line, lit(" \t\r")
            ).endswith("…")

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": size(regexp_extract_all(text, lit(_SYMBOL_PATTERN), 0)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_word_count(words),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return bind(
        all_words,
        lambda words: bind(all_lines, lambda lines: compute_counts(words, lines)),
    )


def apply_thresholds(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `text_counts`, violated rule names in `broken_rules`, and `kept` (no violations).

    Rows are evaluated independently, so duplicate rows and null ids each get a result. An empty text has zero counts.
    """
    violations = array_compact(
        array(*(when(rule.is_broken(), rule.name) for rule in thresholds))
    )
    counts = select_texts(docs).select(
        "doc_id", expand_struct(text_counts(col("text"), stop_words))
    )
    return counts.withColumns(
        {
            "broken_rules": violations.cast("array<string>"),
            "kept": size(violations) == 0,
        }
    )
