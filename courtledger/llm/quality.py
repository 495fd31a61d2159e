"""Threshold-based text quality rules, compiled into a single expression of built-in Spark functions.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds, and blank lines are ignored.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_overlap,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from courtledger.llm.corpus import read_table


class QualityRule(NamedTuple):
    """Requires the ``count`` metric, optionally divided by the ``per`` metric, to be within ``[least, most]``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    QualityRule("word_count", "n_words", least=50),
    QualityRule("repeat_word_ratio", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("mean_word_length", "word_chars", "n_words", least=3, most=10),
    QualityRule("symbol_ratio", "n_symbols", "n_words", most=0.1),
    QualityRule("capital_ratio", "n_capitals", "word_chars", most=0.3),
    QualityRule("letter_word_ratio", "n_letter_words", "n_words", least=0.7),
    QualityRule("stop_word_ratio", "n_stop_words", "n_words", least=0.02),
    QualityRule("dup_line_ratio", "n_dup_lines", "n_lines", most=0.5),
    QualityRule("bullet_line_ratio", "n_bullet_lines", "n_lines", most=0.9),
    QualityRule("ellipsis_line_ratio", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by this are at from have
    der die und in den von zu das mit sich des für auf im ist dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur au pas avec
    de la que el en y los se del las un por con una no su para es al lo
    """.split())

_NGRAM_SIZE = 3


def assess_quality(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of the text's ``counts``, per-rule ``measures``, ``failed`` rule names and a ``kept`` flag.

    Null text is treated as empty. A ratio with a zero denominator is null and does not fail its rule. Bounds are
    inclusive. Runs in O(n log n) time in the length of the text.
    """

    def evaluate_rules(counts: Column) -> Column:
        metrics = [_compute_rule_metric(rule, counts) for rule in rules]
        violations = [
            when(_violates_rule(rule, metric), rule.name)
            for rule, metric in zip(rules, metrics)
        ]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return struct(
            counts.alias("counts"),
            struct(
                *(metric.alias(rule.name) for rule, metric in zip(rules, metrics))
            ).alias("measures"),
            failed_rules.alias("failed"),
            (size(failed_rules) == 0).alias("kept"),
        )

    text = coalesce(text, lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(r"\S+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    return _let(
        _let(
            tokenized,
            lambda parts: _compute_text_counts(
                text, parts["words"], parts["lines"], stop_words
            ),
        ),
        evaluate_rules,
    )


def filter_by_quality(
    documents_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, keeping all columns. Rows are evaluated independently."""
    return documents_df.filter(assess_quality("text", rules)["kept"])


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_matches(values: Column, pattern: str) -> Column:
        return size(F.filter(values, lambda value: value.rlike(pattern)))

    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > _NGRAM_SIZE, _count_repeated_ngram_words(words)
        ).otherwise(0),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letter_words": count_matches(words, r"\p{L}"),
        "n_stop_words": size(
            F.filter(words, lambda word: word.isin(stop_word_variants))
        ),
        "n_lines": size(lines),
        "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦]\s"),
        "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Duplicates are found in two sorting passes. The first sorts all n-grams as a hash and start index packed into
    one long. The second sorts only the candidates that share a hash, by their text, to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _NGRAM_SIZE)
    packed = transform(
        starts,
        lambda start: shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        _find_duplicates(packed, lambda value: shiftright(value, 32)), unpack_ngram
    )
    duplicate_starts = _find_duplicates(
        candidates, lambda candidate: candidate["window"]
    )["start"]
    return size(
        array_distinct(
            flatten(
                transform(duplicate_starts, lambda i: sequence(i, i + _NGRAM_SIZE - 1))
            )
        )
    )


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose key occurs more than once. ``key`` must be the elements' leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                *(key(get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return _let(sort_array(values), keep_adjacent_duplicates)


def _compute_rule_metric(rule: QualityRule, counts: Column) -> Column:
    return try_divide(counts[rule.count], counts[rule.per] if rule.per else lit(1))


def _violates_rule(rule: QualityRule, metric: Column) -> Column:
    return (metric < lit(rule.least)) | (metric > lit(rule.most))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once. Spark would otherwise recompute it per array element."""
    return transform(array(value), body)[0]


def assess_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and report its main counts and failed rules."""
    assessed_df = read_table(spark, data_dir, "documents").select(
        "doc_id", assess_quality("text").alias("quality")
    )
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assessed_df.select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        arrays_overlap("quality.failed", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "quality.kept",
        array_join("quality.failed", ",").alias("failed_rules"),
    )
