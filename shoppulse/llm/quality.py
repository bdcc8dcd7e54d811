"""Filter out low-quality documents with a short-circuiting cascade of rules.

A document is rejected by the first rule it fails, and later rules are not evaluated for it. Rules
are ordered greedily on a sample: the rule that rejects the most remaining documents per second runs
next (Babu et al., "Adaptive ordering of pipelined stream filters", 2004). The order affects cost,
never which documents are kept. Rules are column expressions, so no Python runs on the executors.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shoppulse.llm.documents import (
    NON_WHITESPACE_PATTERN,
    evaluate_once,
    null_to_empty,
    split_words,
)
from shoppulse.plans.lineage import cached

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_ROWS = 1000

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Lower bound on a rule's cost: job timings are too noisy to distinguish cheaper rules.
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class QualityRule:
    """A named rule. ``rejects`` builds its predicate from ``text`` and :data:`METRIC_COLUMNS`."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's runtime on the sample and the ids of the sampled rows it rejected."""

    rule: QualityRule
    seconds: float
    rejected: frozenset[int]


BASE_RULES = (
    QualityRule("too_short", lambda doc: doc["n_words"] < 50),
    QualityRule(
        "repeated_words", lambda doc: 100 * doc["n_repeat_words"] > 50 * doc["n_words"]
    ),
)

RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda doc: 100 * doc["n_symbols"] > 30 * doc["n_words"]),
    QualityRule(
        "word_length",
        lambda doc: ~doc["word_chars"].between(2 * doc["n_words"], 20 * doc["n_words"]),
    ),
    QualityRule(
        "repeated_lines",
        lambda doc: doc["n_dup_lines"] > 0.75 * size(_non_blank_lines(doc["text"])),
    ),
    QualityRule(
        "shouting", lambda doc: 2 * _count(doc["text"], r"\p{Lu}") > doc["word_chars"]
    ),
    QualityRule(
        "few_letters",
        lambda doc: 2 * _count(doc["text"], r"[^\p{L}\p{M}\s]") > doc["word_chars"],
    ),
)


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows whose ``text`` passes every rule, unchanged.

    A metric is computed only for documents that reach a rule that needs it. Rows are evaluated
    independently, so ids may be null or duplicated. Null text is treated as an empty string.
    """
    ordered_rules = order_rules_by_efficiency(profile_rules(docs, rules, sample_rows))
    text = null_to_empty("text")
    return docs.filter(
        evaluate_once(
            split_words(text),
            lambda words: first_failed_rule(
                ordered_rules, _build_metric_columns(text, words)
            ),
        ).isNull()
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add or replace the :data:`METRIC_COLUMNS`, ``kept`` and ``rejected_by``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by three-word windows that occur more than once in the text. All metrics
    are zero for null or empty text. If a row fails several rules, ``rejected_by`` names the first
    in this run's order.
    """
    ordered_rules = order_rules_by_efficiency(profile_rules(docs, rules, sample_rows))
    text = null_to_empty("text")

    def build_metrics_struct(words: Column) -> Column:
        doc = _build_metric_columns(text, words)
        return struct(*(doc[name].alias(name) for name in METRIC_COLUMNS))

    # Use a generator so the metrics are computed only once, however they are used downstream.
    metrics = inline(transform(array(split_words(text)), build_metrics_struct))
    rejected_by = first_failed_rule(ordered_rules, stored_metric_columns())
    return (
        docs.drop(*METRIC_COLUMNS)
        .select("*", metrics)
        .withColumn("rejected_by", rejected_by)
        .withColumn("kept", col("rejected_by").isNull())
    )


def stored_metric_columns() -> dict[str, Column]:
    """Return the column mapping for evaluating rules on the output of :func:`assess_quality`."""
    return {"text": null_to_empty("text")} | {
        name: col(name) for name in METRIC_COLUMNS
    }


def first_failed_rule(
    rules: Sequence[QualityRule], doc: Mapping[str, Column]
) -> Column:
    """Return the name of the first rule a document fails, or null. Later rules are skipped."""
    failures = (when(rule.rejects(doc), rule.name) for rule in rules)
    return coalesce(*failures, lit(None).cast("string"))


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> list[RuleProfile]:
    """Run and time each rule separately on a random sample of at most ``sample_rows`` documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = (
        docs.select(null_to_empty("text").alias("text"))
        .sample(fraction, seed=0)
        .limit(sample_rows)
        .withColumn("row", monotonically_increasing_id())
    )

    def profile_rule(rule: QualityRule, overhead: float = 0.0) -> RuleProfile:
        text = col("text")
        is_rejected = evaluate_once(
            split_words(text),
            lambda words: rule.rejects(_build_metric_columns(text, words)),
        )
        rejected = sample.filter(is_rejected).select("row")
        start_time = time.perf_counter()
        rejected_ids = frozenset(row_id for (row_id,) in rejected.collect())
        return RuleProfile(
            rule,
            max(time.perf_counter() - start_time - overhead, _MIN_SECONDS),
            rejected_ids,
        )

    with cached(sample):
        # Measure the overhead all rules share: job startup and word splitting. Run 1 is a warm-up.
        noop_rule = QualityRule("idle", lambda doc: doc["n_words"] < 0)
        overhead = min(profile_rule(noop_rule).seconds for _ in range(2))
        return [profile_rule(rule, overhead) for rule in rules]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[QualityRule]:
    """Order rules by rejections per second, counting only rows that pass the earlier rules."""
    remaining, rejected_ids, ordered_rules = list(profiles), frozenset(), []
    while remaining:
        best = max(
            remaining,
            key=lambda p: (len(p.rejected - rejected_ids) / p.seconds, -p.seconds),
        )
        remaining.remove(best)
        rejected_ids |= best.rejected
        ordered_rules.append(best.rule)
    return ordered_rules


def _build_metric_columns(text: Column, words: Column) -> dict[str, Column]:
    counts = (
        size(words),
        length(concat_ws("", words)),
        _count(text, _SYMBOL_PATTERN),
        evaluate_once(
            _non_blank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        _count_repeated_words(words),
    )
    return {"text": text} | {
        name: n.cast("bigint") for name, n in zip(METRIC_COLUMNS, counts)
    }


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are first sorted by hash, which is cheap. Only those that share a hash are then sorted
    by their words.
    """

    def window_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*window_at(start)).cast("bigint"), 32) + start

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *window_at(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    candidates = _find_duplicates_by_key(
        transform(starts, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_window), lambda x: x["words"]
    )
    covered_positions = transform(
        duplicates["start"], lambda start: sequence(start, start + _REPEAT_WINDOW - 1)
    )
    count = size(array_distinct(flatten(covered_positions)))
    return when(size(words) > _REPEAT_WINDOW, count).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose ``key`` occurs more than once.

    Sorting ``values`` must also order them by ``key``, as only adjacent elements are compared.
    """

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        def has_adjacent_duplicate(value: Column, index: Column) -> Column:
            prev_value = get(sorted_values, index - 1)
            next_value = get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, has_adjacent_duplicate)

    return evaluate_once(sort_array(values), keep_adjacent_duplicates)
