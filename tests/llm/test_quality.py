"""Tests for quality metrics and the rule cascade, using synthetic low-quality text."""

import random

from pyspark.sql.functions import lit, raise_error

from shoppulse.llm import quality
from shoppulse.llm.quality import RULES, QualityRule, RuleProfile
from tests.llm import brute_force
from tests.llm.corpora import generate_random_words, table, generate_dedup_corpus
from tests.support import collect_sorted_rows


def test_metrics_match_brute_force(spark):
    rng = random.Random(12)
    parts = [
        "a",
        "b",
        "A",
        "#",
        "<é>",
        "😀",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x1c",
        "\xa0",
        "\x0c",
    ]
    docs = generate_dedup_corpus(seed=12)
    docs |= {
        1000 + n: "".join(rng.choices(parts, k=rng.randrange(60))) for n in range(300)
    }
    docs |= {2000 + n: "a " * n for n in range(6)}
    result_df = quality.assess_quality(table(spark, docs), rules=())
    assert collect_sorted_rows(result_df, "doc_id", *quality.METRIC_COLUMNS) == [
        (doc_id, *brute_force.compute_quality_metrics(docs[doc_id]))
        for doc_id in sorted(docs)
    ]


def test_each_rule_rejects_its_low_quality_example(spark):
    words = generate_random_words(random.Random(13), 200)
    text_by_rule = {
        None: " ".join(words[:50]),
        "too_short": " ".join(words[:49]),
        "repeated_words": " ".join(words[:30] * 2),
        "symbols": " | ".join(words),
        "word_length": " ".join(word * 6 for word in words),
        "repeated_lines": "\n".join(random.Random(13).choices(words[:30], k=200)),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(map(str, range(1000, 1200))),
    }
    docs_df = table(spark, dict(enumerate(text_by_rule.values())))
    assessed_df = quality.assess_quality(docs_df)
    assert collect_sorted_rows(assessed_df, "doc_id", "rejected_by") == list(
        enumerate(text_by_rule)
    )
    assert {rule.name for rule in RULES} == text_by_rule.keys() - {None}
    assert collect_sorted_rows(quality.filter_by_quality(docs_df)) == [
        (0, text_by_rule[None])
    ]


def test_rules_are_ordered_by_new_rejections_per_second():
    def make_profile(name: str, seconds: float, rejected: range) -> RuleProfile:
        return RuleProfile(
            QualityRule(name, lambda doc: lit(False)), seconds, frozenset(rejected)
        )

    profiles = [
        make_profile("useless", 0.5, range(0)),
        make_profile("thorough but slow", 100, range(30, 90)),
        make_profile("much like the best", 1, range(19)),
        make_profile("different", 1, range(20, 25)),
        make_profile("best", 1, range(20)),
    ]
    names = [rule.name for rule in quality.order_rules_by_efficiency(profiles)]
    assert names == [
        "best",
        "different",
        "thorough but slow",
        "useless",
        "much like the best",
    ]


def test_profiling_sample_is_bounded_and_rules_short_circuit(spark):
    docs_df = table(spark, {doc_id: "short" for doc_id in range(500)})
    (profile,) = quality.profile_rules(docs_df, RULES[:1], sample_rows=40)
    assert 0 < len(profile.rejected) <= 40

    unreachable_rule = QualityRule(
        "fails", lambda doc: raise_error(doc["text"]).isNull()
    )
    metrics_df = quality.assess_quality(docs_df, rules=())
    failed_rule = quality.first_failed_rule(
        [RULES[0], unreachable_rule], quality.stored_metric_columns()
    )
    assert collect_sorted_rows(metrics_df.select(failed_rule).distinct()) == [
        ("too_short",)
    ]
