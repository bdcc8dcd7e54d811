"""Tests for fuzzy line deduplication, using synthetic lines."""

import random
import time
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, md5, repeat
from xxhash import xxh64_intdigest

from shoppulse.llm import line_dedup
from shoppulse.llm.edit_bounds import (
    last_utf8_bytes,
    pack_letter_counts,
    count_unmatched_letters,
)
from shoppulse.llm.line_dedup import (
    LineSimilarity,
    edit_distance_upper_bound,
    drop_repeated_lines,
    normalise_line,
    compute_line_fingerprints,
    count_missing_segments,
    remove_repeated_lines,
    is_within_edit_distance,
)
from shoppulse.llm.line_keys import build_edit_distance_buckets
from shoppulse.llm.linking import linked_groups, with_both
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, generate_random_words, table
from tests.recording import recording
from tests.support import create_df, collect_sorted_rows

# The seed used by Spark's xxhash64.
SEED = 42


def simhash(words: list[str]) -> int:
    hashes = [xxh64_intdigest(word.encode(), SEED) for word in set(words)]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def expected_deduplicated_texts(docs: brute_force.Docs) -> list[tuple]:
    lines = {
        (d, n): line
        for d, text in docs.items()
        for n, line in enumerate(text.split("\n"))
    }
    words = {
        pos: regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())
        for pos, line in lines.items()
    }
    nonempty_positions = [pos for pos, line_words in words.items() if line_words]

    def is_near_duplicate(a, b) -> bool:
        left = " ".join(words[a])
        right = " ".join(words[b])
        return 5 * brute_force.edit_distance(left, right) <= max(len(left), len(right))

    edges = [
        pair for pair in combinations(nonempty_positions, 2) if is_near_duplicate(*pair)
    ]
    roots = brute_force.connected_components(lines, edges)
    return [
        (
            d,
            "\n".join(
                line for pos, line in lines.items() if pos[0] == d and roots[pos] == pos
            ),
        )
        for d in sorted(docs)
    ]


def get_candidate_pairs(spark, lines: list[str]) -> set[tuple[int, int]]:
    rows = [(line_id, line, len(line)) for line_id, line in enumerate(lines)]
    normalised_df = create_df(spark, "id bigint, line string, length int", rows)
    max_edits = LineSimilarity().allowed_edits(col("length"), col("length"))
    return {
        pair
        for entries_df in build_edit_distance_buckets(normalised_df, max_edits)
        for _, line_ids in entries_df.groupBy("bucket").agg(collect_set("id")).collect()
        for pair in combinations(sorted(line_ids), 2)
    }


@pytest.mark.parametrize(
    "similarity", [LineSimilarity(), LineSimilarity(blocks=9, max_distance=8)]
)
def test_matches_brute_force(spark, similarity):
    rng = random.Random(1)
    originals = [generate_random_words(rng, count) for count in (1, 4, 8, 8, 15, 25)]

    def generate_line() -> str:
        words = apply_random_edits(rng, rng.choice(originals), rng.choice([0, 1]))
        text = rng.choice([" ", ", "]).join(words[:: rng.choice([1, 1, 1, -1])])
        return rng.choice(
            [text, text, text.title() + "!\r", f"{text} {text[:9]}", "", "* * *"]
        )

    docs = {
        doc_id: "\n".join(generate_line() for _ in range(5))
        for doc_id in range(12, -12, -1)
    }
    result_df = remove_repeated_lines(table(spark, docs), similarity)
    assert collect_sorted_rows(
        result_df, "doc_id", "text"
    ) == expected_deduplicated_texts(docs)


def test_finds_near_duplicates_across_lengths_and_edit_types(spark):
    rng = random.Random(4)

    def add_typos(line: str, num_typos: int) -> str:
        # Simulate typos with random deletions, substitutions and insertions.
        for pos in sorted(rng.sample(range(len(line)), num_typos), reverse=True):
            line = line[:pos] + rng.choice(["", "x", "x" + line[pos]]) + line[pos + 1 :]
        return " ".join(line.split())

    edit_fns = [
        lambda words: add_typos(" ".join(words), 1),
        lambda words: add_typos(
            " ".join(words), len(words) // 3 if len(words) > 2 else 2
        ),
        lambda words: " ".join(apply_random_edits(rng, words, 1)),
        lambda words: " ".join(apply_random_edits(rng, words, len(words) // 6)),
        lambda words: " ".join(generate_random_words(rng, len(words) // 5) + words),
    ]
    cases = [
        (generate_random_words(rng, count), edit)
        for count in (2, 5, 10, 20, 50) * 6
        for edit in edit_fns
    ]
    docs = {
        n: f"{' '.join(words)}\n{edit(words)}" for n, (words, edit) in enumerate(cases)
    }
    expected = [
        row
        for doc_id, text in docs.items()
        for row in expected_deduplicated_texts({doc_id: text})
    ]
    assert 100 < sum("\n" not in text for _, text in expected) < len(docs)
    assert (
        collect_sorted_rows(remove_repeated_lines(table(spark, docs)), "doc_id", "text")
        == expected
    )


@pytest.mark.parametrize("similarity", [LineSimilarity(), LineSimilarity(6, 3)])
def test_fingerprints_within_max_distance_share_a_bucket_key(similarity):
    masks = similarity.masks
    for bits in combinations(range(64), similarity.max_distance):
        difference = sum(1 << bit for bit in bits)
        assert not all(difference & mask for mask in masks)


def test_normalise_line_collapses_separators_to_single_space(spark):
    rng = random.Random(14)
    lines = [
        "".join(rng.choices("aZ7É語\u0301😀  ,-\t\r\xa0", k=n % 12))
        for n in range(2000)
    ]
    lines_df = create_df(spark, "n int, line string", list(enumerate(lines)))
    assert collect_sorted_rows(
        lines_df.select("n", normalise_line("line").alias("words"))
    ) == [
        (n, " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())))
        for n, line in enumerate(lines)
    ]


def test_is_within_edit_distance_matches_levenshtein(spark):
    rng = random.Random(2)

    def generate_words() -> list[str]:
        return rng.choices(["a", "ab", "é", "bab"], k=rng.randint(1, 6))

    rows = [
        (pair_id, generate_words(), generate_words(), rng.randrange(7))
        for pair_id in range(1500)
    ]
    pairs_df = spark.createDataFrame(
        rows, "n int, a array<string>, b array<string>, allowed int"
    )
    result_df = pairs_df.select(
        "n", is_within_edit_distance(col("a"), col("b"), col("allowed"))
    )
    assert collect_sorted_rows(result_df) == [
        (pair_id, brute_force.edit_distance(" ".join(a), " ".join(b)) <= max_edits)
        for pair_id, a, b, max_edits in rows
    ]


def test_segment_filter_has_no_false_negatives(spark):
    rng = random.Random(5)
    originals = [generate_random_words(rng, rng.randint(4, 12)) for _ in range(300)]
    line_pairs = [
        (" ".join(words), " ".join(apply_random_edits(rng, words, 1)))
        for words in originals
    ]
    rows = [(a, b, brute_force.edit_distance(a, b)) for a, b in line_pairs] + [
        ("a" * 20, "b" * 20, 4)
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string, allowed int")
    missing_segments = count_missing_segments(col("a"), col("b"), col("allowed"))
    assert (
        collect_sorted_rows(pairs_df.filter(missing_segments > col("allowed")))
        == rows[-1:]
    )


def test_lower_bounds_never_exceed_edit_distance(spark):
    rng = random.Random(12)
    parts = [*"abz 07éũ語😀", "a" * 17, "é" * 31]

    def generate_pair() -> tuple[str, str]:
        original = rng.choices(parts, k=rng.randint(0, 25))
        edited = (
            rng.choice([part] * 9 + ["", rng.choice(parts), f"{part}b"])
            for part in original
        )
        return "".join(original), "".join(edited)

    rows = [
        (a, b, brute_force.edit_distance(a, b))
        for a, b in (generate_pair() for _ in range(400))
    ]
    over_limit_row = ("aé" * 6, "b語" * 6, 3)
    pairs_df = spark.createDataFrame(
        [*rows, over_limit_row], "a string, b string, edits int"
    )
    a = col("a")
    b = col("b")
    edits = col("edits")
    unmatched_letters = count_unmatched_letters(
        pack_letter_counts(a), pack_letter_counts(b)
    )
    missing_segments = count_missing_segments(
        last_utf8_bytes(a), last_utf8_bytes(b), edits
    )
    assert collect_sorted_rows(
        pairs_df.filter(
            unmatched_letters + F.abs(F.length(a) - F.length(b)) > 2 * edits
        )
    ) == [over_limit_row]
    assert collect_sorted_rows(pairs_df.filter(missing_segments > edits)) == [
        over_limit_row
    ]


def test_upper_bound_never_underestimates_edit_distance(spark):
    rng = random.Random(9)

    def generate_line() -> str:
        return " ".join(
            rng.choices(["abab" * 4, "é", "日本語" * 5, "b"], k=rng.randint(0, 9))
        )

    rows = [(generate_line(), generate_line(), rng.randrange(40)) for _ in range(500)]
    pairs_df = spark.createDataFrame(rows, "a string, b string, reach int")
    bounds = collect_sorted_rows(
        pairs_df.select(
            "a", "b", edit_distance_upper_bound(col("a"), col("b"), col("reach"))
        )
    )
    assert [
        (a, b) for a, b, bound in bounds if bound < brute_force.edit_distance(a, b)
    ] == []


def test_upper_bound_accepts_near_duplicates_with_inserted_and_edited_words(spark):
    rng = random.Random(10)
    originals = [
        [f"{word}é" for word in generate_random_words(rng, 100)] for _ in range(50)
    ]
    rows = [
        (
            " ".join(words),
            " ".join(generate_random_words(rng, 8) + apply_random_edits(rng, words, 6)),
        )
        for words in originals
    ]
    pairs_df = spark.createDataFrame(rows, "a string, b string")
    max_edits = LineSimilarity().allowed_edits(F.length("a"), F.length("b"))
    assert (
        pairs_df.filter(
            edit_distance_upper_bound(col("a"), col("b"), max_edits) <= max_edits
        ).count()
        == 50
    )


def test_drops_emptied_documents_and_updates_n_chars(spark):
    rows = [
        (1, "Accept cookies\n\nFirst story\nfirst  STORY.", 41),
        (2, "accept cookies!\n \n", 18),
        (3, "Accept cookies\n***", 18),
        (4, None, None),
        (5, "", 7),
    ]
    docs_df = create_df(spark, "doc_id bigint, text string, n_chars bigint", rows)
    assert collect_sorted_rows(drop_repeated_lines(docs_df)) == [
        (1, "Accept cookies\n\nFirst story", 27),
        (3, "***", 3),
        (4, None, None),
        (5, "", 7),
    ]


def test_finds_near_duplicate_of_line_fingerprinted_in_chunks(spark):
    words = generate_random_words(random.Random(3), 40_000)
    docs = {
        1: " ".join(words),
        2: ", ".join([*words[:-1], "changed"]),
        3: " ".join(words[:9000]),
    }
    result_df = remove_repeated_lines(table(spark, docs))
    assert collect_sorted_rows(result_df, "doc_id", "n_removed_lines") == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_fingerprint_matches_reference_simhash_across_lengths(spark):
    lines = {
        count: [f"w{n}" for n in range(count)] for count in (3, 16_384, 16_385, 40_000)
    }
    fingerprints_df = compute_line_fingerprints(
        table(spark, {n: " ".join(words) for n, words in lines.items()})
    )
    assert {
        row.place.doc_id: row.simhash % 2**64 for row in fingerprints_df.collect()
    } == {count: simhash(words) for count, words in lines.items()}


def test_dissimilar_short_line_candidates_are_not_materialised_as_pairs(
    spark, tmp_path
):
    rng = random.Random(6)
    words = generate_random_words(rng, 16)
    # The fingerprint ignores word order, so all these lines share a bucket.
    docs = {doc_id: " ".join(rng.sample(words, len(words))) for doc_id in range(900)}
    docs |= {
        1000 + doc_id: f"{docs[doc_id]} {words[0]}" for doc_id in range(0, 900, 100)
    }
    with recording(spark, tmp_path / "events") as metrics:
        retained_ids = collect_sorted_rows(
            drop_repeated_lines(table(spark, docs)), "doc_id"
        )
    assert retained_ids == [(doc_id,) for doc_id in range(900)]
    assert metrics.written < 900 * 899 // 2


def test_false_positive_pairs_are_pruned_before_fetching_lines(spark, monkeypatch):
    rng, pair_counts = random.Random(11), []
    # With such a small alphabet, most lines share a bucket or two with unrelated lines.
    lines = ["".join(rng.choices("abcd", k=30)) for _ in range(120)]
    docs = dict(enumerate(lines + [f"{line}x" for line in lines[:10]]))

    def with_both_spy(pairs_df, values_df):
        pair_counts.append(pairs_df.count())
        return with_both(pairs_df, values_df)

    monkeypatch.setattr(line_dedup, "with_both", with_both_spy)
    assert collect_sorted_rows(
        remove_repeated_lines(table(spark, docs)), "doc_id", "text"
    ) == expected_deduplicated_texts(docs)
    assert sum(pair_counts) < len(get_candidate_pairs(spark, lines)) // 3


def test_false_positives_are_pruned_from_buckets_before_linking(spark, monkeypatch):
    rng = random.Random(13)
    num_lines = 400
    member_counts = []
    # One long word in common is enough for short lines to share a bucket.
    lines = [
        " ".join(rng.sample([*generate_random_words(rng, 5), "international"], 6))
        for _ in range(num_lines)
    ]
    docs = dict(enumerate(lines + [f"{line}x" for line in lines[:10]]))

    def linked_groups_spy(members_df, *args, **kwargs):
        member_counts.append(members_df.select("id").distinct().count())
        return linked_groups(members_df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "linked_groups", linked_groups_spy)
    retained_ids = collect_sorted_rows(
        drop_repeated_lines(table(spark, docs)), "doc_id"
    )
    assert retained_ids == [(doc_id,) for doc_id in range(num_lines)]
    assert sum(member_counts) < 20 + num_lines // 10


def test_frequent_word_does_not_inflate_candidate_pairs(spark):
    rng = random.Random(7)
    lines = [" with ".join(generate_random_words(rng, 15)) for _ in range(300)]
    assert len(get_candidate_pairs(spark, lines)) < len(lines)


def test_candidate_pairs_are_independent_of_median_line_length(spark):
    rng = random.Random(8)
    long_lines = [
        " ".join(generate_random_words(rng, 150))[:length]
        for length in range(300, 500, 2)
    ]
    lines = long_lines + [
        line[len(line) // 10 : -(len(line) // 10)] for line in long_lines
    ]
    short_lines = [" ".join(generate_random_words(rng, 15)) for _ in range(400)]
    pairs = get_candidate_pairs(spark, lines)
    assert len(pairs) > 95
    assert pairs == get_candidate_pairs(spark, lines + short_lines)


def test_bucketing_time_scales_linearly_with_line_length(spark):
    def time_bucketing(num_lines: int, length: int) -> float:
        line = repeat(md5(col("id").cast("string")), length // 32)
        lines_df = spark.range(num_lines, numPartitions=1).withColumn("line", line)
        lines_df = lines_df.withColumn("length", F.length("line")).repartition(1)
        entries_df = next(build_edit_distance_buckets(lines_df, lit(length // 5)))
        start_time = time.perf_counter()
        assert len({row.id for row in entries_df.collect()}) == num_lines
        return time.perf_counter() - start_time

    baseline_seconds = min(time_bucketing(500, 3200) for _ in range(2))
    assert time_bucketing(1, 500 * 3200) < 4 * baseline_seconds
