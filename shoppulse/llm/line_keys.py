"""Build locality-sensitive hashing (LSH) buckets for lines within a small edit distance.

A bucket is a MinHash band: the minimum n-gram under a permutation from each of a few zones of a
line. Similar lines match on a band only with some probability, so many permutations are used. Zones
are spread out, or all lines that merely quote the same sentence would collide. Each zone has its
own permutation, or one frequent n-gram could be the minimum in all of them and put a fixed fraction
of all lines in one bucket. The shortest lines have too few n-grams and are matched exhaustively.

N-grams are taken from UTF-8 bytes, since indexing by character takes linear time.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_percentile,
    array,
    array_distinct,
    array_repeat,
    col,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    overlay,
    sequence,
    sort_array,
    substring,
    transform,
    xxhash64,
)

from shoppulse.llm.documents import evaluate_once

_NUM_BANDS = 64
_BANDS_PER_BATCH = 32
# Each zone is sampled down to this many n-grams, keeping those with the smallest hashes.
_SAMPLE_SIZE = 32
_END_ZONE_WIDTH = 16
_MAX_EXHAUSTIVE_LENGTH = 19
_MAX_EXHAUSTIVE_EDITS = 3


def build_edit_distance_buckets(
    lines: DataFrame, max_edits: Column
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``id`` and ``bucket`` from an input of ``id``, ``line`` and ``length``.

    ``max_edits`` is the number of edits allowed for a line's own length. Lines that are close
    enough in length and share a bucket do so within one DataFrame, so the DataFrames can be
    shuffled sequentially. Shorter lines also get less selective buckets, since they have less text
    to produce either true matches or chance collisions.
    """
    length, seeds = col("length"), range(_NUM_BANDS)
    lines = lines.withColumn("data", concat(lit(" "), "line", lit(" ")).cast("binary"))

    def filter_by_max_length(max_length: int) -> DataFrame:
        return lines.filter(length <= max_length)

    # Splitting by length rather than by band hashes the n-grams of most lines only once.
    split_length = lines.agg(approx_percentile("length", 0.55, 100)).first()[0] or 0
    yield _build_zone_bands(
        filter_by_max_length(split_length), _split_into_thirds(size=7), 7, seeds
    )
    min_match_length = (
        lines.filter(length > split_length).agg(F.min(length - max_edits)).first()[0]
    )
    if min_match_length is not None:
        yield _build_zone_bands(
            lines.filter(length >= min_match_length),
            _split_into_thirds(size=7),
            7,
            seeds,
        )
    for batch_start in range(0, _NUM_BANDS, _BANDS_PER_BATCH):
        batch_seeds = seeds[batch_start : batch_start + _BANDS_PER_BATCH]
        yield _build_zone_bands(
            lines, _end_zones(size=4), 4, batch_seeds, _END_ZONE_WIDTH
        )
    yield _build_zone_bands(
        filter_by_max_length(200), _split_into_thirds(size=5), 5, seeds
    )
    yield _build_whole_line_bands(filter_by_max_length(80), size=4, count=4, usual=80)
    deletion_bucket = explode(_deletion_variant_hashes(max_edits)).alias("bucket")
    deletion_buckets_df = filter_by_max_length(_MAX_EXHAUSTIVE_LENGTH).select(
        "id", deletion_bucket
    )
    yield _build_whole_line_bands(
        filter_by_max_length(40), size=4, count=3, usual=40
    ).unionByName(deletion_buckets_df)


def _split_into_thirds(size: int) -> list[Column]:
    """Return three zones that still overlap a near duplicate's after a contiguous 20% insertion."""
    ngram_count = greatest(F.length("data") - size + 1, lit(1))
    boundaries = [(ngram_count * i / 3).cast("int") for i in range(4)]
    return [
        substring("data", start + 1, end - start + size - 1)
        for start, end in pairwise(boundaries)
    ]


def _end_zones(size: int) -> list[Column]:
    """Return two zones per end, narrow enough for short, typo-tolerant n-grams to be selective."""
    width = _END_ZONE_WIDTH + size - 1
    starts = (1, 1 + _END_ZONE_WIDTH, -width - _END_ZONE_WIDTH, -width)
    return [substring("data", start, width) for start in starts]


def _ngram_hashes(zone: str, size: int) -> Column:
    """Return a column's distinct n-gram hashes. A value under ``size`` bytes is a single n-gram."""
    starts = sequence(lit(1), expr(_starts(zone, size)))

    def hash_ngrams(data: Column) -> Column:
        return transform(starts, lambda n: xxhash64(substring(data, n, size)))

    # Reading a binary column copies the whole value, which a lambda would do for every n-gram.
    return array_distinct(evaluate_once(col(zone), hash_ngrams))


def _starts(zone: str, size: int) -> str:
    return f"greatest(length({zone}) - {size - 1}, 1)"


def _build_zone_bands(
    lines: DataFrame,
    zones: list[Column],
    size: int,
    seeds: range,
    width: int | None = None,
) -> DataFrame:
    """Return one bucket per line and seed, combining the MinHash of every zone.

    If ``width`` is given, zones have at most that many n-grams and are used in full. Otherwise,
    each zone is sampled.
    """
    zone_names = [f"zone_{index}" for index in range(len(zones))]
    positions = range(1, (width or _SAMPLE_SIZE) + 1)

    def sample_ngrams(zone: str) -> Column:
        return F.slice(sort_array(_ngram_hashes(zone, size)), 1, _SAMPLE_SIZE).alias(
            zone
        )

    def hash_ngram(zone: str, n: int) -> Column:
        # Pad short zones by repeating the last n-gram.
        ngram_sql = f"substring({zone}, least({n}, {_starts(zone, size)}), {size})"
        sampled_sql = f"element_at({zone}, least({n}, array_size({zone})))"
        return expr(
            f"xxhash64({zone_names.index(zone)}, {ngram_sql if width else sampled_sql}) {zone}_{n}"
        )

    def compute_minhash(zone: str) -> Column:
        return expr(f"least({', '.join(f'{zone}_{n} ^ mask' for n in positions)})")

    zones_df = lines.select("id", *zones).toDF("id", *zone_names)
    # The lambda keeps the hashes out of the generated loop over masks, which would recompute them.
    masks = evaluate_once(_permutation_masks(seeds), lambda x: x)
    return (
        (zones_df if width else zones_df.select("id", *map(sample_ngrams, zone_names)))
        .select(
            "id",
            masks.alias("masks"),
            *(hash_ngram(zone, n) for zone in zone_names for n in positions),
        )
        .withColumn("mask", explode("masks"))
        .select(
            "id", xxhash64("mask", *map(compute_minhash, zone_names)).alias("bucket")
        )
    )


def _build_whole_line_bands(
    lines: DataFrame, size: int, count: int, usual: int
) -> DataFrame:
    """Bucket lines too short for :func:`_build_zone_bands` by their ``count`` lowest n-gram hashes.

    Spark interprets lambdas, so hashing is unrolled for the first ``usual`` n-grams.
    """
    unrolled_hashes = expr(
        f"array({', '.join(f'xxhash64(get(grams, {n}), mask)' for n in range(usual))})"
    )
    remaining_ngrams = F.slice("grams", usual + 1, F.size("grams"))
    hashes = concat(
        F.slice(unrolled_hashes, 1, F.size("grams")),
        transform(remaining_ngrams, lambda ngram: xxhash64(ngram, "mask")),
    )
    return (
        lines.select("id", _ngram_hashes("data", size).alias("grams"))
        .withColumn("mask", explode(_permutation_masks(range(_NUM_BANDS))))
        .select("id", xxhash64(F.slice(sort_array(hashes), 1, count)).alias("bucket"))
    )


def _permutation_masks(seeds: range) -> Column:
    return expr(f"array({', '.join(f'xxhash64({seed})' for seed in seeds)})")


def _deletion_variant_hashes(max_edits: Column) -> Column:
    """Hash every variant of a line produced by deleting up to ``max_edits`` characters.

    Two similar lines share a variant: the characters that their edits leave unchanged.
    """

    def generate_deletions(text: Column) -> Column:
        positions = sequence(lit(1), F.length(text) + 1)
        return transform(
            positions, lambda position: overlay(text, lit(""), position, 1)
        )

    variants = aggregate(
        array_repeat(lit(0), least(max_edits, lit(_MAX_EXHAUSTIVE_EDITS))),
        array("line"),
        lambda acc, _: array_distinct(flatten(transform(acc, generate_deletions))),
    )
    return transform(variants, lambda variant: xxhash64(variant))
