"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Lines get a 64-bit SimHash (Charikar, 2002) and are bucketed by its blocks (Manku et al., 2007).
That only finds lines with nearly the same words, so they are also bucketed by the character n-grams
of :mod:`~shoppulse.llm.line_keys`. Candidate pairs are verified by edit distance. Everything is
built from DataFrame functions, so no Python runs on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from shoppulse.llm.documents import (
    NON_WHITESPACE_PATTERN,
    hint_shuffle_hash_join,
    deduplicate_by_doc_id,
    evaluate_once,
    select_texts,
)
from shoppulse.llm.edit_bounds import (
    last_utf8_bytes,
    pack_letter_counts,
    count_missing_segments,
    count_unmatched_letters,
)
from shoppulse.llm.line_keys import build_edit_distance_buckets
from shoppulse.llm.linking import PairPrefilter, linked_groups, with_both
from shoppulse.plans.lineage import materialize, scratch_scope
from shoppulse.plans.skew import get_shuffle_partitions
from shoppulse.session import default_settings

_SIMHASH_BITS = 64
_WORD_CHAR_CLASS = r"\p{L}\p{M}\p{N}"

# Each sum packs the counters for four bits into the lanes of a long. A lane holds the maximum vote
# count with two bits to spare, so the sums cannot overflow and ANSI checks would only add overhead.
_LANE_BITS = 16
_LANE_LOW_BITS_MASK = sum(2**offset for offset in range(0, _SIMHASH_BITS, _LANE_BITS))
_MAX_VOTES_PER_LANE = 2 ** (_LANE_BITS - 2)
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}

# Greedy alignment of two lines looks this many words ahead for the next matching word.
_LOOKAHEAD = 4
# Up to this length, computing the edit distance directly is faster than checking bounds first.
_SHORT_LINE_LENGTH = 250
# Beyond this length, nearly every segment of a line occurs within the search window of any other.
_LONG_LINE_LENGTH = 2000
# An anchor of this many characters rarely matches by chance within this many bytes of another line.
_ANCHOR_LENGTH = 12
_ANCHOR_SEARCH_DISTANCE = 1000
# Longer gaps between anchors count as fully replaced, without computing their edit distance.
_MAX_MEASURED_GAP = 60
# Near duplicates share dozens of buckets. Lines that collide by chance rarely share more than this.
_CHANCE_COLLISION_THRESHOLD = 2
# A single task prefilters each bucket up to this size. Larger buckets go to linking unfiltered.
_SMALL_BUCKET_SIZE = 500

# The JVM does not JIT-compile longer methods, so Spark must split the code it generates for keys.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# The normalised lines are nearly the whole corpus, and stay on disk alongside every shuffle.
_ZSTD_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class LineSimilarity:
    """Criteria for treating two normalised lines as near duplicates.

    Their edit distance must leave ``min_percent`` of the longer line unchanged. It is computed if
    they share a bucket from :func:`~shoppulse.llm.line_keys.build_edit_distance_buckets` (tuned for
    80 percent or more), or if their fingerprints, split into ``blocks``, differ in at most
    ``max_distance`` blocks. By the pigeonhole principle, that holds whenever at most
    ``max_distance`` bits differ. A pair near the threshold may still be missed if its edits are
    single characters scattered across the line.

    Unrelated lines start to collide once there are about ``2 ** bits`` of them, where ``bits`` is
    the total width of the matching blocks. That costs time, not precision. The default gives 32
    bits, and 6 blocks give 42.
    """

    blocks: int = 4
    max_distance: int = 2
    min_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.blocks <= _SIMHASH_BITS:
            raise ValueError(f"need 0 <= max_distance < blocks <= {_SIMHASH_BITS}")

    @property
    def masks(self) -> list[int]:
        """A signed 64-bit mask for each combination of blocks that must match."""
        boundaries = [
            _SIMHASH_BITS * block // self.blocks for block in range(self.blocks + 1)
        ]
        block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
        masks = map(sum, combinations(block_masks, self.blocks - self.max_distance))
        return [
            mask - 2**_SIMHASH_BITS if mask >> (_SIMHASH_BITS - 1) else mask
            for mask in masks
        ]

    def allowed_edits(self, length: Column, other_length: Column) -> Column:
        max_length = greatest(length, other_length).cast("bigint")
        return floor(max_length * (100 - self.min_percent) / 100).cast("int")

    def lengths_fit(self, length: Column, other_length: Column) -> Column:
        return F.abs(length - other_length) <= self.allowed_edits(length, other_length)

    def sketches_fit(self, sketch: Column, other: Column) -> Column:
        """Prefilter a pair on ``length`` and, if present, ``letters``, with no false negatives."""
        lengths = sketch["length"], other["length"]
        max_unmatched = 2 * self.allowed_edits(*lengths) - F.abs(
            lengths[0] - lengths[1]
        )
        letters_within_limit = (
            count_unmatched_letters(sketch["letters"], other["letters"])
            <= max_unmatched
        )
        return self.lengths_fit(*lengths) & coalesce(letters_within_limit, lit(True))

    def pieces_fit(self, line_bytes: Column, other_bytes: Column) -> Column:
        """Prefilter a pair on its missing segments, with no false negatives.

        Both inputs come from :func:`~shoppulse.llm.edit_bounds.last_utf8_bytes`.
        """
        max_edits = self.allowed_edits(F.length(line_bytes), F.length(other_bytes))
        return count_missing_segments(line_bytes, other_bytes, max_edits) <= max_edits

    def links(self, line: Column, other: Column) -> Column:
        max_edits = self.allowed_edits(F.length(line), F.length(other))
        return call_function("levenshtein", line, other, max_edits) >= 0


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and position, per connected component of similar lines.

    Lines end at ``\\n`` and are compared by their lower-cased alphanumeric words. Returns the
    documents with the remaining lines, unchanged, as ``text``, and with ``n_removed_lines``, which
    overwrites any input column of that name.

    Lines without words are always kept. Null and empty texts are unchanged. Null and duplicate ids
    are handled as in :func:`~shoppulse.llm.documents.deduplicate_by_doc_id`.
    """
    marked_df, duplicate_numbers = _with_repeated_line_numbers(docs, similarity)
    output_columns = {
        "text": _remove_lines(col("text").cast("string"), duplicate_numbers),
        "n_removed_lines": coalesce(array_size(duplicate_numbers), lit(0)).cast(
            "bigint"
        ),
    }
    return marked_df.withColumns(output_columns).drop(duplicate_numbers)


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate like :func:`remove_repeated_lines`, but return only the columns of ``docs``.

    Documents left empty or whitespace-only by line removal are dropped. If there is an ``n_chars``
    column, it is recomputed for rows whose text changed.
    """
    marked_df, duplicate_numbers = _with_repeated_line_numbers(docs, similarity)
    text = col("text").cast("string")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    cleaned_df = marked_df.filter(
        duplicate_numbers.isNull()
        | (F.size(duplicate_numbers) < F.size(non_blank_lines))
    )
    cleaned_df = cleaned_df.withColumn("text", _remove_lines(text, duplicate_numbers))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(duplicate_numbers.isNull(), col("n_chars")).otherwise(length)
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.drop(duplicate_numbers)


def normalise_line(line: str) -> Column:
    """Return a line's lower-cased words, separated by single spaces."""

    def collapse_spaces(text: Column) -> Column:
        return when(text.contains("  "), regexp_replace(text, "  +", " ")).otherwise(
            text
        )

    # Most separators are already one space. Skipping them saves a regex match and a copy per word.
    separator_pattern = f"[^ a-z{_WORD_CHAR_CLASS}][^{_WORD_CHAR_CLASS}]*"
    return trim(
        evaluate_once(
            regexp_replace(lower(line), separator_pattern, " "), collapse_spaces
        )
    )


def _tokenize_line(line: str) -> Column:
    """Split a line into lower-cased words. A line without words yields one empty string."""
    return split(normalise_line(line), " ")


def compute_line_fingerprints(
    texts: DataFrame, tokenize: Callable[[str], Column] = _tokenize_line
) -> DataFrame:
    """Return the ``place`` and ``simhash`` of each line in which ``tokenize`` finds words.

    Each distinct word votes once per bit. Otherwise, frequent words would bias all long lines in a
    language towards one fingerprint. A line with more distinct words than a lane can count is
    aggregated in chunks, whose counts are summed before taking the majority.
    """
    line_key = ["doc_id", "number", "is_long"]
    with default_settings(texts.sparkSession, _ANSI_DISABLED_CONF):
        word_hashes_df = (
            _explode_lines(texts)
            .withColumn("is_long", octet_length("line") > _MAX_VOTES_PER_LANE)
            .select(
                *line_key,
                posexplode(array_distinct(tokenize("line"))).alias("turn", "word"),
            )
            .filter(col("word") != "")
            .withColumn("hash", xxhash64("word"))
        )
        bit_counts = [
            F.sum(shiftright("hash", bit).bitwiseAND(_LANE_LOW_BITS_MASK))
            for bit in range(_LANE_BITS)
        ]
        counts = struct(array(*bit_counts).alias("ones"), F.count("*").alias("voters"))
        chunks_df = materialize(
            word_hashes_df.groupBy(
                *line_key, col("turn").bitwiseAND(-_MAX_VOTES_PER_LANE)
            )
            .agg(
                _majority_bits(bit_counts, F.count("*")).alias("simhash"),
                counts.alias("counts"),
            )
            .select(
                *line_key,
                "simhash",
                when(col("is_long"), col("counts")).alias("counts"),
            )
        )
    is_long = col("is_long")
    simhash = _combined_majority_bits(collect_list("counts"))
    long_lines_df = (
        chunks_df.filter(is_long).groupBy(line_key).agg(simhash.alias("simhash"))
    )
    fingerprints_df = (
        chunks_df.filter(~is_long).drop("counts").unionByName(long_lines_df)
    )
    return fingerprints_df.select(struct("doc_id", "number").alias("place"), "simhash")


def _majority_bits(bit_counts: list[Column], word_count: Column) -> Column:
    """Set each bit that is set in more than half of the word hashes, across all lanes at once."""
    # With this bias, a lane's second-highest bit is set exactly when its count is a majority.
    bias = (_MAX_VOTES_PER_LANE - 1 - shiftright(word_count, 1)) * _LANE_LOW_BITS_MASK
    majority_flags = (
        shiftright(count + bias, _LANE_BITS - 2).bitwiseAND(_LANE_LOW_BITS_MASK)
        for count in bit_counts
    )
    bits = (shiftleft(lanes, bit) for bit, lanes in enumerate(majority_flags))
    return reduce(lambda acc, x: acc.bitwiseOR(x), bits)


def _combined_majority_bits(chunks: Column) -> Column:
    """Like :func:`_majority_bits`, for chunks whose combined counts could overflow a lane."""

    def set_majority_bit(simhash: Column, bit: Column) -> Column:
        def add_vote_margin(margin: Column, chunk: Column) -> Column:
            index = bit % _LANE_BITS
            lane = call_function("shiftright", chunk["ones"][index], bit - index)
            return margin + 2 * lane.bitwiseAND(2**_LANE_BITS - 1) - chunk["voters"]

        majority_bit = (aggregate(chunks, zero, add_vote_margin) > 0).cast("bigint")
        return simhash.bitwiseOR(call_function("shiftleft", majority_bit, bit))

    zero = lit(0).cast("bigint")
    return aggregate(sequence(lit(0), lit(_SIMHASH_BITS - 1)), zero, set_majority_bit)


def _with_repeated_line_numbers(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, Column]:
    """Add a column of line numbers to remove, and return the DataFrame and that column."""
    docs = deduplicate_by_doc_id(docs)
    with scratch_scope(docs.sparkSession) as scratch:
        duplicates_df = scratch.keep(
            _find_repeated_lines(select_texts(docs), similarity)
        )
    marked_df = docs.join(
        hint_shuffle_hash_join(duplicates_df),
        docs["doc_id"] == duplicates_df["doc_id"],
        "left",
    )
    return marked_df.drop(duplicates_df["doc_id"]), duplicates_df["numbers"]


def _find_repeated_lines(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the line ``numbers`` to remove for each document that has duplicate lines."""
    position = struct("doc_id", "number")
    digest_columns = ["digest", "second_digest"]
    digests_df = materialize(
        _explode_lines(texts)
        .filter(col("line").rlike(f"[{_WORD_CHAR_CLASS}]"))
        .select(position, xxhash64("line"), xxhash64(lit(1), "line"))
        .toDF("place", *digest_columns)
    )
    distinct_df = materialize(
        digests_df.groupBy(digest_columns).agg(
            F.min("place").alias("first"), F.count("*").alias("copies")
        )
    )
    with default_settings(texts.sparkSession, _ZSTD_COMPRESSION_CONF):
        normalised_df = materialize(
            _lookup_normalised_lines(distinct_df.select("first.*"), texts)
        )
    candidates_df = _find_candidates(normalised_df, similarity)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        ids_df = pairs.select(explode(array("a", "b")).alias("id")).distinct()
        paired_lines_df = normalised_df.join(
            hint_shuffle_hash_join(ids_df), "id", "semi"
        ).select("id", "line")
        # Pairs are small but expensive to verify, so size-based partitioning gives too few tasks.
        repartitioned_df = pairs.repartition(get_shuffle_partitions(pairs), "a", "b")
        is_similar = _is_similar(col("of_a"), col("of_b"), similarity)
        return (
            with_both(repartitioned_df, paired_lines_df)
            .filter(is_similar)
            .select("a", "b")
        )

    # Short lines collide by chance too often to materialize their candidate pairs.
    short_lines_df = normalised_df.filter(col("length") <= _SHORT_LINE_LENGTH).select(
        "id", "line"
    )
    prefilter = PairPrefilter(short_lines_df, similarity.links)
    shares_many_buckets = F.sum("meetings") > _CHANCE_COLLISION_THRESHOLD
    components_df = linked_groups(
        candidates_df,
        similarity.sketches_fit,
        verify_pairs,
        screen=prefilter,
        is_promising=shares_many_buckets,
    )
    roots_df = components_df.select(col("group").alias("id"), "group").distinct()
    membership_df = hint_shuffle_hash_join(components_df.unionByName(roots_df))
    linked_df = materialize(normalised_df["id", "place"].join(membership_df, "id"))
    first_positions_df = materialize(
        linked_df.groupBy("group").agg(F.min("place").alias("first"))
    )
    near_matches_df = linked_df.join(
        hint_shuffle_hash_join(first_positions_df), "group"
    )["place", "first"]
    duplicate_digests_df = hint_shuffle_hash_join(distinct_df.filter(col("copies") > 1))
    exact_matches_df = digests_df.join(duplicate_digests_df, digest_columns)[
        "place", "first"
    ]
    duplicates_df = exact_matches_df.unionByName(near_matches_df).filter(
        col("place") != col("first")
    )
    return duplicates_df.groupBy("place.doc_id").agg(
        collect_list("place.number").alias("numbers")
    )


def _is_similar(line: Column, other: Column, similarity: LineSimilarity) -> Column:
    """Check similarity like :meth:`LineSimilarity.links`, with fast paths chosen by line length."""
    length = F.length(line)
    max_edits = similarity.allowed_edits(length, F.length(other))
    passes_prefilter = evaluate_once(
        array(last_utf8_bytes(line), last_utf8_bytes(other)),
        lambda pair: similarity.pieces_fit(pair[0], pair[1]),
    )
    matches_by_alignment = evaluate_once(
        struct(split(line, " ").alias("a"), split(other, " ").alias("b")),
        lambda words: is_within_edit_distance(words["a"], words["b"], max_edits),
    )
    matches_by_anchors = (
        edit_distance_upper_bound(
            line, other, least(max_edits, lit(_ANCHOR_SEARCH_DISTANCE))
        )
        <= max_edits
    )
    matches_by_levenshtein = similarity.links(line, other)
    return (
        when(length > _LONG_LINE_LENGTH, matches_by_anchors | matches_by_alignment)
        .when(
            length > _SHORT_LINE_LENGTH,
            passes_prefilter & (matches_by_anchors | matches_by_levenshtein),
        )
        .otherwise(matches_by_levenshtein)
    )


def _find_candidates(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``bucket``, ``id`` and ``sketch`` of lines that may match another in their bucket.

    Buckets with identical members are collapsed into one, and ``meetings`` holds their count.
    """
    spark = lines.sparkSession
    length = col("length")
    letter_counts = when(
        length <= _SHORT_LINE_LENGTH, pack_letter_counts(col("line"))
    ).alias("letters")
    sketches_df = lines.select("id", struct(length, letter_counts).alias("sketch"))
    short_lines_df = lines.filter(length <= _SHORT_LINE_LENGTH).select(
        "id", last_utf8_bytes(col("line")).alias("data")
    )
    sketch_filter = similarity.sketches_fit(col("own.sketch"), col("other.sketch"))
    line_bytes = col("own.data")
    other_bytes = col("other.data")
    segment_filter = (
        line_bytes.isNull()
        | other_bytes.isNull()
        | similarity.pieces_fit(line_bytes, other_bytes)
    )
    with scratch_scope(spark) as scratch:
        # Filter on sketches first, so far fewer rows are shuffled with their text.
        with default_settings(spark, _CODEGEN_LIMIT_CONF), scratch_scope(
            spark
        ) as inner_scratch:
            members_df = _find_bucket_members(lines, similarity).join(
                hint_shuffle_hash_join(sketches_df), "id"
            )
            candidates_df = inner_scratch.keep(
                _drop_unmatched_members(members_df, sketch_filter)
            )
        with_bytes_df = candidates_df.join(
            hint_shuffle_hash_join(short_lines_df), "id", "left"
        )
        return scratch.keep(
            _drop_unmatched_members(with_bytes_df, sketch_filter & segment_filter).drop(
                "data", "size"
            )
        )


def _find_bucket_members(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return a row per ``id`` and shared ``bucket``, with its ``size`` and ``meetings`` count."""
    bucket_keys = [
        xxhash64(lit(mask), col("simhash").bitwiseAND(mask))
        for mask in similarity.masks
    ]
    texts_df = lines["id", "line"].toDF("doc_id", "text")
    fingerprints_df = compute_line_fingerprints(texts_df, lambda line: split(line, " "))
    simhash_buckets_df = fingerprints_df.select(
        "place.doc_id", explode(array(*bucket_keys))
    ).toDF("id", "bucket")
    max_edits = similarity.allowed_edits(col("length"), col("length"))
    bucket_dfs = map(
        _deduplicate_buckets,
        [simhash_buckets_df, *build_edit_distance_buckets(lines, max_edits)],
    )
    entries_df = reduce(lambda acc, df: acc.unionByName(df), bucket_dfs)
    return entries_df.groupBy("id", "bucket", "size").agg(
        F.count("*").alias("meetings")
    )


def _deduplicate_buckets(entries: DataFrame) -> DataFrame:
    """Drop singleton buckets and re-key the rest by members, so identical buckets share a key."""
    bucket_window = Window.partitionBy("bucket")
    members_hash = bit_xor(xxhash64("id")).over(bucket_window)
    size = F.count("*").over(bucket_window)
    # Repartition explicitly, or the window's shuffle would also include the hash of every id.
    rekeyed_df = entries.repartition("bucket").select(
        members_hash.alias("name"), "id", size.alias("size")
    )
    return materialize(rekeyed_df.filter(col("size") > 1).toDF("bucket", "id", "size"))


def _drop_unmatched_members(members: DataFrame, match_condition: Column) -> DataFrame:
    """Drop members with no match in their bucket, if it is small and may be a chance collision.

    ``match_condition`` refers to the self-join aliases ``own`` and ``other``. The semi join stops
    at the first match, so a bucket of near duplicates takes linear time.
    """

    def needs_check(side: str) -> Column:
        is_small = col(f"{side}.size") <= _SMALL_BUCKET_SIZE
        return is_small & (col(f"{side}.meetings") <= _CHANCE_COLLISION_THRESHOLD)

    def build_join_keys(side: str) -> list[Column]:
        # Salt unchecked members by id: each joins only itself, so large buckets do not cause skew.
        salt = when(needs_check(side), 0).otherwise(col(f"{side}.id"))
        return [
            *(col(f"{side}.{name}") for name in ("bucket", "size", "meetings")),
            salt,
        ]

    key_conditions = [
        left == right
        for left, right in zip(build_join_keys("own"), build_join_keys("other"))
    ]
    should_keep = ~needs_check("own") | (
        (col("own.id") != col("other.id")) & match_condition
    )
    # Both sides use every column, so Spark can reuse a single shuffle.
    return members.alias("own").join(
        members.alias("other").hint("merge"), [*key_conditions, should_keep], "semi"
    )


def _lookup_normalised_lines(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a row per distinct ``place``, with its normalised ``line``, ``length`` and an ``id``.

    Ids are cheaper to shuffle and aggregate than positions, but are only stable once materialized.
    """
    line_numbers_df = positions.groupBy("doc_id").agg(
        collect_set("number").alias("numbers")
    )

    def select_lines(lines: Column) -> Column:
        return transform(
            "numbers", lambda n: struct(n.alias("number"), lines[n].alias("line"))
        )

    normalised_line = normalise_line("line")
    return (
        texts.join(hint_shuffle_hash_join(line_numbers_df), "doc_id")
        .select("doc_id", inline(evaluate_once(split("text", "\n"), select_lines)))
        .select(
            struct("doc_id", "number").alias("place"), normalised_line.alias("line")
        )
        .withColumns({"length": F.length("line"), "id": monotonically_increasing_id()})
    )


def edit_distance_upper_bound(
    line: Column, other: Column, search_distance: Column
) -> Column:
    """Return an upper bound on the edit distance between ``line`` and ``other``.

    Substrings of ``line`` that occur in order in ``other``, each within ``search_distance`` bytes
    of its expected position, act as anchors. Edit distance is computed only for the gaps between
    them, which are short in a near duplicate.
    """

    def count_gap_edits(gap: Column, other_gap: Column) -> Column:
        max_length = greatest(F.length(gap), F.length(other_gap))
        return when(
            max_length <= _MAX_MEASURED_GAP, levenshtein(gap, other_gap)
        ).otherwise(max_length)

    def make_state(start: Column, gap: Column, edit_count: Column) -> Column:
        return struct(start.alias("start"), gap.alias("gap"), edit_count.alias("count"))

    def compute_bound(target: Column) -> Column:
        # Use byte offsets, since indexing by character takes linear time.
        target_bytes = target["data"]

        def match_anchor(acc: Column, anchor: Column) -> Column:
            start = acc["start"]
            gap = acc["gap"]
            edit_count = acc["count"]
            anchor_size = octet_length(anchor)
            window_size = octet_length(gap) + anchor_size + target["reach"]
            search_window = substring(target_bytes, start, window_size).cast("string")
            other_gap = call_function("substring_index", search_window, anchor, lit(1))
            next_start = start + octet_length(other_gap) + anchor_size
            matched_state = make_state(
                next_start, lit(""), edit_count + count_gap_edits(gap, other_gap)
            )
            unmatched_state = make_state(start, concat(gap, anchor), edit_count)
            return when(search_window.contains(anchor), matched_state).otherwise(
                unmatched_state
            )

        def add_trailing_edits(acc: Column) -> Column:
            remainder = substring(
                target_bytes, acc["start"], F.length(target_bytes)
            ).cast("string")
            return acc["count"] + count_gap_edits(acc["gap"], remainder)

        anchors = regexp_extract_all(line, lit(f"(?s).{{1,{_ANCHOR_LENGTH}}}"), 0)
        return aggregate(
            anchors,
            make_state(lit(1), lit(""), lit(0)),
            match_anchor,
            add_trailing_edits,
        )

    return evaluate_once(
        struct(other.cast("binary").alias("data"), search_distance.alias("reach")),
        compute_bound,
    )


def is_within_edit_distance(
    words: Column, other_words: Column, max_edits: Column
) -> Column:
    """Check whether two word arrays, each joined by spaces, are at most ``max_edits`` edits apart.

    Levenshtein takes quadratic time, so it is only the fallback. Most near duplicates pass a
    cheaper upper bound: the cost of deleting and inserting every word that a greedy alignment
    leaves unmatched. The fallback strips common leading and trailing words, which never affect the
    distance.
    """

    def align_word(state: Column, word: Column) -> Column:
        # The high 32 bits hold the offset into other_words; the low 32 count shared characters.
        offset = shiftright(state, 32).cast("int")
        match_position = array_position(
            F.slice(other_words, offset + 1, _LOOKAHEAD), word
        )
        step = when(get(other_words, offset) == word, 1).when(
            match_position > 0, match_position
        )
        return coalesce(state + shiftleft(step, 32) + F.length(word) + 1, state)

    def count_common_prefix(left: Column, right: Column) -> Column:
        matches = zip_with(left, right, lambda word, other: word.eqNullSafe(other))
        return (array_position(array_append(matches, False), False) - 1).cast("int")

    def check_trimmed_distance(affix_lengths: Column) -> Column:
        prefix_length = affix_lengths[0]
        suffix_length = least(
            affix_lengths[1], least(F.size(words), F.size(other_words)) - prefix_length
        )
        trimmed_lines = (
            concat_ws(
                " ",
                F.slice(
                    side,
                    prefix_length + 1,
                    F.size(side) - prefix_length - suffix_length,
                ),
                lit(""),
            )
            for side in (words, other_words)
        )
        return call_function("levenshtein", *trimmed_lines, max_edits) >= 0

    shared_chars = (
        aggregate(words, lit(0).cast("bigint"), align_word).bitwiseAND(2**32 - 1) - 1
    )
    upper_bound = _joined_length(words) - 2 * shared_chars + _joined_length(other_words)
    common_affix_lengths = array(
        count_common_prefix(words, other_words),
        count_common_prefix(reverse(words), reverse(other_words)),
    )
    return (upper_bound <= max_edits) | evaluate_once(
        common_affix_lengths, check_trimmed_distance
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "line")
    )


def _joined_length(words: Column) -> Column:
    return F.length(concat_ws(" ", words))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), F.size(lines) - 1), line_numbers)
        return array_join(transform(indices, lambda index: lines[index]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), join_remaining_lines)
    )
