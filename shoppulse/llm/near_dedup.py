"""Group near-duplicate documents using b-bit MinHash and a multi-index Hamming join.

Each signature (Li and König, 2010) is split into separately indexed chunks (Norouzi et al., 2012).
By the pigeonhole principle, two signatures within ``max_distance`` symbols have a chunk that
differs in at most ``chunk_errors`` symbols. Each chunk is indexed once per combination of that many
symbols, with those masked out, so every such pair collides in some bucket. Candidate pairs are then
verified against the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from shoppulse.llm.arrays import (
    sizes_to_offsets,
    iter_document_chunks,
    to_list_array,
    hash_arrays,
    is_run_start,
)
from shoppulse.llm.documents import (
    hint_shuffle_hash_join,
    deduplicate_by_doc_id,
    select_texts,
)
from shoppulse.llm.linking import linked_groups, drop_singleton_buckets, with_both
from shoppulse.llm.words import LOWER_CASE, Words
from shoppulse.plans.lineage import materialize, scratch_scope

# Each signature chunk fits in a single long.
SYMBOL_BITS = 12
SYMBOLS_PER_CHUNK = 5

_SYMBOL_MASK = 2**SYMBOL_BITS - 1
_SHIFTS = [SYMBOL_BITS * symbol for symbol in range(SYMBOLS_PER_CHUNK)]


@dataclass(frozen=True)
class MultiIndexConfig:
    """Signature layout, and the Hamming distance within which all signature pairs are found.

    The default finds all pairs that differ in at most 39 of 100 symbols. The false negative rate is
    4 in a million at a Jaccard similarity of exactly 0.8, and 1 in a billion at 0.85.
    """

    chunks: int = 20
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.chunks < 1 or not 0 <= self.chunk_errors < SYMBOLS_PER_CHUNK:
            raise ValueError(
                f"need a chunk, and fewer than {SYMBOLS_PER_CHUNK} errors in it"
            )

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of chunks per set ``shingles[offsets[i]:offsets[i + 1]]``; zeros if empty."""
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        multipliers = (
            hash_arrays(np.arange(self.chunks * SYMBOLS_PER_CHUNK)).astype(np.uint32)
            | 1
        )
        signatures = np.zeros((len(offsets) - 1, self.chunks), np.int64)
        for hash_index, multiplier in enumerate(multipliers):
            chunk, symbol = divmod(hash_index, SYMBOLS_PER_CHUNK)
            min_hashes = np.minimum.reduceat(hashes * multiplier, offsets[non_empty])
            signatures[non_empty, chunk] |= (min_hashes & _SYMBOL_MASK).astype(
                np.int64
            ) << _SHIFTS[symbol]
        return signatures

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Return a ``bucket`` and ``id`` per ``signature`` chunk and choice of masked symbols."""
        masks = [
            sum(_SYMBOL_MASK << shift for shift in matching_shifts)
            for matching_shifts in combinations(
                _SHIFTS, SYMBOLS_PER_CHUNK - self.chunk_errors
            )
        ]
        keys = [
            xxhash64("index", lit(mask), col("chunk").bitwiseAND(mask))
            for mask in masks
        ]
        chunks = signatures.select(
            "id", posexplode("signature").alias("index", "chunk")
        )
        return chunks.select(explode(array(*keys)).alias("bucket"), "id")

    def are_close(self, signature: Column, other: Column) -> Column:
        """Return whether two signatures differ in at most ``max_distance`` symbols."""
        high_mask = sum(1 << (shift + SYMBOL_BITS - 1) for shift in _SHIFTS)
        low_mask = sum(_SYMBOL_MASK << shift for shift in _SHIFTS) - high_mask

        def add_mismatches(acc: Column, bits: Column) -> Column:
            # Adding all ones to a symbol's low bits carries into its high bit unless they are 0.
            carries = bits.bitwiseAND(low_mask) + low_mask
            return acc + bit_count(carries.bitwiseOR(bits).bitwiseAND(high_mask))

        differences = zip_with(
            signature, other, lambda left, right: left.bitwiseXOR(right)
        )
        return aggregate(differences, lit(0), add_mismatches) <= self.max_distance


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for matching documents with a shingle Jaccard similarity of at least ``min_percent``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A to Z
    lowercased, and stored as a 64-bit hash. Below 80 percent, allow more errors in the ``index``.
    Buckets with more than ``crowd_size`` documents are split further without losing any matches.
    """

    shingle_words: int = 5
    min_percent: int = 80
    index: MultiIndexConfig = MultiIndexConfig()
    crowd_size: int = 100

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "need shingles of a word or more, and a percentage from 1 to 100"
            )


def near_duplicate_groups(
    docs: DataFrame, resemblance: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. A
    text shorter than a shingle counts as one shingle. A text that is null or has no words matches
    nothing. Null and duplicate ids are handled as in
    :func:`~shoppulse.llm.documents.deduplicate_by_doc_id`, and other columns are ignored.
    """
    return _group_near_duplicates(
        select_texts(deduplicate_by_doc_id(docs)), resemblance
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return the unmodified rows of the documents that :func:`near_duplicate_groups` keeps."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = _group_near_duplicates(select_texts(docs), resemblance).filter(
        ~col("kept")
    )
    return docs.join(
        hint_shuffle_hash_join(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _group_near_duplicates(texts: DataFrame, resemblance: JaccardConfig) -> DataFrame:
    with scratch_scope(texts.sparkSession) as scratch:
        signatures = materialize(_compute_signatures(texts, resemblance))
        # Deduplicate identical shingle sets so that only one representative enters the join.
        first_doc = F.min(struct(col("doc_id").alias("id"), "signature", "n_shingles"))
        representatives = materialize(
            signatures.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(first_doc.alias("first"))
            .select("digest", "first.*")
        )
        groups = _link_similar_documents(
            representatives.drop("digest"), texts, resemblance
        )
        groups_by_digest = representatives.select("digest", "id").join(
            groups, "id", "left"
        )
        component_id = coalesce("group", "id", "doc_id")
        return scratch.keep(
            signatures.join(groups_by_digest, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == col("doc_id")).alias("kept"),
            )
        )


def _link_similar_documents(
    signatures: DataFrame, texts: DataFrame, resemblance: JaccardConfig
) -> DataFrame:
    members = drop_singleton_buckets(resemblance.index.entries(signatures))
    max_bucket = F.max(struct("size", "bucket")).alias("fullest")
    largest_buckets = materialize(
        members.groupBy("id").agg(max_bucket).select("id", "fullest.*")
    )
    candidates = texts.join(
        hint_shuffle_hash_join(largest_buckets), col("doc_id") == col("id"), "left_semi"
    )
    shingle_sets = materialize(
        _build_shingle_table(candidates, resemblance.shingle_words)
    )

    # Documents from oversized buckets are paired in new buckets; other pairs use the original ones.
    is_oversized = col("size") > resemblance.crowd_size
    min_percent = resemblance.min_percent
    reference_ids = (
        members.filter(is_oversized).groupBy("bucket").agg(F.min("id").alias("model"))
    )
    sets_to_rebucket = shingle_sets.join(
        materialize(
            largest_buckets.join(reference_ids, "bucket").select("id", "model")
        ),
        "id",
    )
    retained_buckets = members.join(
        largest_buckets.filter(is_oversized), "id", "left_anti"
    ).select("bucket")
    buckets = (
        members.filter(~is_oversized)
        .join(retained_buckets, "bucket", "left_semi")
        .select("bucket", "id", lit(0).alias("rarer"))
        .unionByName(_rebucket_by_rare_shingles(sets_to_rebucket, min_percent))
    )

    def sketches_match(a: Column, b: Column) -> Column:
        sizes_compatible = (a["n_shingles"] <= b["reach"]) & (
            b["n_shingles"] <= a["reach"]
        )
        return sizes_compatible & resemblance.index.are_close(
            a["signature"], b["signature"]
        )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        overlap = size(array_intersect("of_a", "of_b")).cast("bigint")
        total_size = size("of_a").cast("bigint") + size("of_b")
        return with_both(pairs, shingle_sets).filter(
            (100 + min_percent) * overlap >= min_percent * total_size
        )["a", "b"]

    sketch = struct(
        "n_shingles", _max_similar_set_size(min_percent).alias("reach"), "signature"
    ).alias("sketch")
    member_sketches = materialize(
        buckets.join(signatures, "id").select("bucket", "id", "rarer", sketch)
    )
    return linked_groups(member_sketches, sketches_match, verify_pairs, lead_by="rarer")


def _rebucket_by_rare_shingles(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Rebucket documents from oversized buckets using prefix and positional filtering.

    Shared passages and heavily edited copies fill buckets with documents below the similarity
    threshold. Any two similar sets collide on their rarest shared shingle, and neither can have
    many ``rarer`` ones (Xiao et al., 2008). A shingle's bucket therefore needs only the sets that
    could still reach the threshold with another set. The set with the fewest rarer shingles is the
    most similar to the rest.

    To avoid ranking the same shingles for every copy, each document has a reference document
    (``model``) in the input that is ranked first. Only their rarest shared shingles are reranked.
    """

    def explode_shingles(df: DataFrame) -> DataFrame:
        return df.select("id", "n_shingles", explode("shingles").alias("bucket"))

    def is_within_mismatch_limit(count: Column) -> Column:
        return 100 * count <= (100 - min_percent) * col("n_shingles")

    shingle_sets = shingle_sets.withColumn(
        "n_shingles", size("shingles").cast("bigint")
    )
    doc_freq_aggs = F.count("*").alias("holders"), F.min("id").alias("first")
    doc_freqs = materialize(
        explode_shingles(shingle_sets).groupBy("bucket").agg(*doc_freq_aggs)
    )
    # Prune early: most documents that share a passage have too many unique shingles to match.
    unique_counts = (
        doc_freqs.filter(col("holders") == 1).groupBy(col("first").alias("id")).count()
    )
    is_candidate = is_within_mismatch_limit(coalesce("count", lit(0)))
    candidates = materialize(
        shingle_sets.join(unique_counts, "id", "left").filter(is_candidate)
    )

    reference_sets = shingle_sets.join(
        candidates.select(col("model").alias("id")).distinct(), "id", "left_semi"
    )
    shingles_by_freq = sort_array(collect_list(struct("holders", "bucket")))["bucket"]
    rankings = (
        explode_shingles(reference_sets)
        .join(doc_freqs, "bucket")
        .groupBy("id")
        .agg(shingles_by_freq)
    )
    pruned_sets = candidates.join(
        materialize(rankings.toDF("model", "ranking")), "model"
    ).withColumn(
        "shingles", prefix_candidates(col("shingles"), col("ranking"), min_percent)
    )

    freq_window = Window.partitionBy("id").orderBy("holders", "bucket")
    prefixes = materialize(
        explode_shingles(pruned_sets)
        .join(doc_freqs.drop("first"), "bucket")
        .withColumn("rarer", row_number().over(freq_window).cast("bigint") - 1)
        .filter(is_within_mismatch_limit(col("rarer")) & (col("holders") > 1))
        .withColumn("reach", _max_similar_set_size(min_percent))
    )
    size_bounds = F.min("n_shingles").alias("least_size"), F.max("reach").alias(
        "most_reach"
    )
    bucket_stats = prefixes.groupBy("bucket").agg(
        *size_bounds, F.count("*").alias("members")
    )
    return (
        prefixes.join(materialize(bucket_stats.filter(col("members") > 1)), "bucket")
        .filter(col("least_size") <= col("reach"))
        .filter(col("n_shingles") <= col("most_reach"))
        .select("bucket", "id", "rarer")
    )


def prefix_candidates(shingles: Column, ranking: Column, min_percent: int) -> Column:
    """Return a subset of ``shingles`` that contains the prefix used for prefix filtering.

    The prefix is the rarest shingles: one more than the number a similar set can be missing.
    ``ranking`` is any other set, rarest first. The larger the overlap, the smaller the subset.
    """
    prefix_length = (
        floor(size(shingles).cast("bigint") * (100 - min_percent) / 100).cast("int") + 1
    )
    shared = array_intersect(ranking, shingles)
    return concat(array_except(shingles, ranking), F.slice(shared, 1, prefix_length))


def _max_similar_set_size(min_percent: int) -> Column:
    """Return the largest set size that can match ``n_shingles`` without the ``rarer`` shingles."""
    max_overlap = col("n_shingles") - col("rarer")
    return floor(max_overlap * (100 + min_percent) / min_percent) - col("n_shingles")


def _compute_signatures(texts: DataFrame, resemblance: JaccardConfig) -> DataFrame:
    def minhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text_chunk in iter_document_chunks(batches):
            shingles, offsets = _compute_shingle_sets(
                text_chunk, resemblance.shingle_words
            )
            signatures = resemblance.index.signatures(shingles, offsets)
            digests = [
                xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
            ]
            signature_array = to_list_array(
                signatures.ravel(), np.full(len(doc_ids), signatures.shape[1])
            )
            yield pa.record_batch(
                dict(
                    doc_id=doc_ids,
                    n_shingles=np.diff(offsets),
                    digest=digests,
                    signature=signature_array,
                )
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
    return texts.mapInArrow(minhash_batches, schema)


def _build_shingle_table(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text_chunk in iter_document_chunks(batches):
            shingles, offsets = _compute_shingle_sets(text_chunk, shingle_words)
            shingle_sets = to_list_array(shingles.view(np.int64), np.diff(offsets))
            yield pa.record_batch(dict(id=doc_ids, shingles=shingle_sets))

    return texts.mapInArrow(shingle_batches, "id bigint, shingles array<bigint>")


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
    shingles, counts = Words.split(texts, LOWER_CASE).windows(
        shingle_words, pad_short=True
    )
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], sizes_to_offsets(is_first)[offsets]
