"""Remove long byte strings that occur more than once in the corpus, using a sparse suffix array.

Sorting all suffixes would shuffle many times the corpus size. Instead, each window of ``min_bytes``
selects one *anchor* position based only on its content (a minimizer; Roberts et al., 2004), so
equal windows select the same offset. Consecutive windows that share an anchor form a *piece*.

1. Anchors are counted, without their text, by the hash of their *seed*: the suffix's leading bytes.
2. Pieces with repeated seeds are partitioned into buckets. Each bucket's anchors are deep-shallow
   sorted by the text after them and by the text before them. Two windows are equal if and only if
   their anchors have a large enough longest common prefix (LCP) in both directions.

Hashes only determine which suffixes are sorted together. Removal requires an exact byte match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from shoppulse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    iter_chunk_slices,
    split_bytes,
    iter_document_chunks,
    sliding_uint64_view,
    is_in_duplicate_run,
    is_repeated,
    concat_bytes,
    to_list_array,
    merge_ranges,
    hash_arrays,
    is_run_start,
    to_struct_array,
)
from shoppulse.llm.documents import deduplicate_by_doc_id, evaluate_once, select_texts
from shoppulse.llm.linking import drop_singleton_buckets
from shoppulse.llm.suffix_sorting import sort_suffixes
from shoppulse.llm.tasks import map_buckets
from shoppulse.plans.lineage import materialize, scratch_scope

SORT_SIZE = 30_000

_WORD_BYTES = 8
_MAX_OFFSETS = 128
# Anchors are selected for this many windows at a time, so a position fits in the hash's low bits.
_SLAB_SIZE = 1 << 18
_POSITION_MASK = np.uint64(2 * _SLAB_SIZE - 1)
# Each refinement of an oversized bucket divides the offsets per piece by this factor.
_REFINEMENT_FACTOR = 8
_RANGE_SCHEMA = "doc_id bigint, start bigint, end bigint"


@dataclass(frozen=True)
class _WindowConfig:
    """Settings for ``size``-byte windows, each anchored within its first ``offsets`` positions."""

    size: int

    @property
    def offsets(self) -> int:
        return min(_MAX_OFFSETS, 2 * (self.size - _WORD_BYTES) // 3 + 1)

    @property
    def seed(self) -> int:
        """Seed length: the number of bytes, starting at an anchor, that all its windows contain."""
        return self.size - self.offsets + 1


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, sort_size: int = SORT_SIZE
) -> DataFrame:
    """Remove every UTF-8 byte in a substring of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the
    maximal removed ``spans`` as ``[start, end)``, and the ``kept`` bytes, which are binary because
    a span may end inside a character. Each task sorts about ``sort_size`` suffixes at a time.

    Null text is treated as an empty string. Null and duplicate ids are handled as in
    :func:`~shoppulse.llm.documents.deduplicate_by_doc_id`, and other columns are ignored.
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"min_bytes must be at least {_WORD_BYTES}")
    texts = select_texts(deduplicate_by_doc_id(docs))
    with scratch_scope(docs.sparkSession) as scratch:
        repeated_ranges = _find_repeated_ranges(
            texts, _WindowConfig(min_bytes), sort_size
        )
        ranges_by_doc = scratch.keep(
            repeated_ranges.groupBy("doc_id").agg(
                collect_list(struct("start", "end")).alias("ranges")
            )
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                yield _remove_ranges(batch[chunk_slice])

    schema = (
        "doc_id bigint, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return texts.join(ranges_by_doc, "doc_id", "left").mapInArrow(
        deduplicate_batches, schema
    )


def _find_repeated_ranges(
    texts: DataFrame, window: _WindowConfig, sort_size: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover exactly the repeated windows."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in iter_document_chunks(batches):
            yield from _scan_chunk(doc_ids, chunk, window)

    def find_bucket_repeats(pieces: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(pieces, window)

    scanned = materialize(
        texts.mapInArrow(scan_batches, f"{_RANGE_SCHEMA}, anchor bigint, bucket bigint")
    )
    anchors = drop_singleton_buckets(scanned.filter(col("bucket").isNotNull()))
    confirmed_dfs = [scanned.filter(col("bucket").isNull())]
    is_oversized = col("size") > sort_size
    sortable_dfs = [_with_piece_bytes(anchors.filter(~is_oversized), texts)]
    n_pieces = anchors.count()

    oversized = anchors.filter(is_oversized)
    width = window.offsets
    if not oversized.isEmpty():
        oversized = materialize(_with_piece_bytes(oversized, texts))
    while not oversized.isEmpty():
        duplicates, distinct = _split_duplicates_and_distinct(oversized)
        confirmed_dfs.append(duplicates)
        if width == 1:
            break
        width = max(width // _REFINEMENT_FACTOR, 1)
        refined = drop_singleton_buckets(_refine_pieces(distinct, window, width))
        sortable_dfs.append(refined.filter(~is_oversized).drop("size"))
        oversized = refined.filter(is_oversized)
        n_pieces = n_pieces + refined.count()

    n_sort_buckets = max(math.ceil(n_pieces / sort_size), 1)
    sort_bucket = pmod("bucket", lit(n_sort_buckets)).cast("int")
    pieces = (
        reduce(DataFrame.unionByName, sortable_dfs)
        .withColumn("lot", sort_bucket)
        .drop("bucket")
    )
    range_dfs = [
        map_buckets(pieces, n_sort_buckets, find_bucket_repeats, _RANGE_SCHEMA),
        *confirmed_dfs,
    ]
    return reduce(
        DataFrame.union, (df.select("doc_id", "start", "end") for df in range_dfs)
    )


def _with_piece_bytes(anchors: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each anchor's ``piece``: the document's bytes in ``[start, end)``."""
    anchor_struct = struct("start", "end", "anchor", "bucket")
    anchors_by_doc = anchors.groupBy("doc_id").agg(
        collect_list(anchor_struct).alias("anchors")
    )

    def extract_pieces(data: Column) -> Column:
        return transform(
            "anchors",
            lambda anchor: anchor.withField(
                "piece", _slice_bytes(data, anchor["start"], anchor["end"])
            ),
        )

    return texts.join(anchors_by_doc, "doc_id").select(
        "doc_id", inline(evaluate_once(col("text").cast("binary"), extract_pieces))
    )


def _split_duplicates_and_distinct(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pieces that are repeated in full, and one row per distinct piece."""
    first_occurrence = F.min(struct("doc_id", "start", "end", "anchor"))
    piece_counts = materialize(
        pieces.groupBy("piece").agg(
            count("*").alias("n"), first_occurrence.alias("first")
        )
    )
    duplicates = pieces.join(piece_counts.filter(col("n") > 1), "piece", "left_semi")
    return duplicates, piece_counts.select("first.*", "piece")


def _refine_pieces(pieces: DataFrame, window: _WindowConfig, width: int) -> DataFrame:
    """Split pieces into parts that each span at most ``width`` anchor offsets, and rebucket them.

    A part has fewer windows, so they share more bytes than the seed, and those bytes determine its
    new bucket. At width 1 they are the whole window, so only exact duplicates can still produce an
    oversized bucket.
    """
    anchor = col("anchor")
    start = col("start")
    end = col("end")
    min_offset = anchor - end + window.size
    max_offset = anchor - start
    cells = sequence(floor(min_offset / width), floor(max_offset / width))
    last_window = anchor - col("cell") * width
    first_window = last_window - (width - 1)
    new_start = greatest(start, first_window)
    new_end = least(end, last_window + window.size)
    shared_bytes = _slice_bytes(
        col("piece"), last_window - start, first_window + window.size - start
    )
    return pieces.withColumn("cell", explode(cells)).select(
        "doc_id",
        new_start.alias("start"),
        new_end.alias("end"),
        "anchor",
        xxhash64("cell", shared_bytes).alias("bucket"),
        _slice_bytes(col("piece"), new_start - start, new_end - start).alias("piece"),
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _scan_chunk(
    doc_ids: np.ndarray, texts: pa.Array, window: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's anchors, plus its locally duplicated ranges as rows with a null bucket.

    Identical pieces within a slab emit only one anchor. Periodic text would otherwise emit an
    anchor for every period.
    """
    data, bounds = concat_bytes(texts)
    words = sliding_uint64_view(data)
    seed_offsets = [
        *range(0, window.seed - _WORD_BYTES, _WORD_BYTES),
        window.seed - _WORD_BYTES,
    ]
    for slab_start in range(0, len(data) - window.size + 1, _SLAB_SIZE):
        doc_idx, start, end, anchor = _find_anchored_pieces(
            words, bounds, slab_start, window
        )
        bucket = hash_arrays(*(words[anchor + offset] for offset in seed_offsets)).view(
            np.int64
        )

        candidate_idx = np.flatnonzero(is_repeated(bucket))
        lengths = (end - start)[candidate_idx]
        order, lcp = sort_suffixes(data, start[candidate_idx], lengths)
        candidate_idx = candidate_idx[order]
        is_first = lcp < lengths[order]
        distinct_idx = np.delete(np.arange(len(doc_idx)), candidate_idx[~is_first])
        duplicate_idx = candidate_idx[is_in_duplicate_run(is_first)]

        start, end, anchor = (
            start - bounds[doc_idx],
            end - bounds[doc_idx],
            anchor - bounds[doc_idx],
        )
        columns = dict(
            doc_id=doc_ids[doc_idx], start=start, end=end, anchor=anchor, bucket=bucket
        )
        yield pa.record_batch(columns).take(distinct_idx)
        if len(duplicate_idx):
            ranges = merge_ranges(
                doc_ids[doc_idx[duplicate_idx]],
                start[duplicate_idx],
                end[duplicate_idx],
            )
            nulls = pa.nulls(len(ranges[0]), pa.int64())
            yield pa.record_batch([*ranges, nulls, nulls], names=list(columns))


def _find_anchored_pieces(
    words: np.ndarray, bounds: np.ndarray, slab_start: int, window: _WindowConfig
) -> tuple[np.ndarray, ...]:
    """Return the document index, start, end and anchor of each piece in one slab of windows.

    A window's anchor is the leftmost candidate offset whose eight bytes have the minimum hash.
    """
    n_windows = min(_SLAB_SIZE, bounds[-1] - window.size + 1 - slab_start)
    minimizers = (
        words[slab_start : slab_start + n_windows + window.offsets - 1]
        * GOLDEN_RATIO_64
        & ~_POSITION_MASK
    )
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    width = 1
    while step := min(width, window.offsets - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    # Also split runs where windows begin to cross a document boundary, and at the boundary itself.
    is_piece_start = is_run_start(minimizers)
    split_points = np.concatenate([bounds, bounds - window.size + 1]) - slab_start
    is_piece_start[split_points[(split_points >= 0) & (split_points < n_windows)]] = (
        True
    )
    run_starts = np.flatnonzero(is_piece_start)
    start = slab_start + run_starts
    end = slab_start + np.append(run_starts[1:], n_windows) + window.size - 1
    anchor = slab_start + (minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
    doc_idx = np.searchsorted(bounds, start, "right") - 1
    is_within_doc = end <= bounds[doc_idx + 1]
    return (
        doc_idx[is_within_doc],
        start[is_within_doc],
        end[is_within_doc],
        anchor[is_within_doc],
    )


def _find_repeats_in_bucket(pieces: pa.Table, window: _WindowConfig) -> pa.Table:
    """Return the byte range covered by each piece's repeated windows.

    One range per piece is enough because all of its windows overlap at the seed.
    """
    data, bounds = concat_bytes(pieces["piece"].combine_chunks())
    anchor = pieces["anchor"].to_numpy()
    bytes_before = anchor - pieces["start"].to_numpy()
    bytes_after = pieces["end"].to_numpy() - anchor
    suffix_starts = bounds[:-1] + bytes_before
    order, forward_lcp = sort_suffixes(data, suffix_starts, bytes_after)
    backward_order, backward_lcp = sort_suffixes(
        data[::-1], len(data) - suffix_starts - window.seed, bytes_before + window.seed
    )
    backward_rank = np.argsort(backward_order)[order]

    min_offset = np.full(len(order), window.offsets)
    max_offset = np.full(len(order), -1)
    for offset in range(window.offsets):
        is_group_start = forward_lcp < window.size - offset
        tied_idx = np.flatnonzero(is_in_duplicate_run(is_group_start))
        backward_group = np.cumsum(backward_lcp < window.seed + offset)[
            backward_rank[tied_idx]
        ]
        repeat_idx = order[
            tied_idx[
                is_repeated(
                    np.cumsum(is_group_start)[tied_idx] * len(bounds) + backward_group
                )
            ]
        ]
        min_offset[repeat_idx], max_offset[repeat_idx] = (
            np.minimum(min_offset[repeat_idx], offset),
            offset,
        )

    ranges = dict(
        doc_id=pieces["doc_id"],
        start=anchor - max_offset,
        end=anchor - min_offset + window.size,
    )
    return pa.table(ranges).filter(max_offset >= 0)


def _remove_ranges(chunk: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = concat_bytes(chunk["text"])
    ranges = chunk["ranges"].flatten()
    range_doc_idx = pc.list_parent_indices(chunk["ranges"]).to_numpy()
    doc_idx, start, end = merge_ranges(
        range_doc_idx, *(field.to_numpy() for field in ranges.flatten())
    )

    gaps = zip([0, *(bounds[doc_idx] + end)], [*(bounds[doc_idx] + start), len(data)])
    kept_bytes = b"".join(data[gap_start:gap_end] for gap_start, gap_end in gaps)
    n_bytes = np.diff(bounds)
    n_removed = np.bincount(doc_idx, end - start, len(n_bytes)).astype(np.int64)
    n_spans = np.bincount(doc_idx, minlength=len(n_bytes))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "spans": to_list_array(to_struct_array(start=start, end=end), n_spans),
            "kept": split_bytes(
                kept_bytes, sizes_to_offsets(n_bytes - n_removed), pa.binary()
            ),
        }
    )
