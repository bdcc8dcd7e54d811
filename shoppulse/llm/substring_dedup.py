"""Remove passages that occur in an earlier document, using De Bruijn graph compaction.

Every window of k words is an edge from its first k - 1 words to its last k - 1, and a document is
a walk over such edges.

1. Edges are shuffled by hash, without their text, to find those shared by several documents. Each
   later occurrence gets the location of the edge's first occurrence, its *source*, and the edge's
   *colour*: a hash of all its occurrences relative to the source. Two consecutive edges have the
   same colour if and only if every walk that traverses one also traverses the other, that is, if
   the node between them does not branch.
2. Edges are joined on those nodes to find the endpoints of the nonbranching paths.
3. The words of each path are verified against the words at its source location, so nothing is
   removed based on an edge hash alone.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    inline,
    lead,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from shoppulse.llm.arrays import (
    sizes_to_offsets,
    iter_chunk_slices,
    iter_document_chunks,
    is_in_duplicate_run,
    to_list_array,
    merge_ranges,
    hash_arrays,
    sizes_to_segment_ids,
    ranges,
    is_run_start,
    to_struct_array,
)
from shoppulse.llm.documents import (
    deduplicate_by_doc_id,
    evaluate_once,
    select_texts,
    split_words,
)
from shoppulse.llm.tasks import map_buckets
from shoppulse.llm.words import Words
from shoppulse.plans.lineage import materialize, scratch_scope

# Target bytes of input text per bucket. A bucket's edges are sorted together in one task.
BUCKET_BYTES = 8 << 20


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched on the original
    input, and repeats within a document are kept unless they also occur in an earlier document.
    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans`` as ``[start, end)``,
    and the remaining words joined by spaces as ``text``.

    Null text has no words, and nothing is removed from text shorter than a window. Null and
    duplicate ids are handled as in :func:`~shoppulse.llm.documents.deduplicate_by_doc_id`, and
    other columns are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(deduplicate_by_doc_id(docs))
    with scratch_scope(docs.sparkSession) as scratch:
        edges = materialize(repeated_edges(texts, window_words, bucket_bytes))
        paths = _filter_verified_paths(
            materialize(compact_nonbranching_paths(edges)), texts, window_words
        )
        paths_by_doc = scratch.keep(
            paths.groupBy("doc_id").agg(
                collect_list(struct("start", "edges")).alias("paths")
            )
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                yield _remove_repeated_paths(batch[chunk_slice], window_words)

    schema = (
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, text string"
    )
    return texts.join(paths_by_doc, "doc_id", "left").mapInArrow(
        deduplicate_batches, schema
    )


def repeated_edges(texts: DataFrame, window_words: int, bucket_bytes: int) -> DataFrame:
    """Find each document's first occurrence of every edge that an earlier document contains.

    Returns the occurrence's ``doc_id`` and word ``position``, the ``source_id`` of the first
    document containing the edge, the ``shift`` from ``position`` to the position in that source,
    and the edge's ``colour``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_buckets = math.ceil(total_bytes / bucket_bytes)

    def bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, chunk in iter_document_chunks(batches):
            edge_hash, doc_idx, position = _find_edge_occurrences(
                doc_ids, Words.split(chunk), window_words
            )
            bucket = (edge_hash >> np.uint64(32)).astype(np.uint32) % np.uint32(
                n_buckets
            )
            order = np.argsort(
                bucket.astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
            bucket_ids, sizes = np.unique(bucket, return_counts=True)
            yield pa.record_batch(
                {
                    "lot": bucket_ids.astype(np.int32),
                    "edges": to_list_array(edge_hash[order].view(np.int64), sizes),
                    "doc_ids": to_list_array(doc_ids[doc_idx[order]], sizes),
                    "positions": to_list_array(position[order].astype(np.int32), sizes),
                }
            )

    def find_bucket_repeats(bucket_rows: pa.Table) -> pa.Table:
        columns = bucket_rows.drop_columns("lot").columns
        return _find_repeat_occurrences(
            *(pc.list_flatten(column).to_numpy() for column in columns)
        )

    # Shuffle one row per chunk and bucket to avoid the overhead of one row per edge.
    bucket_schema = (
        "lot int, edges array<bigint>, doc_ids array<bigint>, positions array<int>"
    )
    occurrence_schema = (
        "doc_id bigint, position int, source_id bigint, shift int, colour int"
    )
    return map_buckets(
        texts.mapInArrow(bucket_edges, bucket_schema),
        n_buckets,
        find_bucket_repeats,
        occurrence_schema,
    )


def compact_nonbranching_paths(edges: DataFrame) -> DataFrame:
    """Compact the output of :func:`repeated_edges` into nonbranching paths.

    Returns ``doc_id``, ``start``, the number of ``edges``, ``source_id`` and ``source_start``. An
    internal node has an incoming and an outgoing edge with the same document, source and colour. A
    path starts at a node with only an outgoing edge and ends at the next with only an incoming one.
    """
    path_keys = ["doc_id", "source_id", "shift", "colour"]
    outgoing = edges.select(
        *path_keys, col("position").alias("node"), lit(True).alias("is_left")
    )
    incoming = edges.select(
        *path_keys, (col("position") + 1).alias("node"), lit(True).alias("is_entered")
    )
    endpoints = outgoing.join(
        incoming, ["doc_id", "node", *path_keys[1:]], "full"
    ).filter(col("is_left").isNull() | col("is_entered").isNull())
    end_node = lead("node").over(Window.partitionBy(path_keys).orderBy("node"))
    return (
        endpoints.withColumn("edges", end_node - col("node"))
        .filter("is_left")
        .select(
            "doc_id",
            col("node").alias("start"),
            "edges",
            "source_id",
            (col("node") + col("shift")).alias("source_start"),
        )
    )


def _filter_verified_paths(
    paths: DataFrame, texts: DataFrame, window_words: int
) -> DataFrame:
    """Keep the paths whose words have the same digest as the words at their source location."""
    duplicate_keys = ["doc_id", "start", "edges"]
    source_keys = ["source_id", "source_start", "edges"]
    spans_by_doc = (
        paths.select(duplicate_keys)
        .union(paths.select(source_keys))
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "edges")).alias("spans"))
    )

    def hash_spans(words: Column) -> Column:
        def with_digest(span: Column) -> Column:
            passage = F.slice(
                words, span["start"] + 1, span["edges"] + window_words - 1
            )
            return span.withField("digest", xxhash64(concat_ws(" ", passage)))

        return transform("spans", with_digest)

    digests = materialize(
        texts.join(spans_by_doc, "doc_id").select(
            "doc_id", inline(evaluate_once(split_words(col("text")), hash_spans))
        )
    )
    hashed_paths = paths.join(digests, duplicate_keys)
    return hashed_paths.join(
        digests.toDF(*source_keys, "digest"), [*source_keys, "digest"], "left_semi"
    )


def _find_edge_occurrences(
    doc_ids: np.ndarray, words: Words, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document index and position of each edge's first occurrence per document.

    Hot edges are salted to avoid skew. Only the first occurrence in the chunk is emitted under the
    unsalted hash. Later occurrences are duplicates regardless of other chunks, so they are emitted
    with a copy of the first, under a hash salted with the first's document id. An edge that occurs
    in every document therefore adds only one entry per chunk to its bucket.
    """
    edge_hash, edge_counts = words.windows(window_words)
    doc_idx = sizes_to_segment_ids(edge_counts)
    position = ranges(np.zeros_like(edge_counts), edge_counts)
    first_idx = _first_occurrence_indices(edge_hash)
    is_first = first_idx == np.arange(len(edge_hash))

    repeat_idx = np.flatnonzero(doc_idx != doc_idx[first_idx])
    repeat_idx = repeat_idx[
        np.unique(
            first_idx[repeat_idx] * len(edge_counts) + doc_idx[repeat_idx],
            return_index=True,
        )[1]
    ]
    salted_idx = np.union1d(repeat_idx, first_idx[repeat_idx])
    salted_hash = hash_arrays(
        edge_hash[salted_idx], doc_ids[doc_idx[first_idx[salted_idx]]]
    )
    output_idx = np.concatenate([np.flatnonzero(is_first), salted_idx])
    return (
        np.concatenate([edge_hash[is_first], salted_hash]),
        doc_idx[output_idx],
        position[output_idx],
    )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index at which its value first occurs."""
    order = np.argsort(values)
    is_group_start = is_run_start(values[order])
    first_idx = np.empty(len(values), np.int64)
    first_idx[order] = np.minimum.reduceat(order, np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return first_idx


def _find_repeat_occurrences(
    edge_hash: np.ndarray, doc_id: np.ndarray, position: np.ndarray
) -> pa.Table:
    """Return all but the first occurrence of each edge in a bucket, with its source and colour."""
    order = np.argsort(edge_hash)
    order = order[is_in_duplicate_run(is_run_start(edge_hash[order]))]
    order = order[np.lexsort((doc_id[order], edge_hash[order]))]
    is_source = is_run_start(edge_hash[order])
    doc_id = doc_id[order]
    position = position[order]

    source_idx = np.flatnonzero(is_source)
    group_id = np.cumsum(is_source) - 1
    source_id = doc_id[source_idx][group_id]
    shift = position[source_idx][group_id] - position
    colour = np.add.reduceat(hash_arrays(doc_id, shift), source_idx).astype(np.int32)[
        group_id
    ]
    occurrences = dict(
        doc_id=doc_id,
        position=position,
        source_id=source_id,
        shift=shift,
        colour=colour,
    )
    repeat_idx = np.flatnonzero(doc_id != source_id)
    return pa.table(occurrences).take(repeat_idx[np.argsort(order[repeat_idx])])


def _remove_repeated_paths(chunk: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Remove from each document every occurrence of the edges on its repeated paths."""
    words = Words.split(chunk["text"])
    edge_hash, edge_counts = words.windows(window_words)
    doc_idx = sizes_to_segment_ids(edge_counts)
    position = ranges(np.zeros_like(edge_counts), edge_counts)

    paths = chunk["paths"].flatten()
    path_doc_idx = pc.list_parent_indices(chunk["paths"]).to_numpy()
    starts = (
        sizes_to_offsets(edge_counts)[path_doc_idx] + paths.field("start").to_numpy()
    )
    is_on_path = np.zeros(len(edge_hash), bool)
    is_on_path[ranges(starts, paths.field("edges").to_numpy())] = True
    is_duplicate = is_on_path[
        _first_occurrence_indices(
            edge_hash + hash_arrays(np.arange(len(edge_counts)))[doc_idx]
        )
    ]

    position = position[is_duplicate]
    doc_idx, start, end = merge_ranges(
        doc_idx[is_duplicate], position, position + window_words
    )
    kept_word_ids = np.delete(
        words.ids, ranges(words.bounds[doc_idx] + start, end - start)
    )
    n_removed = np.bincount(doc_idx, end - start, len(edge_counts)).astype(np.int64)
    kept_words = to_list_array(
        words.vocabulary.take(kept_word_ids), words.counts - n_removed
    )
    n_spans = np.bincount(doc_idx, minlength=len(edge_counts))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "spans": to_list_array(to_struct_array(start=start, end=end), n_spans),
            "text": pc.binary_join(kept_words, " "),
        }
    )
