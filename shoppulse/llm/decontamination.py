"""Find benchmark text in training documents with suffix arrays, and remove those documents.

Each task builds a suffix array for one document shard at a time and binary-searches it for every
suffix of every benchmark item. The documents are not shuffled. The benchmark is broadcast in blocks
of bounded size, with one pass over the documents per block.

Tokenization lowercases A to Z and treats runs of letters, digits and non-ASCII characters as words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    min_by,
    sort_array,
    struct,
)

from shoppulse.llm.arrays import (
    iter_document_chunks,
    to_list_array,
    merge_ranges,
    sizes_to_segment_ids,
    ranges,
    to_struct_array,
)
from shoppulse.llm.documents import deduplicate_by_doc_id, null_to_empty, select_texts
from shoppulse.llm.tasks import broadcast
from shoppulse.llm.word_index import WordIndex
from shoppulse.llm.words import LOWER_CASE_WITHOUT_PUNCTUATION, Words
from shoppulse.plans.lineage import materialize, scratch_scope

BLOCK_CHARS = 8 << 20


@dataclass(frozen=True)
class ContaminationConfig:
    """Settings for n-gram contamination detection.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is
    shorter. A document is contaminated if matching windows cover at least ``min_percent`` percent
    of its words. Each broadcast block holds up to ``block_chars`` characters of the benchmark, or a
    single longer item.
    """

    window_words: int = 13
    min_percent: int = 5
    block_chars: int = BLOCK_CHARS


@dataclass(frozen=True)
class _Block:
    """A block of benchmark items, with the ``item`` index and word ``offset`` of each suffix."""

    item_ids: pa.Array
    words: Words
    item: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, item_ids: list[str | None], texts: list[str]) -> "_Block":
        words = Words.split(
            pa.array(texts, pa.string()), LOWER_CASE_WITHOUT_PUNCTUATION
        )
        offset = ranges(np.zeros_like(words.counts), words.counts)
        return cls(
            pa.array(item_ids, pa.string()),
            words,
            sizes_to_segment_ids(words.counts),
            offset,
        )

    @property
    def starts(self) -> np.ndarray:
        """The start position of each suffix, as used by :class:`WordIndex`."""
        return np.arange(len(self.item)) + self.item


_SearchFn = Callable[[np.ndarray, Words, _Block], pa.RecordBatch]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``matches`` and ``contaminated``.
    ``benchmark`` must have ``item_id`` and ``text``. ``matches`` lists the word spans
    ``[start, end)`` matched by each item, and ``item_ids`` lists those items' ids as sorted strings.

    Null text on either side is treated as empty and matches nothing. Items with the same id count
    as one; an item with a null id still matches but is omitted from ``item_ids``. Null and
    duplicate document ids are handled by :func:`~shoppulse.llm.documents.deduplicate_by_doc_id`,
    and other columns are ignored.
    """
    return _score_contamination(
        select_texts(deduplicate_by_doc_id(docs)), benchmark, config
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the rest unchanged."""
    docs = deduplicate_by_doc_id(docs)
    contaminated_ids = (
        _score_contamination(select_texts(docs), benchmark, config)
        .filter("contaminated")
        .select("doc_id")
    )
    contaminated_ids = materialize(contaminated_ids)
    return docs.join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 5,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find each benchmark suffix's longest prefix match in the corpus, if at least ``min_words``.

    Returns ``item_id``, the word ``offset`` in the item, the ``length`` of the longest match in any
    shard, and its first location as ``doc_id`` and word ``position``. Nulls and duplicate ids are
    handled as in :func:`find_contamination`.
    """

    def search_shard(
        doc_ids: np.ndarray, shard: Words, block: _Block
    ) -> pa.RecordBatch:
        index = WordIndex(shard, block.words)
        lengths = index.longest(block.starts)
        is_match = lengths >= max(min_words, 1)
        suffix_ranges = zip(
            *index.occurrences(block.starts[is_match], lengths[is_match])
        )
        first_positions = np.array(
            [index.suffixes[lo:hi].min() for lo, hi in suffix_ranges], np.int64
        )
        doc_indices, positions = index.locate(first_positions)
        return pa.record_batch(
            {
                "item_id": block.item_ids.take(block.item[is_match]),
                "offset": block.offset[is_match],
                "length": lengths[is_match],
                "doc_id": doc_ids[doc_indices],
                "position": positions,
            }
        )

    schema = (
        "item_id string, offset bigint, length bigint, doc_id bigint, position bigint"
    )
    match = struct("length", "doc_id", "position")
    longest_match = min_by(match, struct(-col("length"), "doc_id", "position"))
    with scratch_scope(docs.sparkSession) as scratch:
        shard_matches = _search_shards(
            select_texts(deduplicate_by_doc_id(docs)),
            benchmark,
            block_chars,
            search_shard,
            schema,
        )
        corpus_matches = shard_matches.groupBy("item_id", "offset").agg(
            longest_match.alias("best")
        )
        return scratch.keep(corpus_matches.select("item_id", "offset", "best.*"))


def _score_contamination(
    texts: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    def search_shard(
        doc_ids: np.ndarray, shard: Words, block: _Block
    ) -> pa.RecordBatch:
        matches = _find_window_matches(shard, block, config.window_words)
        return pa.record_batch(
            dict(doc_id=doc_ids, n_words=shard.counts, matches=matches)
        )

    schema = (
        "doc_id bigint, n_words bigint, "
        "matches array<struct<start: bigint, end: bigint, item_id: string>>"
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    all_matches = sort_array(array_distinct(flatten(collect_list("matches"))))
    item_ids = sort_array(array_distinct(array_compact("matches.item_id")))
    is_contaminated = (n_hit > 0) & (100 * n_hit >= config.min_percent * n_words)
    with scratch_scope(texts.sparkSession) as scratch:
        return scratch.keep(
            _search_shards(texts, benchmark, config.block_chars, search_shard, schema)
            .groupBy("doc_id", "n_words")
            .agg(all_matches.alias("matches"))
            .withColumns(
                {"n_hit": _count_covered_words(col("matches")), "item_ids": item_ids}
            )
            .withColumn("contaminated", is_contaminated)
        )


def _find_window_matches(
    shard: Words, block: _Block, window_words: int
) -> pa.ListArray:
    """Return the merged word spans that match each item's windows, per document in the shard."""
    index = WordIndex(shard, block.words)
    window_sizes = np.minimum(block.words.counts[block.item], window_words)
    is_match = index.longest(block.starts) >= window_sizes
    lo, hi = index.occurrences(block.starts[is_match], window_sizes[is_match])
    # Deduplicate windows that occur more than once in the same item.
    item_indices, window_sizes, lo, hi = np.unique(
        [block.item[is_match], window_sizes[is_match], lo, hi], axis=1
    )

    window_indices = sizes_to_segment_ids(hi - lo)
    positions = index.suffixes[ranges(lo, hi - lo)]
    item_indices, starts, ends = merge_ranges(
        item_indices[window_indices],
        positions,
        positions + window_sizes[window_indices],
    )
    order = np.argsort(starts)
    doc_indices, word_offsets = index.locate(starts[order])
    matches = to_struct_array(
        start=word_offsets,
        end=word_offsets + (ends - starts)[order],
        item_id=block.item_ids.take(item_indices[order]),
    )
    return to_list_array(matches, np.bincount(doc_indices, minlength=len(shard.counts)))


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by the union of the spans, which must be sorted by start."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return struct(covered.alias("covered"), max_end.alias("reached"))

    def merge_span(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reached"], match["end"])
        newly_covered = max_end - greatest(acc["reached"], match["start"])
        return make_state(acc["covered"] + newly_covered, max_end)

    zero = lit(0).cast("bigint")
    return aggregate(matches, make_state(zero, zero), merge_span)["covered"]


def _search_shards(
    texts: DataFrame,
    benchmark: DataFrame,
    block_chars: int,
    search_fn: _SearchFn,
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of shard and benchmark block, and union the results."""

    def search_block(block: _Block) -> DataFrame:
        broadcast_block = broadcast(texts.sparkSession, block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for doc_ids, chunk in iter_document_chunks(batches):
                shard = Words.split(chunk, LOWER_CASE_WITHOUT_PUNCTUATION)
                yield search_fn(doc_ids, shard, broadcast_block.value)

        results = materialize(texts.mapInArrow(search_partition, schema))
        broadcast_block.destroy()
        return results

    return reduce(
        DataFrame.unionByName,
        map(search_block, _iter_benchmark_blocks(benchmark, block_chars)),
    )


def _iter_benchmark_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[_Block]:
    """Yield the benchmark in blocks. An empty benchmark yields one empty block."""
    items = benchmark.select(col("item_id").cast("string"), null_to_empty("text"))
    item_ids, texts, char_count = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and char_count + len(text) > block_chars:
            yield _Block.of(item_ids, texts)
            item_ids, texts, char_count = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        char_count += len(text) + 1
    yield _Block.of(item_ids, texts)
