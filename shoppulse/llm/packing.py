"""Pack tokenized documents into training sequences using best-fit decreasing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces are hash-partitioned into shards of bounded size, each with the same length
distribution, and the shards are packed in parallel.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoppulse.llm.arrays import (
    sizes_to_offsets,
    split_bytes,
    iter_document_chunks,
    sizes_to_segment_ids,
    ranges,
)
from shoppulse.llm.documents import deduplicate_by_doc_id, select_texts
from shoppulse.llm.encoding import ID_TYPE, Encoder
from shoppulse.llm.token_counts import broadcast_vocabulary
from shoppulse.plans.lineage import materialize

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 50_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids``, as little-endian uint32 values. A null or empty text yields only ``eos_token_id``.
    Null and duplicate ids are handled as in :func:`~shoppulse.llm.documents.deduplicate_by_doc_id`,
    and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for doc_ids, texts in iter_document_chunks(batches):
            token_ids, offsets = encoder.encode(texts)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_index = sizes_to_segment_ids(piece_counts)
            piece_index = ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_index] - piece_index * capacity, capacity
            )
            data = np.insert(token_ids, offsets[1:], eos_token_id).tobytes()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[doc_index],
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": lengths,
                    "ids": split_bytes(
                        data, sizes_to_offsets(lengths) * ID_TYPE.itemsize, pa.binary()
                    ),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    texts = select_texts(deduplicate_by_doc_id(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    return texts.mapInArrow(tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any columns with those names.

    Pieces are keyed by ``doc_id`` and ``piece``, which also break ties, and have a ``length`` from
    1 to ``capacity``. Sequences are filled contiguously from offset 0. Only these three columns are
    shuffled to the packing tasks, with roughly ``shard_pieces`` rows per shard.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    n_shards = max(math.ceil(pieces.count() / shard_pieces), 1)
    key_cols = ["doc_id", "piece"]

    def pack_shard(shard_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), *((name, "ascending") for name in key_cols)]
        )
        bin_ids, offsets = pack_best_fit(table["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids) * n_shards + shard_key[0].as_py()
        result = table.select(key_cols).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return result.append_column("offset", pa.array(offsets))

    schema = (
        StructType([*pieces[key_cols].schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    assignments = (
        pieces.select(
            *key_cols, "length", pmod(xxhash64(*key_cols), lit(n_shards)).alias("shard")
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )
    return pieces.join(assignments, key_cols)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` per ``sequence_id`` and collect its ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin it fits in. Return bin ids and offsets."""
    open_bins, n_bins = BinCapacityTree(capacity), 0
    bin_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {capacity}"
            )
        remaining = open_bins.tightest(length)
        if remaining:
            bin_id = open_bins.take(remaining)
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        if remaining > length:
            open_bins.put(bin_id, remaining - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
    return bin_ids, offsets


class BinCapacityTree:
    """A segment tree with a leaf for each remaining capacity.

    Each node stores the maximum remaining capacity of any bin in its subtree, or 0 if there is
    none. Every operation is O(log capacity), regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int:
        """Return the smallest remaining capacity that fits ``length``, or 0 if no bin fits it."""
        if self._largest[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def put(self, bin_id: int, remaining: int) -> None:
        """Insert a bin, indexed by its remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take(self, remaining: int) -> int:
        """Remove and return a bin with the given remaining capacity."""
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._largest[node] = self._largest[2 * node + 1] or self._largest[2 * node]
