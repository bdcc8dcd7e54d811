"""Count document tokens using the whole-token fast path in :mod:`shoppulse.llm.encoding`."""

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shoppulse.llm.arrays import iter_chunk_slices
from shoppulse.llm.documents import null_to_empty
from shoppulse.llm.encoding import Encoder, Vocabulary
from shoppulse.llm.tasks import broadcast

_MAX_FILE_BYTES = 128 << 20


def broadcast_vocabulary(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Load a tokenizer's vocabulary, verifying its whole tokens once, and broadcast it."""
    if os.path.getsize(tokenizer_file) > _MAX_FILE_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to send to every executor")
    return broadcast(spark, Vocabulary.load(tokenizer_file))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of each row's full ``text``.

    ``tokenizer_file`` is a JSON file from the ``tokenizers`` library, and counts match that
    library's with no added tokens, truncation or padding. A special token's string in the text
    counts as that token. Null or empty text has zero tokens. Rows are processed independently, so
    ids may be null or duplicated, and no shuffle is needed.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_file)

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                yield pa.array(encoder.count(texts[chunk_slice]))

    return docs.withColumn(
        "n_tokens", count_tokens_udf(make_valid_utf8(null_to_empty("text")))
    )
