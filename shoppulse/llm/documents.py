"""Input normalization for document tables, and helpers for text columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    max_by,
    split,
    struct,
    transform,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by cross-document operators.

    Rows with a null id cannot be referenced and are dropped. Rows sharing an id are treated as
    duplicates, and the one whose text sorts last is kept. The duplicate check reads only the ids,
    so full rows are not shuffled if the table has no duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    canonical_row = max_by(struct("*"), struct("text"))
    return docs.groupBy("doc_id").agg(canonical_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )


def hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Mark ``df`` as the build side of a shuffle hash join with a much larger table.

    Use this for tables that grow with the corpus. ``df`` is never broadcast, so the plan is the
    same at any scale, and the larger side streams through the join without being sorted.
    """
    return df.hint("shuffle_hash")


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, WHITESPACE_PATTERN), "")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer inlines a named column into filters and lambdas, which would recompute it for
    every reference and every array element.
    """
    return transform(array(value), lambda x: func(x))[0]
