"""Predefined reports on the ``documents``, ``pages`` and ``benchmark`` tables in a data directory.

Each report applies one operator to a whole table and returns metrics and digests instead of long
texts, so results are cheap to store and compare across runs.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from shoppulse.llm import quality
from shoppulse.llm.decontamination import find_contamination
from shoppulse.llm.line_dedup import remove_repeated_lines
from shoppulse.llm.main_text import extract_main_text
from shoppulse.llm.near_dedup import JaccardConfig, near_duplicate_groups
from shoppulse.llm.packing import SEQUENCE_LENGTH, pack_pieces, tokenize_into_pieces
from shoppulse.llm.substring_dedup import remove_repeated_passages
from shoppulse.llm.suffix_dedup import remove_repeated_bytes
from shoppulse.llm.token_counts import count_tokens
from shoppulse.llm.url_filter import UrlRule, judge_urls, build_site_rules
from shoppulse.sources.catalog import table_path

SITE_RULES = build_site_rules(
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Block non-prose pages on every site: login and shopping forms, admin pages and downloads.
NO_PROSE_RULES = [
    UrlRule(glob, "block", glob)
    for glob in (
        *(
            f"**/{page}{suffix}"
            for page in ("login", "cart", "checkout")
            for suffix in ("", "/**")
        ),
        "**/wp-admin/**",
        "**/cgi-bin/**",
        *(
            f"**/*.{extension}"
            for extension in "exe zip iso jpg png gif mp? css js".split()
        ),
    )
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def default_tokenizer() -> str:
    """Return the path of the word-level tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    cleaned = remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_removed_lines", "text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte and token counts, and flag documents longer than a training sequence."""
    docs = count_tokens(
        read_corpus_table(spark, data_dir, "documents"), default_tokenizer()
    )
    return docs.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics, whether it fails a base rule, and whether it is kept."""
    docs = quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = quality.first_failed_rule(
        quality.BASE_RULES, quality.stored_metric_columns()
    ).isNotNull()
    return docs.select(
        "doc_id", *quality.METRIC_COLUMNS, base_failed.alias("base_failed"), "kept"
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, JaccardConfig(shingle_words=4))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's verdict from its matching site ``rule``, falling back to path rules."""
    pages = judge_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES + NO_PROSE_RULES
    )
    site_rule = when(col("rule").isin([rule.name for rule in SITE_RULES]), col("rule"))
    return pages.select("page_id", "host", "path", site_rule.alias("rule"), "verdict")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 13-word passages found in an earlier document."""
    docs = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    docs = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents with the default tokenizer, keeping a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(docs, default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing 200-byte substrings duplicated in the corpus."""
    docs = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
