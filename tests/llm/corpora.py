"""Small synthetic test corpora that cover edge cases."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.llm.brute_force import Docs
from tests.support import create_df

SCHEMA = "doc_id bigint, text string"


def table(spark: SparkSession, docs: Docs, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame of documents, hash-partitioned so they are not ordered by ID."""
    return create_df(spark, SCHEMA, list(docs.items())).repartition(
        num_partitions, "doc_id"
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that rarely repeat, some with non-ASCII characters."""
    return [
        "".join(rng.choices("abcdefghijklmnopéß語", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = generate_random_words(rng, rng.randrange(3))
    return words


def generate_dedup_corpus(seed: int) -> Docs:
    """Generate exact and near duplicates, shared passages, periodic text and unusual whitespace."""
    rng = random.Random(seed)
    passages = [
        generate_random_words(rng, count) for count in (3, 12, 13, 14, 30, 60, 150)
    ]
    texts = [
        None,
        "",
        " \t\n",
        "a" * 700,
        "a" * 230,
        "ab " * 150,
        "x y " * 9,
        "😀" * 51 + "😁",
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(4)]
    texts += [" ".join(passage) for passage in passages for _ in range(2)]
    texts += [
        " ".join(apply_random_edits(rng, passages[-1], rng.randrange(1, 9)))
        for _ in range(25)
    ]
    for _ in range(40):
        parts = [
            rng.choice([*passages[:-1], generate_random_words(rng, 20)])
            for _ in range(rng.randint(1, 4))
        ]
        words = [word for part in parts for word in part[rng.randrange(3) :]]
        texts.append(rng.choice([" ", " ", "\t\r\n", "\x0b\x0c", "\xa0"]).join(words))
    texts.append(" ".join(passages[-1]).upper())
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rng.shuffle(ids)
    return dict(zip(ids, texts))
