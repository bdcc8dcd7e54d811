"""Tests that token counts and packing match the tokenizers library, using synthetic text."""

import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shoppulse.llm.encoding import ID_TYPE, Encoder, Vocabulary
from shoppulse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from shoppulse.llm.queries import default_tokenizer
from shoppulse.llm.token_counts import count_tokens
from tests.llm.corpora import table, generate_dedup_corpus
from tests.support import collect_sorted_rows

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    *"<|endoftext|> <|ENDOFTEXT|> <|startoftext|> <| it's 'LL '' 2024 ½ ª µ ÿ ß İ ΟΔΟΣ ǅ".split(),
    *"the The e\u0301 \u0301 \u0338 \xad 語 😀 \0 \x1f \x7f \ufeff \u200b . , -".split(
        " "
    ),
    *" \t\n\r\x0b\x0c\x85\xa0\u2028\u3000",
]


@cache
def both(name: str) -> tuple[Tokenizer, Encoder]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), Encoder(Vocabulary.load(path))


def assert_encoding_matches_reference(name: str, texts: list[str]) -> None:
    reference, encoder = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected
    assert encoder.count(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=4)).map("".join),
        max_size=4,
    )
)
def test_encoding_matches_reference_for_arbitrary_text(name, texts):
    assert_encoding_matches_reference(name, texts)


def test_encoding_matches_reference_for_latin_characters():
    characters = map(chr, range(0x250))
    assert_encoding_matches_reference(
        TOKENIZER_FILES[0], [f"{c} a{c}{c}b 1{c}.{c}'{c}'s{c}" for c in characters]
    )


def test_whole_tokens_exclude_entries_unreachable_by_merges(tmp_path):
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(
        models.BPE(token_to_id, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = Vocabulary.load(str(tmp_path / "tiny.json"))
    assert token_to_id.keys() - vocabulary.whole_tokens.keys() == {"abc"}
    assert Encoder(vocabulary).count(pa.array(["abc bc ab"])).tolist() == [4]


def test_spark_token_counts_match_reference(spark):
    docs, (reference, _) = generate_dedup_corpus(seed=10), both(TOKENIZER_FILES[0])
    assert collect_sorted_rows(
        count_tokens(table(spark, docs), default_tokenizer()), "doc_id", "n_tokens"
    ) == [
        (doc_id, len(reference.encode(docs[doc_id] or "", add_special_tokens=False)))
        for doc_id in sorted(docs)
    ]


@settings(deadline=None, database=None)
@given(st.integers(1, 40), st.integers(0, 2**32))
def test_best_fit_selects_fullest_bin_with_enough_capacity(capacity, seed):
    lengths = random.Random(seed).choices(range(1, capacity + 1), k=60)
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        best_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        assert offset == bin_loads[bin_id] == best_load
        bin_loads[bin_id] += length


def test_packed_sequences_round_trip_every_document(spark):
    docs, (reference, _) = generate_dedup_corpus(seed=11), both(TOKENIZER_FILES[0])
    docs |= {1000 + size: "the " * size for size in (62, 63, 64, 127, 128)}
    pieces_df = tokenize_into_pieces(
        table(spark, docs), default_tokenizer(), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64, shard_pieces=200)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert max(map(len, sequences.values())) == 64 * ID_TYPE.itemsize

    restored = {doc_id: [] for doc_id in docs}
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    for doc_id, piece, start, length, sequence_id, offset in placements:
        assert start == 64 * piece == len(restored[doc_id])
        ids = np.frombuffer(sequences[sequence_id], ID_TYPE)
        restored[doc_id] += ids[offset : offset + length].tolist()
    assert restored == {
        doc_id: [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in docs.items()
    }
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 64, 200)
    ) == collect_sorted_rows(packed_df)
