"""Encode texts with a BPE vocabulary, skipping merges for pre-tokens that map to a single token.

BPE encodes each pre-token independently. Most pre-tokens in a corpus are vocabulary entries, but
an entry does not always encode to its own id, because the merges may never produce it. Each entry
is therefore encoded once before the job, and those that round-trip are stored in a lookup table.
"""

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoppulse.llm.arrays import sizes_to_offsets, split_bytes, concat_bytes
from shoppulse.llm.merges import BYTE_TO_UNICODE, BpeMerges
from shoppulse.llm.words import Words

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 100_000
# Longer pre-tokens are rare. They are neither cached nor batch-encoded.
_SHORT_LENGTH_THRESHOLD = 48

# The pipeline of a word-level tokenizer, as serialized in its JSON file. These steps drop
# whitespace and never match across it, so each word can be encoded independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Visible Latin-1 is already NFC, and its categories and casing are stable across Unicode versions.
_LATIN_WORD_PATTERN = "^[!-~¡-ÿ]+$"

_EncodeFn = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and the entries verified to encode as a single token.

    ``merges`` is set only for word-level tokenizers and is used to batch-encode words.
    """

    definition: str
    whole_tokens: dict[str, bytes]
    merges: BpeMerges | None

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, which only needs to exist on the calling machine."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if getattr(tokenizer.model, "dropout", None):
            raise ValueError(f"{path} uses dropout, so a text has no fixed encoding")
        whole_tokens = {
            entry: _pack_ids([token_id])
            for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
            if [token.id for token in tokenizer.model.tokenize(entry)] == [token_id]
        }
        definition = tokenizer.to_str()
        config = json.loads(definition)
        merges = BpeMerges(config["model"]) if _is_word_level(config) else None
        return cls(definition, whole_tokens, merges)


class Encoder:
    """Per-task encoder matching the ids of ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._merged_before = lru_cache(_MAX_CACHE_ENTRIES)(self._merged)

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_strings = {token.content for token in added_tokens}
        added_strings |= {
            self._normalized(token.content)
            for token in added_tokens
            if token.normalized
        }
        self._added_token = re.compile(
            "|".join(map(re.escape, added_strings)) or r"[^\s\S]"
        )

        unicode_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        ids_by_entry = {
            bytes(map(unicode_to_byte.get, entry)): ids
            for entry, ids in vocabulary.whole_tokens.items()
            if unicode_to_byte.keys() >= set(entry)
        }
        self._whole_entries = pa.array(ids_by_entry.keys(), pa.binary())
        self._whole_ids = pa.array(ids_by_entry.values(), pa.binary())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._vocabulary.merges is None:
            return _count_tokens(self._one_by_one(texts))
        words = Words.split(texts)
        counts = _count_tokens(self._encode_words(words.vocabulary))
        return np.diff(sizes_to_offsets(counts[words.ids])[words.bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._vocabulary.merges is None:
            data, offsets = concat_bytes(self._one_by_one(texts))
        else:
            data, offsets = concat_bytes(
                _encode_by_distinct_words(texts, self._encode_words)
            )
        return np.frombuffer(data, ID_TYPE), offsets // ID_TYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = (
            _to_numpy_mask(pc.match_substring_regex(words, _LATIN_WORD_PATTERN))
            & ~_to_numpy_mask(
                pc.match_substring_regex(words, self._added_token.pattern)
            )
            & (pc.binary_length(words).to_numpy() <= _SHORT_LENGTH_THRESHOLD)
        )
        return _apply_by_mask(
            words, is_plain, self._encode_plain_words, self._one_by_one
        )

    def _encode_plain_words(self, words: pa.Array) -> pa.Array:
        def delimit_pre_tokens(mixed_words: pa.Array) -> pa.Array:
            return pc.replace_substring_regex(mixed_words, _WORD_PATTERN, r"\0 ")

        words = pc.utf8_lower(words)
        pre_tokens = _apply_by_mask(
            words,
            _to_numpy_mask(pc.utf8_is_alpha(words)),
            lambda x: x,
            delimit_pre_tokens,
        )
        return _encode_by_distinct_words(pre_tokens, self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        def apply_merges(unmatched: pa.Array) -> pa.Array:
            ids, offsets = self._vocabulary.merges.encode(*concat_bytes(unmatched))
            return split_bytes(ids.tobytes(), offsets * ID_TYPE.itemsize, pa.binary())

        indices = pc.index_in(pre_tokens.cast(pa.binary()), self._whole_entries)
        matched_ids = self._whole_ids.take(indices.drop_null())
        return _apply_by_mask(
            pre_tokens,
            _to_numpy_mask(indices.is_valid()),
            lambda _: matched_ids,
            apply_merges,
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        """Encode arbitrary texts one at a time, using the library's pre-tokenizer."""
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())

    def _encode_text(self, text: str) -> bytes:
        normalized = self._normalized(text)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None or any(
            map(self._added_token.search, (text, normalized))
        ):
            return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(
            self._vocabulary.whole_tokens.get(pre_token)
            or (
                self._merged_before
                if len(pre_token) <= _SHORT_LENGTH_THRESHOLD
                else self._merged
            )(pre_token)
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        )

    def _merged(self, pre_token: str) -> bytes:
        return _pack_ids(
            [token.id for token in self._tokenizer.model.tokenize(pre_token)]
        )

    def _normalized(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)


def _is_word_level(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and BpeMerges.supports(definition["model"])
        and not any(
            token["normalized"] or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _encode_by_distinct_words(texts: pa.Array, encode: _EncodeFn) -> pa.Array:
    """Encode each distinct word once, then concatenate the results for each text."""
    words = Words.split(texts)
    data, offsets = concat_bytes(encode(words.vocabulary).take(words.ids))
    return split_bytes(data, offsets[words.bounds], pa.binary())


def _apply_by_mask(
    values: pa.Array, mask: np.ndarray, if_true: _EncodeFn, if_false: _EncodeFn
) -> pa.Array:
    """Apply ``if_true`` where ``mask`` is set and ``if_false`` elsewhere, preserving order."""
    results = pa.concat_arrays(
        [if_true(values.filter(mask)), if_false(values.filter(~mask))]
    )
    return results.take(
        np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    )


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _count_tokens(encodings: pa.Array) -> np.ndarray:
    return pc.binary_length(encodings).to_numpy().astype(np.int64) // ID_TYPE.itemsize
