"""The words of a chunk of texts as flat arrays, for the code that runs inside tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shoppulse.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    split_bytes,
    concat_bytes,
    ranges,
)

# Byte translations that are applied before splitting. Bytes outside ASCII always stay.
LOWER_CASE = bytes(range(256)).lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


@dataclass(frozen=True)
class Words:
    """The words of all texts, end to end, as ``ids`` into their distinct ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation: bytes | None = None) -> "Words":
        """Cut texts, none of them null, at ASCII white space."""
        data, bounds = concat_bytes(texts)
        parts = pc.ascii_split_whitespace(
            split_bytes(data.translate(translation), bounds, pa.string())
        )
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        word_bounds = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), word_bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(
        self, size: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit hash of every ``size`` consecutive words of a text, and their number per text.

        With ``pad_short``, a text of fewer words, but not of none, is one window.
        """
        distinct = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        counts = self.counts
        places = sizes_to_offsets(np.maximum(counts, size))
        padded = np.zeros(places[-1] + size, np.uint64)
        padded[ranges(places[:-1], counts)] = word_hashes[self.ids]

        hashes = np.zeros(places[-1], np.uint64)
        for offset in range(size):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= GOLDEN_RATIO_64
        window_counts = np.maximum(counts - size + 1, (counts > 0) & pad_short)
        return hashes[ranges(places[:-1], window_counts)], window_counts
