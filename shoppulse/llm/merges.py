"""Apply byte-level BPE merges to batches of pre-tokens using vectorized operations."""

import numpy as np
import pandas as pd

from shoppulse.llm.arrays import sizes_to_offsets

# A byte-level vocabulary maps visible bytes to themselves, and the rest to U+0100 and above.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]

_NO_MERGE = np.iinfo(np.uint32).max


class BpeMerges:
    """Merge table built from a tokenizer file's ``model``, which must pass :meth:`supports`."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner = np.array([vocab[char] for char in BYTE_TO_UNICODE], np.uint32)
        self._last = np.array(
            [vocab[char + suffix] for char in BYTE_TO_UNICODE], np.uint32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in model["merges"]], np.uint32
        )

    @staticmethod
    def supports(model: dict) -> bool:
        """Return whether the model is a BPE that covers every byte and has no duplicate merges."""
        if model["type"] != "BPE" or model["continuing_subword_prefix"]:
            return False
        suffixes = {"", model["end_of_word_suffix"] or ""}
        has_all_bytes = all(
            char + suffix in model["vocab"]
            for char in BYTE_TO_UNICODE
            for suffix in suffixes
        )
        return has_all_bytes and len(set(map(tuple, model["merges"]))) == len(
            model["merges"]
        )

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode short pre-tokens concatenated in ``data``, returning ids and pre-token offsets.

        Pre-tokens with the same number of symbols form one matrix. Each row merges its lowest-rank
        pair, taking the leftmost on ties, then moves to the matrix that is one symbol narrower.
        """
        data = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        token_counts = np.zeros_like(lengths)
        finished = []
        pending = None
        for width in range(lengths.max(initial=0), 0, -1):
            rows = np.flatnonzero(lengths == width)
            state = rows, *self._unmerged(data[offsets[rows, None] + np.arange(width)])
            rows, symbols, ranks = (
                map(np.concatenate, zip(state, pending)) if pending else state
            )

            best_pos = ranks.argmin(axis=1)
            best_rank = ranks[np.arange(len(rows)), best_pos]
            is_done = best_rank == _NO_MERGE
            finished.append((rows[is_done], symbols[is_done]))
            token_counts[rows[is_done]] = width
            if width > 1:
                pending = rows[~is_done], *self._merge(
                    symbols, ranks, best_pos, best_rank
                )

        offsets = sizes_to_offsets(token_counts)
        token_ids = np.empty(offsets[-1], np.uint32)
        for rows, symbols in finished:
            token_ids[offsets[rows, None] + np.arange(symbols.shape[1])] = symbols
        return token_ids, offsets

    def _unmerged(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each byte's initial symbol and the rank of its merge with the next symbol."""
        symbols = self._inner[data]
        ranks = np.full(data.shape, _NO_MERGE, np.uint32)
        symbols[:, -1] = self._last[data[:, -1]]
        ranks[:, :-1] = self._ranks(symbols[:, :-1], symbols[:, 1:])
        return symbols, ranks

    def _merge(
        self,
        symbols: np.ndarray,
        ranks: np.ndarray,
        best_pos: np.ndarray,
        best_rank: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's best merge and drop rows with none. Only adjacent ranks are updated."""
        width = symbols.shape[1] - 1
        has_merge = best_rank != _NO_MERGE
        best_pos = best_pos[has_merge]
        keep_mask = np.repeat(has_merge[:, None], width + 1, axis=1)
        keep_mask[has_merge, best_pos + 1] = False
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]

        flat_pos = np.arange(len(best_pos)) * width + best_pos
        symbols[flat_pos], ranks[flat_pos] = (
            self._merged[best_rank[has_merge]],
            _NO_MERGE,
        )
        changed = np.concatenate(
            [flat_pos[best_pos > 0] - 1, flat_pos[best_pos < width - 1]]
        )
        ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return symbols.reshape(-1, width), ranks.reshape(-1, width)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        # get_indexer returns -1 for a pair with no merge, which wraps to _NO_MERGE as a uint32.
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )
