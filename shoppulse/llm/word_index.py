"""Word-level suffix array for one shard of documents, with vectorized multi-pattern search."""

import numpy as np
import pyarrow.compute as pc

from shoppulse.llm.arrays import is_in_duplicate_run, is_run_start
from shoppulse.llm.words import Words

# Sentinel for the end of a pattern and for pattern words missing from the shard's vocabulary.
_NO_WORD = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort all suffixes by prefix doubling (Larsson and Sadakane, 2007).

    The last symbol must be unique. Each pass sorts only the suffixes that are still tied.
    """
    count = len(symbols)
    suffix_array = np.empty(count, np.int64)
    rank = np.empty(count, np.int64)
    positions = suffixes = np.arange(count)
    keys, prefix_len = symbols, 1
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        run_starts = is_run_start(keys[sort_order])
        suffix_array[positions] = suffixes
        rank[suffixes] = np.maximum.accumulate(positions * run_starts)
        is_tied = is_in_duplicate_run(run_starts)
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * count + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return suffix_array


class WordIndex:
    """Suffix array index for searching a ``shard`` for the suffixes of ``patterns``.

    Both are stored as concatenated texts with a sentinel after each, so matches cannot cross text
    boundaries. A pattern suffix is identified by its offset in that layout.
    """

    def __init__(self, shard: Words, patterns: Words):
        num_texts = len(shard.counts)
        self._symbols = np.insert(
            shard.ids + num_texts, shard.bounds[1:], np.arange(num_texts)
        )
        self._text_starts = shard.bounds[:-1] + np.arange(num_texts)
        self.suffixes = build_suffix_array(self._symbols)

        pattern_word_ids = (
            pc.index_in(shard.vocabulary, patterns.vocabulary).fill_null(-1).to_numpy()
        )
        shared_ids = np.flatnonzero(pattern_word_ids >= 0)
        id_to_symbol = np.full(len(patterns.vocabulary), _NO_WORD, np.int32)
        id_to_symbol[pattern_word_ids[shared_ids]] = shared_ids + num_texts
        self._patterns = np.insert(
            id_to_symbol[patterns.ids], patterns.bounds[1:], _NO_WORD
        )

    def longest(self, starts: np.ndarray) -> np.ndarray:
        """Return the length in words of each pattern suffix's longest prefix found in the shard."""
        no_limits = np.full(len(starts), len(self._patterns))
        return self._bisect(starts, no_limits, past_equals=False)[1]

    def occurrences(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of :attr:`suffixes` matching each pattern's first ``lengths`` words."""
        lower_bound, _ = self._bisect(starts, lengths, past_equals=False)
        upper_bound, _ = self._bisect(starts, lengths, past_equals=True)
        return lower_bound, upper_bound

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map shard positions to text indices and word offsets within those texts."""
        text_indices = np.searchsorted(self._text_starts, positions, "right") - 1
        return text_indices, positions - self._text_starts[text_indices]

    def _bisect(
        self, starts: np.ndarray, limits: np.ndarray, past_equals: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and longest common prefix (LCP) with a neighbor.

        The binary search skips the prefix that the pattern shares with both ends of the range.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.suffixes))
        lcp_low = np.zeros_like(low)
        lcp_high = np.zeros_like(low)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            suffix_pos = self.suffixes[mid]
            pattern_pos = starts[active]
            limit = limits[active]
            min_lcp = np.minimum(lcp_low[active], lcp_high[active])
            lcp = self._shared_words(suffix_pos, pattern_pos, min_lcp, limit)
            is_smaller = (
                self._symbols[suffix_pos + lcp] < self._patterns[pattern_pos + lcp]
            )
            go_right = np.where(lcp == limit, past_equals, is_smaller)
            low[active[go_right]], lcp_low[active[go_right]] = (
                mid[go_right] + 1,
                lcp[go_right],
            )
            high[active[~go_right]], lcp_high[active[~go_right]] = (
                mid[~go_right],
                lcp[~go_right],
            )
        return low, np.maximum(lcp_low, lcp_high)

    def _shared_words(
        self,
        suffix_pos: np.ndarray,
        pattern_pos: np.ndarray,
        min_lcp: np.ndarray,
        limit: np.ndarray,
    ) -> np.ndarray:
        lcp = min_lcp.copy()
        active = np.arange(len(suffix_pos))
        while len(active):
            offset = lcp[active]
            is_equal = (
                self._symbols[suffix_pos[active] + offset]
                == self._patterns[pattern_pos[active] + offset]
            )
            active = active[is_equal & (offset < limit[active])]
            lcp[active] += 1
        return lcp
