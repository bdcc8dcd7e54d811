"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for a single bucket within a task.

Multikey quicksort orders the suffixes by their first few bytes. It would be slow on suffixes with
long common prefixes, which are typical of duplicates, so each group that is still tied is sorted
with a blind trie. The trie reads each suffix in full only once.
"""

from collections.abc import Iterator

import numpy as np

from shoppulse.llm.arrays import (
    sizes_to_offsets,
    sliding_uint64_view,
    sizes_to_segment_ids,
    ranges,
)

# A sort key packs seven data bytes, followed by a count of how many belong to the suffix.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * size) for size in range(_KEY_BYTES + 1)], np.uint64
)

SHALLOW_DEPTH = 3 * _KEY_BYTES


def sort_suffixes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts``, truncated to ``lengths``.

    Returns the sort order and the longest common prefix (LCP) array: the number of leading bytes
    each suffix shares with its predecessor.
    """
    order = _multikey_quicksort(data, starts, lengths)
    lcp = _compute_shallow_lcp(data, starts[order], lengths[order])

    group_bounds = np.flatnonzero(np.append(lcp, 0) < SHALLOW_DEPTH)
    tied_groups = np.flatnonzero(np.diff(group_bounds) > 1)
    deep_starts = (starts + SHALLOW_DEPTH).tolist()
    ends = (starts + lengths).tolist()
    order, lcp = order.tolist(), lcp.tolist()
    for group_start, group_end in zip(
        group_bounds[tied_groups].tolist(), group_bounds[tied_groups + 1].tolist()
    ):
        trie, boundary_lcp = BlindTrie(), lcp[group_start]
        for suffix in order[group_start:group_end]:
            trie.insert(data[deep_starts[suffix] : ends[suffix]], suffix)
        for rank, (suffix, depth) in enumerate(trie.in_order(), group_start):
            order[rank], lcp[rank] = suffix, SHALLOW_DEPTH + depth
        lcp[group_start] = boundary_lcp
    return np.array(order, np.int64), np.array(lcp, np.int64)


def _multikey_quicksort(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sort suffixes by their first ``SHALLOW_DEPTH`` bytes (Bentley and Sedgewick, 1997).

    Each pass three-way partitions all active groups at once, each around a random pivot. Only the
    partition equal to the pivot advances to the next key.
    """
    words = sliding_uint64_view(data)
    order = np.arange(len(starts))
    rng = np.random.default_rng(0)
    group_start = np.array([0])
    group_size = np.array([len(starts)])
    depth = np.array([0])
    while (is_active := (group_size > 1) & (depth < SHALLOW_DEPTH)).any():
        group_start = group_start[is_active]
        group_size = group_size[is_active]
        depth = depth[is_active]
        group_id = sizes_to_segment_ids(group_size)
        positions = ranges(group_start, group_size)
        suffixes = order[positions]
        keys = _build_sort_keys(
            words, starts[suffixes], lengths[suffixes], depth[group_id]
        )
        pivots = keys[sizes_to_offsets(group_size)[:-1] + rng.integers(group_size)][
            group_id
        ]
        partition_id = 3 * group_id + (keys >= pivots) + (keys > pivots)
        order[positions] = suffixes[np.argsort(partition_id, kind="stable")]

        partition_sizes = np.bincount(
            partition_id, minlength=3 * len(group_size)
        ).reshape(-1, 3)
        group_start = (
            group_start[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        group_size = partition_sizes.ravel()
        depth = (depth[:, None] + [0, _KEY_BYTES, 0]).ravel()
    return order


def _build_sort_keys(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    key_lengths = np.clip(lengths - depths, 0, _KEY_BYTES)
    return words[starts + np.minimum(depths, lengths)] & _KEY_MASKS[
        key_lengths
    ] | key_lengths.astype(np.uint64)


def _compute_shallow_lcp(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor, capped at ``SHALLOW_DEPTH``."""
    padded = np.frombuffer(data + bytes(SHALLOW_DEPTH), np.uint8)
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, SHALLOW_DEPTH)[starts]
    is_mismatch = prefixes[1:] != prefixes[:-1]
    match_lengths = np.where(
        is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), SHALLOW_DEPTH
    )
    lcp = np.zeros(len(starts), np.int64)
    lcp[1:] = np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1]))
    return lcp


class BlindTrie:
    """A trie that stores only the branching positions of its strings (Ferragina and Grossi, 1999).

    An internal node is ``(depth, children keyed by the byte at that depth)``, and a leaf is
    ``(string, labels inserted with that string)``.
    """

    def __init__(self) -> None:
        self._top: dict[bytes, tuple] = {}

    def insert(self, string: bytes, label: int) -> None:
        """Insert a string: descend to a leaf, compare once, and branch at the first mismatch."""
        if not self._top:
            self._top[b""] = (string, [label])
            return
        key, content = self._top[b""]
        while isinstance(content, dict):
            key, content = content.get(string[key : key + 1]) or next(
                iter(content.values())
            )
        if key == string:
            content.append(label)
            return

        closest = key
        depth = _common_prefix_length(string, key)
        parent, byte = self._top, b""
        key, content = parent[byte]
        while isinstance(content, dict) and key < depth:
            parent, byte = content, string[key : key + 1]
            key, content = parent[byte]
        if key != depth:
            content = {closest[depth : depth + 1]: parent[byte]}
            parent[byte] = (depth, content)
        content[string[depth : depth + 1]] = (string, [label])

    def in_order(self) -> Iterator[tuple[int, int]]:
        """Yield ``(label, LCP length with the previous string)`` in lexicographic string order."""
        stack = [(node, 0) for node in self._top.values()]
        while stack:
            (key, content), lcp = stack.pop()
            if isinstance(content, dict):
                *larger_bytes, smallest_byte = sorted(content, reverse=True)
                stack += [(content[byte], key) for byte in larger_bytes]
                stack.append((content[smallest_byte], lcp))
            else:
                for label in content:
                    yield label, lcp
                    lcp = len(key)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8
