"""Brute-force reference implementations of the corpus operators. ``docs`` maps IDs to text."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from hashlib import sha256
from itertools import combinations, groupby

Docs = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(items: list, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def digest(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = windows(doc_words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def are_similar(left: set, right: set) -> bool:
    return 100 * len(left & right) >= 80 * len(left | right)


def find_near_duplicates(docs: Docs, size: int) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in docs.items():
        doc_words = words(lower(text))
        shingles[doc_id] = (
            set(windows(doc_words, min(size, len(doc_words)))) if doc_words else set()
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {pair for ids in posting_lists for pair in combinations(ids, 2)}
    edges = [
        (a, b) for a, b in candidate_pairs if are_similar(shingles[a], shingles[b])
    ]
    cluster_ids = connected_components(docs, edges)
    return [
        (d, len(shingles[d]), cluster_ids[d], cluster_ids[d] == d) for d in sorted(docs)
    ]


def remove_duplicate_passages(docs: Docs, size: int) -> list[tuple]:
    """Return ``doc_id``, word count, removed word count and remaining text for each document."""
    seen, rows = set(), []
    for doc_id in sorted(docs):
        doc_words = words(docs[doc_id])
        duplicate_starts = [
            start
            for start, ngram in enumerate(windows(doc_words, size))
            if ngram in seen
        ]
        removed_positions = {
            start + n for start in duplicate_starts for n in range(size)
        }
        seen.update(windows(doc_words, size))
        remaining_text = " ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed_positions
        )
        rows.append((doc_id, len(doc_words), len(removed_positions), remaining_text))
    return rows


def remove_duplicate_byte_spans(docs: Docs, size: int) -> list[tuple]:
    """Return ``doc_id``, byte count, removed byte and span counts, and remaining bytes per doc."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(docs.items())}

    def iter_byte_ngrams(data: bytes) -> Iterable[bytes]:
        return (data[start : start + size] for start in range(len(data) - size + 1))

    counts = Counter(
        hash(ngram) for data in encoded.values() for ngram in iter_byte_ngrams(data)
    )
    rows = []
    for doc_id, data in encoded.items():
        removal_mask = bytearray(len(data))
        for start, ngram in enumerate(iter_byte_ngrams(data)):
            if counts[hash(ngram)] > 1:
                removal_mask[start : start + size] = b"\1" * size
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                remaining_bytes,
            )
        )
    return rows


def extract_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def detect_contamination(docs: Docs, items: list[tuple], size: int = 13) -> list[tuple]:
    """Return ``doc_id``, total and matched word counts, matched item IDs and contamination flag."""
    inverted_index = defaultdict(set)
    for item_id, text in items:
        if tokens := extract_normalised_words(text):
            for ngram in windows(tokens, min(size, len(tokens))):
                inverted_index[ngram].add(item_id)
    rows = []
    for doc_id in sorted(docs):
        tokens = extract_normalised_words(docs[doc_id])
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, inverted_index)):
            for start, ngram in enumerate(windows(tokens, length)):
                if ngram in inverted_index:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= inverted_index[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        rows.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(map(str, matched_item_ids)),
                is_contaminated,
            )
        )
    return rows
