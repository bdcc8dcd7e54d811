"""Allow or block URLs using glob rules compiled into a single bit-parallel automaton.

Each glob character maps to one bit of a multi-word state vector. One shift, two ANDs and an OR per
byte advance all rules (Shift-And; Navarro and Raffinot, 2002), vectorized with NumPy over a batch
of URLs. Matching time is linear in the URL length, regardless of wildcards.

Rules are matched against the canonical URL: a dot, the lowercased host and the path, as in
``.www.example.com/en/1``. The leading dot lets ``*.example.com`` also match the bare domain.
"""

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from shoppulse.llm.arrays import concat_bytes
from shoppulse.llm.documents import null_to_empty
from shoppulse.llm.tasks import broadcast

Verdict = Literal["allow", "block"]

# The automaton is broadcast to every executor and takes 64 bytes per state bit.
MAX_STATE_BITS = 1 << 20

_STATE_WORDS_PER_BATCH = 1 << 18
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)

_ALL_BYTES = list(range(256))
_NON_SLASH_BYTES = [byte for byte in _ALL_BYTES if byte != ord("/")]
_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_LEADING_BYTES = [byte for byte in _NON_SLASH_BYTES if byte not in _CONTINUATION_BYTES]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule whose ``glob`` must match the entire canonical URL.

    ``*`` matches any text without a slash, ``**`` any text, and ``?`` one non-slash character.
    A backslash escapes the next character.
    """

    name: str
    verdict: Verdict
    glob: str


def build_site_rules(*sites: tuple[Verdict, str, str]) -> list[UrlRule]:
    """Build rules from ``(verdict, host, path)`` tuples, named by host and path, longest first.

    Each rule matches URLs on its host or any subdomain that have its path as a prefix.
    """
    rules = []
    for verdict, host, path in sites:
        if not path.startswith("/"):
            raise ValueError(f"the path of a rule for {host} must start with a slash")
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host.encode().lower().decode() + path)
        rules.append(UrlRule(host + path, verdict, f"*.{escaped}**"))
    return sorted(rules, key=lambda rule: -len(rule.name))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: Verdict = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns, replacing any that already exist.

    The first rule that matches a row's ``url`` sets the verdict. If none matches, ``rule`` is null
    and the verdict is ``default``. The host follows the first ``://`` and is ASCII-lowercased; the
    path excludes the query and fragment. Both are empty if the URL is null or has no ``://``.
    Rows are evaluated independently without a shuffle, so duplicates are allowed.
    """
    automaton = broadcast(pages.sparkSession, GlobAutomaton(rules))

    @arrow_udf("struct<rule: string, verdict: string>")
    def match_first_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for urls in batches:
            yield automaton.value.decide(urls)

    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", match_first_rule(concat(lit("."), "host", "path")))
        .withColumn("verdict", coalesce("rule.verdict", lit(default)))
        .withColumn("rule", col("rule.rule"))
    )


class GlobAutomaton:
    """Glob rules compiled to Shift-And bitmasks, with one row per byte value.

    Each glob has a start bit plus one bit per byte it must consume. ``_enters`` holds the bits that
    a byte can advance to from the previous bit, and ``_stays`` holds the wildcard self-loops. No
    transition leads into a start bit, so state cannot leak from one glob into the next.
    """

    def __init__(self, rules: Sequence[UrlRule]):
        num_bits = sum(len(rule.glob.encode()) + 1 for rule in rules)
        if num_bits > MAX_STATE_BITS:
            raise ValueError(
                f"the rules need {num_bits} bits of state, and {MAX_STATE_BITS} fit"
            )
        num_words = num_bits // 64 + 1
        self._enters, self._stays = np.zeros((2, 256, num_words), np.uint64)
        self._starts, self._finals = np.zeros((2, 1, num_words), np.uint64)
        final_bits = [-1]
        for rule in rules:
            final_bits.append(self._add(rule.glob, final_bits[-1] + 1))
        self._final_bits = np.array(final_bits[1:])
        self._outcomes = pa.array(
            [(rule.name, rule.verdict) for rule in rules],
            pa.struct({"rule": pa.string(), "verdict": pa.string()}),
        )

    def decide(self, texts: pa.Array) -> pa.Array:
        """Return the name and verdict of each text's first matching rule, or null if none."""
        batch_size = max(_STATE_WORDS_PER_BATCH // self._starts.size, 1)
        matches = [
            self._first_fits(texts[i : i + batch_size])
            for i in range(0, len(texts), batch_size)
        ]
        rule_indices = np.concatenate([np.empty(0, np.int64), *matches])
        return self._outcomes.take(pa.array(rule_indices, mask=rule_indices < 0))

    def _add(self, glob: str, bit: int) -> int:
        """Compile a glob into the masks starting at ``bit``, and return its final bit."""
        _set_bit(self._starts, [0], bit)
        for token in _GLOB_TOKEN_PATTERN.findall(glob):
            if token in ("*", "**"):
                _set_bit(
                    self._stays, _NON_SLASH_BYTES if token == "*" else _ALL_BYTES, bit
                )
            elif token == "?":
                bit += 1
                _set_bit(self._enters, _LEADING_BYTES, bit)
                _set_bit(self._stays, _CONTINUATION_BYTES, bit)
            else:
                for byte in token[-1].encode():
                    bit += 1
                    _set_bit(self._enters, [byte], bit)
        _set_bit(self._finals, [0], bit)
        return bit

    def _first_fits(self, texts: pa.Array) -> np.ndarray:
        data, offsets = concat_bytes(texts)
        data = np.frombuffer(data, np.uint8)
        lengths = np.diff(offsets)
        states = np.repeat(self._starts, len(texts), axis=0)
        active = np.arange(len(texts))
        for position in range(lengths.max()):
            active = active[lengths[active] > position]
            state = states[active]
            byte = data[offsets[active] + position]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            states[active] = shifted & self._enters[byte] | state & self._stays[byte]

        accepted = states & self._finals
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(texts)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(
            ~bits & (bits - np.uint64(1))
        )
        return np.where(
            bits != 0, np.searchsorted(self._final_bits, lowest_set_bit), -1
        )


def _set_bit(masks: np.ndarray, rows: list[int], bit: int) -> None:
    masks[rows, bit // 64] |= np.uint64(1 << bit % 64)
