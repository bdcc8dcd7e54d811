"""Lower bounds on the edit distance of two lines, far cheaper to compute than the exact distance.

A pair whose bound exceeds the maximum edit distance can be pruned with no false negatives.
Mapping different characters to the same one never increases the distance, so the bounds stay valid.
"""

from functools import reduce
from itertools import cycle, islice
from operator import add
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    bit_count,
    call_function,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    translate,
    when,
)

from shoppulse.llm.documents import evaluate_once

_SEGMENT_LENGTH = 3
_LATIN_1 = "ISO-8859-1"
# UTF-8 continuation bytes, which end non-ASCII characters, and the letters they are counted as.
_CONTINUATION_CHARS = bytes(range(0x80, 0xC0)).decode(_LATIN_1)
_REPLACEMENT_CHARS = "".join(islice(cycle(ascii_lowercase), len(_CONTINUATION_CHARS)))
# Letters are counted by removing them, so putting frequent ones first leaves less text to scan.
_COUNTED_CHARS = " etnaiosrhlducmgbpfwyvkzqjx0"
_COUNT_BITS = 16
_COUNTS_PER_LONG = 4
_PACKED_FIELD_OFFSETS = {
    f"from_{offset}": offset
    for offset in range(0, len(_COUNTED_CHARS), _COUNTS_PER_LONG)
}


def last_utf8_bytes(line: Column) -> Column:
    """Return the last UTF-8 byte of each character, since only bytes have constant-time indexing."""
    is_ascii = octet_length(line) == length(line)
    return when(is_ascii, line.cast("binary")).otherwise(
        encode(_to_single_byte_chars(line), _LATIN_1)
    )


def pack_letter_counts(line: Column) -> Column:
    """Pack per-letter counts into longs, encoded so that incrementing a count flips a single bit."""

    def remove_letter(acc: Column, letter: Column) -> Column:
        return concat(array(replace(acc[0], letter)), acc)

    def pack_counts(remainders: Column) -> Column:
        def encode_count(index: int) -> Column:
            count = octet_length(remainders[index + 1]) - octet_length(
                remainders[index]
            )
            # Johnson code: as the count rises, a run of ones shifts into the bit field and out again.
            mask = lit(2**_COUNT_BITS - 1).cast("bigint")
            shifted = call_function("shiftleft", mask, count % (2 * _COUNT_BITS))
            code = shiftright(shifted, _COUNT_BITS).bitwiseAND(mask)
            return shiftleft(code, index % _COUNTS_PER_LONG * _COUNT_BITS)

        def pack_long(offset: int) -> Column:
            return reduce(
                add, map(encode_count, range(offset, offset + _COUNTS_PER_LONG))
            )

        return struct(
            *(
                pack_long(offset).alias(name)
                for name, offset in _PACKED_FIELD_OFFSETS.items()
            )
        )

    is_ascii = octet_length(line) == length(line)
    text = when(is_ascii, line).otherwise(
        translate(_to_single_byte_chars(line), _CONTINUATION_CHARS, _REPLACEMENT_CHARS)
    )
    return aggregate(lit(list(_COUNTED_CHARS)), array(text), remove_letter, pack_counts)


def count_unmatched_letters(left_counts: Column, right_counts: Column) -> Column:
    """Return a lower bound on two lines' unmatched letters, given their :func:`pack_letter_counts`.

    Each edit contributes at most two to the sum of this count and the difference in length.
    """
    return reduce(
        add,
        (
            bit_count(left_counts[name].bitwiseXOR(right_counts[name]))
            for name in _PACKED_FIELD_OFFSETS
        ),
    )


def count_missing_segments(left: Column, right: Column, max_edits: Column) -> Column:
    """Count the segments of the longer line that have no nearby match in the shorter line.

    Each segment is searched for within the distance that ``max_edits`` edits could shift it. An
    edit affects at most one segment, so a pair whose count exceeds ``max_edits`` can be pruned.
    The inputs may be strings or their :func:`last_utf8_bytes`, which is much faster.
    """

    def build_pair(longer: Column, shorter: Column) -> Column:
        shift = shiftright(length(shorter) - length(longer) - max_edits, 1).alias(
            "shift"
        )
        width = (max_edits + _SEGMENT_LENGTH).alias("width")
        return struct(longer.alias("longer"), shorter.alias("shorter"), shift, width)

    def count_missing(pair: Column) -> Column:
        def is_missing(start: Column) -> Column:
            search_start = greatest(start + pair["shift"], lit(1))
            search_window = substring(
                pair["shorter"], search_start, pair["width"]
            ).cast("string")
            return ~search_window.contains(
                substring(pair["longer"], start, _SEGMENT_LENGTH).cast("string")
            )

        starts = sequence(lit(1), length(pair["longer"]) + 1, lit(_SEGMENT_LENGTH))
        return array_size(F.filter(starts, is_missing))

    is_left_longer = length(left) >= length(right)
    return evaluate_once(
        when(is_left_longer, build_pair(left, right)).otherwise(
            build_pair(right, left)
        ),
        count_missing,
    )


def _to_single_byte_chars(line: Column) -> Column:
    """Return a string with one Latin-1 character per byte of the line's :func:`last_utf8_bytes`."""
    latin1_text = decode(line.cast("binary"), _LATIN_1)
    return regexp_replace(latin1_text, r"[\x80-\xFF](?=[\x80-\xBF])", "")
