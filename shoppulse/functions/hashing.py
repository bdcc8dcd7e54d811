"""Bit offsets and masks for bitmaps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, col, lit, split

BITMAP_BITS = 2**29
BITMAP_SEED = 61


def bit_offset(
    user_id: Column | str, num_bits: int = BITMAP_BITS, seed: int = BITMAP_SEED
) -> Column:
    """Return a polynomial hash of the ID's decimal string, from 0 to ``num_bits - 1``.

    The modulo is applied after every character, so long IDs cannot overflow.
    """
    if num_bits < 1 or seed < 1 or num_bits * seed >= 2**62:
        raise ValueError("bits and seed must be positive, with a product below 2**62")
    id_string = (col(user_id) if isinstance(user_id, str) else user_id).cast("string")
    return aggregate(
        split(id_string, ""),
        lit(0).cast("bigint"),
        lambda acc, char: (acc * seed + F.ascii(char)) % num_bits,
    )


def single_bit_mask(bit_index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``bit_index`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index.cast("int"))
