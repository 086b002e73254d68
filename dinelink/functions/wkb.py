"""Encode and decode Well-Known Binary (WKB) points: a byte-order flag, a 4-byte type, then x and y as doubles.

Spark can't reinterpret bytes as a double, so the IEEE 754 fields are unpacked and packed with integer
arithmetic and powers of two. This is exact and avoids running Python UDFs on the largest tables.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    decode,
    encode,
    greatest,
    length,
    lit,
    log2,
    lpad,
    reverse,
    rint,
    shiftleft,
    shiftright,
    signum,
    substring,
    unhex,
    when,
)

from dinelink.functions.geo import point

_POINT_BYTES = 21
_BIG_ENDIAN_HEADER = bytes.fromhex("0000000001")
_LITTLE_ENDIAN_HEADER = bytes.fromhex("0101000000")

_FRACTION_BITS = 52
_EXPONENT_BIAS = 1023
_SIGN_BIT = -(2**63)


def point_from_wkb(wkb: Column) -> Column:
    """Decode a WKB point in either byte order. Return null for any other input or out-of-range coordinates."""
    return point(*map(double_from_bits, extract_coordinate_bits(wkb)))


def extract_coordinate_bits(wkb: Column) -> tuple[Column, Column]:
    """Return the bit patterns of x and y as 64-bit integers, or nulls if `wkb` is not a complete point."""
    header = when(length(wkb) == _POINT_BYTES, substring(wkb, 1, 5))

    def read_int64(position: int) -> Column:
        raw_bytes = substring(wkb, position, 8)
        big_endian = when(header == _BIG_ENDIAN_HEADER, raw_bytes).when(
            header == _LITTLE_ENDIAN_HEADER, _reverse_bytes(raw_bytes)
        )
        return conv(F.hex(big_endian), 16, -10).cast("long")

    return read_int64(6), read_int64(14)


def double_from_bits(bits: Column) -> Column:
    """Decode an IEEE 754 bit pattern as a double. NaN decodes to infinity."""
    magnitude_bits = bits.bitwiseAND(~_SIGN_BIT)
    exponent = greatest(shiftright(magnitude_bits, _FRACTION_BITS), lit(1))
    significand = magnitude_bits - shiftleft(exponent - 1, _FRACTION_BITS)
    # Adding zero normalises -0.0 to 0.0, so equal coordinates always have the same binary representation.
    return (
        signum(bits)
        * significand
        * F.pow(2.0, exponent - (_EXPONENT_BIAS + _FRACTION_BITS))
        + 0.0
    )


def point_to_wkb(location: Column) -> Column:
    """Encode a point as 21 bytes of little-endian WKB."""
    reversed_payload = unhex(
        concat(_double_to_hex(location["lat"]), _double_to_hex(location["lon"]))
    )
    return concat(lit(_LITTLE_ENDIAN_HEADER), _reverse_bytes(reversed_payload))


def _reverse_bytes(data: Column) -> Column:
    return encode(reverse(decode(data, "ISO-8859-1")), "ISO-8859-1")


def _double_to_hex(value: Column) -> Column:
    abs_value = F.abs(value)
    rounded_log2 = rint(log2(abs_value))
    exponent = greatest(
        rounded_log2 - (abs_value < F.pow(2.0, rounded_log2)).cast("int"),
        lit(1 - _EXPONENT_BIAS),
    )
    significand = (abs_value / F.pow(2.0, exponent - _FRACTION_BITS)).cast("long")
    magnitude_bits = (
        shiftleft(exponent.cast("long") + (_EXPONENT_BIAS - 1), _FRACTION_BITS)
        + significand
    )
    return lpad(
        F.hex(magnitude_bits.bitwiseOR(when(value < 0, _SIGN_BIT).otherwise(0))),
        16,
        "0",
    )
