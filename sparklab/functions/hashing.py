"""Stable numeric ids for string keys, as native column expressions.

Both hashes are computed on the JVM inside generated code, so a string-keyed
export can be joined to numeric tables without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296


def utf16_units(s: Column) -> Column:
    """The UTF-16 code units of a string as ``array<bigint>``: the UTF-16BE
    bytes in hex, cut into 4-digit groups."""
    groups = F.regexp_extract_all(F.hex(F.encode(s, "UTF-16BE")), F.lit("([0-9A-F]{4})"), 1)
    return F.transform(groups, lambda g: F.conv(g, 16, 10).cast("bigint"))


def string_hash32(s: Column) -> Column:
    """The 32-bit polynomial string hash: ``h = 31*h + unit`` over UTF-16 code
    units modulo 2^32, read as a signed int (the JVM's ``String.hashCode``)."""
    h = F.aggregate(utf16_units(s), F.lit(0).cast("bigint"),
                    lambda acc, c: F.pmod(acc * 31 + c, F.lit(_TWO_32)))
    return F.when(h >= _TWO_32 // 2, h - _TWO_32).otherwise(h).cast("int")


def md5_long_id(s: Column) -> Column:
    """First 8 bytes, little-endian and signed, of the MD5 digest of the
    string's UTF-16LE code units."""
    digest = F.md5(F.encode(s, "UTF-16LE"))
    little_endian = F.concat(*[F.substring(digest, 2 * b + 1, 2) for b in reversed(range(8))])
    return F.conv(little_endian, 16, -10).cast("bigint")
