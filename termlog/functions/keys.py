"""Decoding of wide-column row keys and qualifiers.

A row key is `salt-pool-source-timestamp-host-id`, for example
`3-front-nginx-1790767652385-fe07-04b6414f`; a qualifier is
`p-type-format-version`, for example `p-http_access-json-1`. Both split at every
'-' with empty pieces kept, so a hyphenated host or a missing host makes a key
invalid instead of shifting its fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_row_key(rowkey: Column | str) -> Column:
    """Struct (valid, salt, pool, source, key_ms, host, id) of a row key.

    Valid keys have exactly six pieces, a salt of one or more digits and a key
    time of one to eighteen digits. Every field of an invalid key is null.
    """
    parts = F.split(_c(rowkey), "-", -1)
    salt_s = F.get(parts, 0)
    ts_s = F.get(parts, 3)
    valid = (
        (F.size(parts) == 6)
        & salt_s.rlike(r"^[0-9]+\z")
        & ts_s.rlike(r"^[0-9]{1,18}\z")
    )
    valid = F.coalesce(valid, F.lit(False))

    def when_valid(c: Column) -> Column:
        return F.when(valid, c)

    return F.struct(
        valid.alias("valid"),
        when_valid(salt_s.try_cast("int")).alias("salt"),
        when_valid(F.get(parts, 1)).alias("pool"),
        when_valid(F.get(parts, 2)).alias("source"),
        when_valid(ts_s.cast("bigint")).alias("key_ms"),
        when_valid(F.get(parts, 4)).alias("host"),
        when_valid(F.get(parts, 5)).alias("id"),
    )


def decode_qualifier(qualifier: Column | str) -> Column:
    """Struct (valid, type, format, version) of a column qualifier.

    Valid qualifiers have exactly four pieces and a version of one to nine
    digits; the first piece is ignored.
    """
    parts = F.split(_c(qualifier), "-", -1)
    ver_s = F.get(parts, 3)
    valid = F.coalesce((F.size(parts) == 4) & ver_s.rlike(r"^[0-9]{1,9}\z"), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.get(parts, 1)).alias("type"),
        F.when(valid, F.get(parts, 2)).alias("format"),
        F.when(valid, ver_s.cast("int")).alias("version"),
    )


def key_prefix(rowkey: Column | str) -> Column:
    """`pool-source` of a row key, taken from its decoded pieces (null if invalid)."""
    k = decode_row_key(rowkey)
    return F.when(k["valid"], F.concat_ws("-", k["pool"], k["source"]))


def parse_decimal_long(s: Column | str) -> Column:
    """A string read as a signed 64-bit decimal integer (optional sign, digits
    only, no spaces), else null. Spark's own cast trims spaces, so the form is
    checked first."""
    c = _c(s)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def decode_utf8(value: Column | str) -> Column:
    """Bytes decoded as UTF-8, each ill-formed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(value).cast("string"))
