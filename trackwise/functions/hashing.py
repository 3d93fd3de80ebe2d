"""Stable identifiers and the alert topic's partitioner as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def java_string_hash(s) -> Column:
    """The 32-bit string hash of the JVM: ``h = 31 * h + c`` over UTF-16 code
    units with wrap-around, as a signed int. Null for a null string."""
    col = F.col(s) if isinstance(s, str) else s
    hx = F.hex(F.encode(col, "UTF-16BE"))
    units = F.length(hx) / 4
    idx = F.sequence(F.lit(0), (units - 1).cast("int"))
    two32 = F.lit(1 << 32).cast("bigint")

    def step(h, i):
        code = F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint")
        return (h * 31 + code) % two32

    unsigned = F.when(F.length(hx) == 0, F.lit(0).cast("bigint")).otherwise(
        F.aggregate(idx, F.lit(0).cast("bigint"), step))
    signed = F.when(unsigned >= F.lit(1 << 31), unsigned - two32).otherwise(unsigned)
    return F.when(col.isNull(), F.lit(None)).otherwise(signed.cast("int"))


def topic_partition(s, partitions: int) -> Column:
    """Partition of a keyed record: ``abs(hash % partitions)`` where the
    remainder keeps the sign of the hash (not ``pmod``)."""
    h = java_string_hash(s).cast("bigint")
    return F.abs(h % F.lit(partitions)).cast("int")


def uuid_text(*cols) -> Column:
    """A UUID-shaped text (8-4-4-4-12 hex) derived from an md5 of the given
    columns, so a rerun of the same input gives the same id."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("\u0000"))
             for c in cols]
    h = F.md5(F.concat_ws("\u0001", *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
