"""Reproducible pseudo-random values derived from row keys.

``rand(seed)`` and ``uuid()`` depend on how rows are split into partitions,
so a task retry or a second write of the same plan could see other values.
Here every value is a pure function of (seed, tag, key parts): the MD5 of the
parts joined with ``|``. Retries, re-reads and any partition count give the
same rows, and no draw needs a shuffle or a driver-side random stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(seed: int, tag: str, parts) -> list[Column]:
    cols = [F.lit(str(seed)), F.lit(tag)]
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        # concat_ws would silently skip a null key part; refuse it instead.
        cols.append(F.coalesce(c.cast("string"), F.raise_error(F.lit(f"null key part for draw '{tag}'"))))
    return cols


def keyed_hex(seed: int, tag: str, *parts) -> Column:
    """32 hex digits: md5 of 'seed|tag|part1|part2...'."""
    return F.md5(F.concat_ws("|", *_parts(seed, tag, parts)))


def keyed_hash(seed: int, tag: str, *parts) -> Column:
    """Non-negative BIGINT from the first 15 hex digits of ``keyed_hex``."""
    return F.conv(F.substring(keyed_hex(seed, tag, *parts), 1, 15), 16, 10).cast("bigint")


def draw(seed: int, tag: str, lo: int, hi: int, *parts) -> Column:
    """Integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.pmod(keyed_hash(seed, tag, *parts), F.lit(hi - lo + 1))).cast("int")


def uuid_shaped(h: Column) -> Column:
    """Hex digits as UUID-4 shaped text (8-4-4-4-12, version digit 4, variant digit 8)."""
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-8"),
        F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def uid(seed: int, tag: str, *parts) -> Column:
    """A UUID-4 shaped id drawn from the key."""
    return uuid_shaped(keyed_hex(seed, tag, *parts))
