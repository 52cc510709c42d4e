"""Keyed hashing used for repeatable sampling, splits, feature hashing and built weights.

``keyed_hash32(a, b, ...)`` is the first 8 hex digits of the MD5 of the parts joined
with ':' read as an unsigned 32-bit number. It depends only on the key, never on how
the data is partitioned, and is easy to restate in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296


def _as_text(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def keyed_hash32(*parts) -> Column:
    """Unsigned 32-bit hash of the parts joined with ':' (0 .. 2^32-1), as bigint."""
    text = F.concat_ws(":", *[_as_text(p) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_unit(seed, *keys) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and key columns."""
    return keyed_hash32(seed, *keys) / F.lit(float(TWO_POW_32))


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Expressions inside higher-order functions get no common-subexpression
    elimination, so an expensive value referenced several times would be computed
    several times; a one-element ``transform`` gives it a single evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def md5_mod(token: Column, n: int) -> Column:
    """The 128-bit MD5 digest of ``token`` (UTF-8), read big-endian, modulo ``n``.

    For a power of two up to 2^32 only the last 32 bits matter. Otherwise the digest
    is folded 32 bits at a time: acc = (acc * 2^32 + piece) mod n, which equals
    full-width arithmetic and stays inside 64-bit integers for n <= 2^31.
    """
    if not 0 < n <= 2**31:
        raise ValueError("bucket count must be in 1..2^31")
    if n & (n - 1) == 0:
        low = F.conv(F.substring(F.md5(token), 25, 8), 16, 10).cast("bigint")
        return F.pmod(low, F.lit(n).cast("bigint")).cast("int")

    def fold(digest: Column) -> Column:
        acc = F.lit(0).cast("bigint")
        for i in range(4):
            piece = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
            acc = F.pmod(acc * F.lit(TWO_POW_32) + piece, F.lit(n).cast("bigint"))
        return acc.cast("int")

    return bind(F.md5(token), fold)


def built_weight_vector(tag: str, n: int, *suffix) -> "np.ndarray":
    """``built_weight(tag, b, *suffix)`` for b = 0..n-1 as a dense vector (bounded by n)."""
    import hashlib

    import numpy as np
    tail = "".join(f":{s}" for s in suffix)
    out = np.empty(n, dtype=np.float64)
    for b in range(n):
        h = int(hashlib.md5(f"{tag}:{b}{tail}".encode()).hexdigest()[:8], 16)
        out[b] = (h % 2001 - 1000) / 1000.0
    return out


def built_weight(tag: str, *keys) -> Column:
    """A deterministic weight in [-1, 1] in steps of 0.001: (h(tag, keys) mod 2001 - 1000) / 1000."""
    return (F.pmod(keyed_hash32(tag, *keys), F.lit(2001)) - F.lit(1000)) / F.lit(1000.0)
