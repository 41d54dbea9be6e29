"""Repeatable randomness as column expressions.

Spark's seeded ``rand`` depends on how rows are split into tasks. Here a
uniform value comes from a 64-bit hash of a salt, a seed and the row's own
columns instead, so the same rows draw the same values however the data is
partitioned, on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(salt: str, seed: int, *cols: Column | str) -> Column:
    """A value in [0, 1) determined by ``salt``, ``seed`` and ``cols``.

    Different salts give independent draws for different uses of one row.
    """
    hashed = F.xxhash64(F.lit(f"{salt}:{seed}"), *cols)
    return F.pmod(hashed, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def bucket(salt: str, seed: int, buckets: int, *cols: Column | str) -> Column:
    """An integer in [0, buckets) drawn like :func:`uniform`."""
    return F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), *cols), F.lit(buckets)).cast("int")


def uuid4(salt: str, seed: int, *cols: Column | str) -> Column:
    """A lower-case version-4 UUID text derived from ``salt``, ``seed`` and ``cols``.

    The 122 free bits come from MD5 of the inputs; the version nibble is 4 and
    the variant nibble one of 8, 9, a, b, as RFC 4122 lays out.
    """
    digest = F.md5(F.concat_ws("\u0001", F.lit(f"{salt}:{seed}"),
                               *[F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
                                 for c in cols]))
    variant = F.element_at(F.array(*[F.lit(v) for v in "89ab"]),
                           (F.conv(F.substring(digest, 17, 1), 16, 10).cast("int") % 4) + 1)
    return F.concat(
        F.substring(digest, 1, 8), F.lit("-"),
        F.substring(digest, 9, 4), F.lit("-4"),
        F.substring(digest, 14, 3), F.lit("-"), variant,
        F.substring(digest, 18, 3), F.lit("-"),
        F.substring(digest, 21, 12),
    )
