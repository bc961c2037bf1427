"""Deterministic hashing: reproducible sampling, stand-in ids, pseudonyms.

Spark's seeded ``sample``/``randomSplit`` depend on partitioning and row
order; these draws depend only on the row's key and a seed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform01(key: Column, seed: int | str) -> Column:
    """A uniform draw in [0, 1) from md5(key || ':' || seed).

    Uses the first 13 hex digits (52 bits), exactly representable in a double.
    """
    digest = F.md5(F.concat(key.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(16 ** 13))


def pseudo_user_id(cols: list[str], buckets: int = 1000, method: str = "hash") -> Column:
    """A stand-in card id from a few components when an extract has none.

    ``hash`` uses Spark's Murmur3 ``hash`` of the concatenated values, whose
    signed remainder spans -(buckets-1)..buckets-1; ``md5`` gives a portable
    id in 0..buckets-1 that other engines can reproduce.
    """
    joined = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    if method == "md5":
        return F.pmod(F.conv(F.substring(F.md5(joined), 1, 15), 16, 10).cast("long"),
                      F.lit(buckets)).cast("long")
    return (F.hash(joined) % F.lit(buckets)).cast("long")


def user_ref(user_id: Column, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt || ':' || user_id."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), user_id.cast("string")), 256)
