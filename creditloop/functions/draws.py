"""Seeded pseudo-random draws computed from row keys.

A draw is a hash of ``(seed, salt, key)``, so it depends only on the row, not
on partitioning or task retries: the same seed always gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK53 = (1 << 53) - 1


def _hash(seed: int, salt: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A DOUBLE in [0, 1), uniform over 2**53 steps."""
    return (_hash(seed, salt, *keys).bitwiseAND(F.lit(_MASK53))).cast("double") / F.lit(float(1 << 53))


def choice(seed: int, salt: str, n: Column | int, *keys: Column) -> Column:
    """A LONG uniform over 0 .. n-1."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.floor(uniform(seed, salt, *keys) * n_col).cast("long")


def bernoulli(seed: int, salt: str, p: float, *keys: Column) -> Column:
    """1 with probability ``p``, else 0."""
    return (uniform(seed, salt, *keys) < F.lit(float(p))).cast("int")
