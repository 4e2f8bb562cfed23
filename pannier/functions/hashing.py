"""Deterministic pseudo-random numbers hashed from row values, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

#: Number of distinct hash values, each exactly representable as a double.
N_HASH_VALUES = 2**53


def uniform_hash(key: Column | str, seed: int = 0) -> Column:
    """Hash ``key`` to a uniform value in (0, 1] that is stable across reruns and task retries."""
    return (pmod(xxhash64(lit(seed), key), lit(N_HASH_VALUES)) + 1) / N_HASH_VALUES
