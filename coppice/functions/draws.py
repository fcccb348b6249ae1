"""Deterministic random numbers derived by hashing row keys, independent of row order and task retries."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def draw(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform 64-bit integer per key. Different namespaces give independent values for the same seed."""
    return xxhash64(lit(f"{namespace}:{seed % 2**32}"), *keys)


def uniform(namespace: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniform double in [0, 1) per key."""
    return shiftrightunsigned(draw(namespace, seed, *keys), 11) / float(2**53)
