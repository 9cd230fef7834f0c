"""Deterministic pseudo-random values derived from a row's key.

Each value is a hash of the seed, a purpose-specific salt and the key. It is stable across storage layouts,
partitioning and task retries, and values with different salts are independent.
"""

from riskloom.functions.sql import text


def random_bits(seed: int, salt: str, *key: str) -> str:
    """Return SQL for a uniform 64-bit integer. Sorting by it puts the rows in random order."""
    return f"xxhash64({int(seed)}L, {text(salt)}, {', '.join(key)})"


def random_uniform(seed: int, salt: str, *key: str) -> str:
    """Return SQL for a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(seed, salt, *key)}, 11) / {2**53}D)"


def random_below(bound: str | int, seed: int, salt: str, *key: str) -> str:
    """Return SQL for a uniform integer in [0, ``bound``)."""
    return f"pmod({random_bits(seed, salt, *key)}, {bound})"
