"""Deterministic pseudo-random numbers computed as seeded hashes of row ids.

Unlike ``rand()``, the results do not depend on row order, partitioning or task retries.
``salt`` separates the random streams when one seed is used for several purposes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.values import ColumnLike


def draw(seed: int, salt: str, *ids: ColumnLike) -> Column:
    """Return a uniform 64-bit integer. The hash is a bijection on a single bigint id, so such ids never collide."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *ids)


def seeded_uniform(seed: int, salt: str, *ids: ColumnLike) -> Column:
    """Return a uniform random number in [0, 1)."""
    return F.shiftrightunsigned(draw(seed, salt, *ids), 11) / float(1 << 53)


def seeded_randint(upper_bound: int, seed: int, salt: str, *ids: ColumnLike) -> Column:
    """Return a uniform random integer from 0 to ``upper_bound - 1``."""
    return F.pmod(draw(seed, salt, *ids), F.lit(upper_bound))
