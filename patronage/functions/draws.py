"""Deterministic, hash-based random sampling.

``rand(seed)`` depends on partitioning, so it varies with cluster size and task retries. These expressions
hash the seed, the sampled variable's name and the row key instead, so a row always gets the same value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UniformSampler:
    """Generates independent uniform samples for rows identified by the ``keys`` columns."""

    seed: int
    keys: Sequence[str]

    def bits(self, name: str) -> Column:
        """Sample a 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}:{name}"), *self.keys)

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        # pmod never returns null here, but the fallback is needed to make the column non-nullable in the schema.
        return F.zeroifnull(F.pmod(self.bits(name), F.lit(high - low + 1))) + low

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one element of ``values``."""
        index = self.integer(name, 1, len(values)).cast("int")
        return F.coalesce(F.element_at(F.lit(list(values)), index), F.lit(values[0]))
