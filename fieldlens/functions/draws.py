"""Deterministic pseudorandom values derived from a seed, a row key and a stream name.

Unlike ``rand``, they are stable across partitioning, row order and task retries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, get, lit, pmod, xxhash64

_PROBABILITY_RESOLUTION = 1_000_000


@dataclass(frozen=True)
class UniformSampler:
    """Uniform sampler for the rows of one ``table``; each ``name`` is an independent stream."""

    seed: int
    table: str
    key: Column

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer from ``low`` to ``high``, inclusive."""
        digest = hashlib.sha256(f"{self.seed}/{self.table}/{name}".encode()).digest()
        salt = lit(int.from_bytes(digest[:8], "big", signed=True))
        return pmod(xxhash64(self.key, salt), lit(high - low + 1)) + low

    def chance(self, name: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.integer(name, 1, _PROBABILITY_RESOLUTION) <= round(
            probability * _PROBABILITY_RESOLUTION
        )

    def pick(self, name: str, values: Sequence[str]) -> Column:
        """Sample one element of ``values``."""
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def hundredths(self, name: str, low: int, high: int) -> Column:
        """Sample an exact decimal from ``low``/100 to ``high``/100."""
        return F.round(self.integer(name, low, high).cast("decimal(12,0)") / 100, 2)

    def day_before(self, name: str, end_date: date, max_days: int) -> Column:
        """Sample a date from 0 to ``max_days`` days before ``end_date``."""
        return date_sub(lit(end_date), self.integer(name, 0, max_days).cast("int"))
