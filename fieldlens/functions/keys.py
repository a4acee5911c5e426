"""Formatting and normalization of business keys of the form ``PREFIX_00000042``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract_all,
    trim,
    when,
)


@dataclass(frozen=True)
class KeyFormat:
    """Key format: a prefix, an underscore and a number zero-padded to at least ``width`` digits."""

    prefix: str
    width: int

    def of(self, number: Column) -> Column:
        """Format a number as a key. Longer numbers are never truncated, so keys cannot collide."""
        digits = number.cast("string")
        padded = when(length(digits) < self.width, lpad(digits, self.width, "0"))
        return concat(lit(f"{self.prefix}_"), padded.otherwise(digits))

    def digits(self, key: Column) -> Column:
        """Extract the digits of a possibly malformed key, or null if it cannot be parsed.

        Case and surrounding spaces are ignored, and the prefix and separator are optional.
        """
        pattern = rf"(?i)\A(?:{re.escape(self.prefix)})?[_\- ]?([0-9]+)\z"
        return get(regexp_extract_all(trim(key), lit(pattern), 1), 0)

    def normalize(self, key: Column) -> Column:
        """Return the canonical form of a key, or null if it cannot be parsed."""
        return self.of(ltrim(self.digits(key), lit("0")))
