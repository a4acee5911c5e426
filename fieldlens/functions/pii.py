"""Column expressions for PII detection and masking."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    unhex,
    when,
)

MASK = "***"

# Anchor each match to the start of a run of address characters or the end of the previous match.
# This does not change the matches, and keeps the scan linear on very long runs without an "@".
EMAIL_PATTERN = (
    r"(?:(?<![A-Za-z0-9._+-])|\G)[A-Za-z0-9._+-]++@[A-Za-z0-9.-]*[A-Za-z0-9]"
)
TITLED_NAME_PATTERN = r"Dr\.(?: \p{Lu}[\p{L}-]*){1,2}"
IDENTIFIER_PATTERN = f"{EMAIL_PATTERN}|{TITLED_NAME_PATTERN}"


def hide_identifiers(text: Column) -> Column:
    """Redact all emails and titled names. Only text containing "@" needs the slower pattern."""
    redacted = regexp_replace(text, IDENTIFIER_PATTERN, MASK)
    return when(text.contains("@"), redacted).otherwise(
        regexp_replace(text, TITLED_NAME_PATTERN, MASK)
    )


def count_identifiers(text: Column) -> Column:
    """Count the matches that :func:`hide_identifiers` redacts."""
    count = regexp_count(text, lit(IDENTIFIER_PATTERN))
    return when(text.contains("@"), count).otherwise(
        regexp_count(text, lit(TITLED_NAME_PATTERN))
    )


def has_email(text: Column) -> Column:
    """Check whether the text contains an email address."""
    return text.contains("@") & text.rlike(EMAIL_PATTERN)


def has_titled_name(text: Column) -> Column:
    """Check whether the text contains "Dr." followed by a capitalised name."""
    return text.contains("Dr.") & text.rlike(TITLED_NAME_PATTERN)


def clear(value: Column) -> Column:
    """Return the value unmasked."""
    return value


def starred(_value: Column) -> Column:
    """Replace every value with ``MASK``, which also hides whether it was null."""
    return lit(MASK)


def nulled(value: Column) -> Column:
    """Mask the value with a null of the same type."""
    return when(lit(False), value)


def domain_only(email: Column) -> Column:
    """Mask the local part of an email address, keeping the last "@" and the domain."""
    return concat_ws("", lit(MASK), regexp_extract(email, r"@[^@]*\z", 0))


def hmac_pseudonym(value: Column, secret: str) -> Column:
    """Return the value's hex HMAC-SHA256 as a joinable pseudonym, preserving nulls.

    The HMAC key is the SHA-256 digest of ``secret``, keeping the plaintext out of query plans.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_pad, value.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)
