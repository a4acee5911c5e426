"""Business rules and defaults that cannot be derived from the data. Most are job parameters."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, desc

from fieldlens.functions import pii
from fieldlens.functions.keys import KeyFormat
from fieldlens.operators.masking import MaskingPolicy
from fieldlens.operators.trends import TrendWindows

# End of the reporting period. A fixed default keeps reruns reproducible.
AS_OF = date(2026, 6, 30)
TREND_DAYS = 90

HCP_ID = KeyFormat("HCP", 8)

# Targeting has one row per prescriber and clean labels, so its tier overrides the master's.
TIER_PRECEDENCE = ("targeting", "master")

# Columns with inconsistent spellings, mapped to their label kind, per table.
LABEL_COLUMNS = {
    "hcp_master": {"country": "country", "hcp_tier": "tier"},
    "hcp_targeting": {"priority": "priority", "hcp_tier": "tier"},
    "prescriptions": {"product": "product"},
}

# Inclusive (min, max) bounds for each measure.
VALID_RANGES = {
    "quantity": (1, 60),
    "copay_amount": (Decimal("20.00"), Decimal("400.99")),
    "digital_engagement_score": (0, 100),
    "market_penetration": (0, 1),
    "active_reps": (3, 25),
}

# Only stewards see unmasked PII. Roles not listed here get values masked with asterisks.
DEFAULT_ROLE = "rep"
MASKING_POLICY = MaskingPolicy(
    {
        "hcp_full_name": {
            "steward": pii.clear,
            "manager": pii.starred,
            "analyst": pii.nulled,
        },
        "email": {
            "steward": pii.clear,
            "manager": pii.domain_only,
            "analyst": pii.nulled,
        },
    }
)


def has_positive_quantity() -> Column:
    """Check that ``quantity`` is non-null and positive.

    Negative quantities are data errors, not product returns, so they never offset volume.
    """
    return col("quantity").isNotNull() & (col("quantity") > 0)


def copay() -> Column:
    """Cast the copay to a decimal wide enough to sum trillions of rows without overflow."""
    return col("copay_amount").cast("decimal(8,2)")


def volume_windows(as_of: date, days: int = TREND_DAYS) -> TrendWindows:
    """Return the prior and recent date windows used to compute prescription volume trends."""
    return TrendWindows("prescription_date", "quantity", as_of, days)


def newest_first() -> list[Column]:
    """Return the sort order for notes: date descending, then id descending."""
    return [desc("note_date"), desc("note_id")]
