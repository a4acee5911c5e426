"""Business definitions and views of the commercial tables, shared by all jobs."""

from fieldlens.plans.commercial.conventions import (
    AS_OF,
    DEFAULT_ROLE,
    HCP_ID,
    LABEL_COLUMNS,
    MASKING_POLICY,
    TIER_PRECEDENCE,
    TREND_DAYS,
    VALID_RANGES,
    copay,
    has_positive_quantity,
    newest_first,
    volume_windows,
)
from fieldlens.plans.commercial.views import Commercial, profile_order

__all__ = [
    "AS_OF",
    "DEFAULT_ROLE",
    "HCP_ID",
    "LABEL_COLUMNS",
    "MASKING_POLICY",
    "TIER_PRECEDENCE",
    "TREND_DAYS",
    "VALID_RANGES",
    "Commercial",
    "copay",
    "has_positive_quantity",
    "newest_first",
    "profile_order",
    "volume_windows",
]
