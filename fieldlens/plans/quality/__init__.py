"""Data quality jobs for the source tables: profiling, individual checks and rule scorecards."""

from fieldlens.plans.quality.checks import (
    check_arrival_lag,
    check_event_consistency,
    check_join_fanout,
    check_label_domains,
    check_ranges,
    check_references,
    check_tier_agreement,
    check_uniqueness,
)
from fieldlens.plans.quality.profiles import (
    check_completeness,
    measure_quantiles_approx,
    profile_columns,
    profile_columns_approx,
    table_row_counts,
    value_frequencies,
)
from fieldlens.plans.quality.scorecards import (
    quality_before_after,
    quality_monitor,
    quality_scorecard,
)
from fieldlens.plans.quality.worklists import find_resent_rows, suggest_label_aliases

__all__ = [
    "check_arrival_lag",
    "check_completeness",
    "check_event_consistency",
    "check_join_fanout",
    "check_label_domains",
    "check_ranges",
    "check_references",
    "check_tier_agreement",
    "check_uniqueness",
    "find_resent_rows",
    "measure_quantiles_approx",
    "profile_columns",
    "profile_columns_approx",
    "quality_before_after",
    "quality_monitor",
    "quality_scorecard",
    "suggest_label_aliases",
    "table_row_counts",
    "value_frequencies",
]
