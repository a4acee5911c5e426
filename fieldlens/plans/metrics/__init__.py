"""Metrics jobs: semantic model queries, trends, rankings and territory performance."""

from fieldlens.plans.metrics.performance import (
    peer_rank,
    prescriber_reach_approx,
    targeting_coverage,
    territory_scorecard,
    top_prescribers,
)
from fieldlens.plans.metrics.requests import (
    metric_crosstab,
    metric_query,
    metric_query_mixed_grain,
    metric_rollup,
    validate_semantic_model,
)
from fieldlens.plans.metrics.trends import trend_direction, volume_series

__all__ = [
    "metric_crosstab",
    "metric_query",
    "metric_query_mixed_grain",
    "metric_rollup",
    "peer_rank",
    "prescriber_reach_approx",
    "targeting_coverage",
    "territory_scorecard",
    "top_prescribers",
    "trend_direction",
    "validate_semantic_model",
    "volume_series",
]
