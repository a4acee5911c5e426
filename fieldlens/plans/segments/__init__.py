"""PII-free feature engineering, prescriber segmentation and note topic clustering."""

from fieldlens.plans.segments.features import prescriber_features
from fieldlens.plans.segments.grouping import (
    cluster_note_topics,
    evaluate_segments,
    segment_prescribers,
)

__all__ = [
    "cluster_note_topics",
    "evaluate_segments",
    "prescriber_features",
    "segment_prescribers",
]
