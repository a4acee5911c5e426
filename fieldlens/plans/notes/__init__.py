"""Field note analytics: entity extraction, theme tagging and comparisons with prescribing."""

from fieldlens.plans.notes.calls import call_impact
from fieldlens.plans.notes.digests import (
    declining_cohort_themes,
    mentions_vs_volume,
    note_digest,
)
from fieldlens.plans.notes.reading import extract_entities, latest_notes, tag_themes

__all__ = [
    "call_impact",
    "declining_cohort_themes",
    "extract_entities",
    "latest_notes",
    "mentions_vs_volume",
    "note_digest",
    "tag_themes",
]
