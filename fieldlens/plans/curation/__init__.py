"""Curation jobs: label and key normalization, deduplication, quarantine and the star schema."""

from fieldlens.plans.curation.cleansing import (
    normalize_keys,
    quarantine_bad_rows,
    repair_values,
    standardize_labels,
)
from fieldlens.plans.curation.master_data import (
    deduplicate_prescribers,
    golden_record,
    link_prescriber_identities,
    record_lineage,
)
from fieldlens.plans.curation.star import curate_star_schema

__all__ = [
    "curate_star_schema",
    "deduplicate_prescribers",
    "golden_record",
    "link_prescriber_identities",
    "normalize_keys",
    "quarantine_bad_rows",
    "record_lineage",
    "repair_values",
    "standardize_labels",
]
