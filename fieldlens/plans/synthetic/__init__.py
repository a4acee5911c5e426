"""Synthetic data with deliberate data quality issues, at any scale, for testing the other jobs."""

from fieldlens.plans.synthetic.jobs import (
    append_duplicate_prescribers,
    build_raw_layer,
    gen_notes,
    gen_prescribers,
    gen_prescriptions,
    gen_targeting,
    inject_defects,
    inject_label_drift,
)

__all__ = [
    "append_duplicate_prescribers",
    "build_raw_layer",
    "gen_notes",
    "gen_prescribers",
    "gen_prescriptions",
    "gen_targeting",
    "inject_defects",
    "inject_label_drift",
]
