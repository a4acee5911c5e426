"""Incremental updates to stored tables. Every job is idempotent."""

from fieldlens.plans.incremental.history import prescriber_history
from fieldlens.plans.incremental.late_facts import (
    refresh_late_months,
    retry_quarantined,
)
from fieldlens.plans.incremental.master_changes import merge_master_changes

__all__ = [
    "merge_master_changes",
    "prescriber_history",
    "refresh_late_months",
    "retry_quarantined",
]
