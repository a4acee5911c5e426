"""PII governance: discovery, column masking, text redaction, row-level security and erasure."""

from fieldlens.plans.governance.access import governed_profile_lookup, row_access
from fieldlens.plans.governance.discovery import audit_note_leaks, classify_pii
from fieldlens.plans.governance.erasure import erase_prescribers
from fieldlens.plans.governance.protection import (
    mask_columns,
    publish_masked_layer,
    redact_notes,
)

__all__ = [
    "audit_note_leaks",
    "classify_pii",
    "erase_prescribers",
    "governed_profile_lookup",
    "mask_columns",
    "publish_masked_layer",
    "redact_notes",
    "row_access",
]
