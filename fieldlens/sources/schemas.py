"""Schemas of all input tables. "hcp" (healthcare professional) means prescriber."""

from __future__ import annotations

# Prescriber attributes in the master table, in column order.
PROFILE_ATTRIBUTES = {
    "hcp_full_name": "string",
    "email": "string",
    "specialty": "string",
    "country": "string",
    "territory_id": "string",
    "hcp_tier": "string",
    "onboarded_date": "date",
}

# Timestamps are timezone-naive UTC values, so results do not depend on the session time zone.
SCHEMAS: dict[str, dict[str, str]] = {
    "hcp_master": {"hcp_id": "string", **PROFILE_ATTRIBUTES},
    "hcp_targeting": {
        "hcp_id": "string",
        "priority": "string",
        "hcp_tier": "string",
        "digital_engagement_score": "int",
        "high_priority_obesity": "boolean",
        "high_priority_diabetes": "boolean",
    },
    "territory_performance": {
        "territory_id": "string",
        "region": "string",
        "addressable_patients": "int",
        "market_penetration": "decimal(4,3)",
        "active_reps": "int",
        "report_quarter": "date",
    },
    "prescriptions": {
        "prescription_id": "string",
        "hcp_id": "string",
        "product": "string",
        "prescription_date": "date",
        "quantity": "int",
        "copay_amount": "decimal(5,2)",
        "received_at": "timestamp_ntz",
    },
    "field_notes": {
        "note_id": "string",
        "doc_type": "string",
        "hcp_id": "string",
        "region": "string",
        "note_date": "date",
        "note_text": "string",
        "received_at": "timestamp_ntz",
    },
    "note_vectors": {"note_id": "string", "embedding": "array<float>"},
    "hcp_changes": {
        "change_id": "bigint",
        "hcp_id": "string",
        "change_type": "string",
        **PROFILE_ATTRIBUTES,
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "rep_questions": {
        "question_id": "bigint",
        "user_id": "bigint",
        "hcp_id": "string",
        "asked_at": "timestamp_ntz",
        "question_text": "string",
        "expected_tool": "string",
    },
    "saved_searches": {
        "search_id": "bigint",
        "query_text": "string",
        "hcp_id": "string",
        "doc_type": "string",
        "region": "string",
        "date_from": "date",
        "date_to": "date",
        "embedding": "array<float>",
    },
    "label_aliases": {"kind": "string", "spelling": "string", "canonical": "string"},
    "glossary": {"kind": "string", "phrase": "string", "concept": "string"},
    "user_grants": {
        "user_id": "bigint",
        "user_role": "string",
        "region": "string",
        "territory_id": "string",
    },
    "search_owners": {"search_id": "bigint", "user_id": "bigint"},
    "search_judgments": {
        "judgment_id": "bigint",
        "search_id": "bigint",
        "note_id": "string",
        "grade": "int",
    },
}

# Core commercial tables; the others feed the search, access control and incremental jobs.
CORE_TABLES = (
    "hcp_master",
    "hcp_targeting",
    "territory_performance",
    "prescriptions",
    "field_notes",
)

EMBEDDING_SIZE = 32


def id_column(table: str) -> str:
    """Return the name of the ID column of ``table``, which is always its first column."""
    return next(iter(SCHEMAS[table]))


def schema_ddl(table: str) -> str:
    """Return the schema of ``table`` as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[table].items())
