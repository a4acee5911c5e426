"""PII discovery. These jobs return only aggregates, never the PII itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
    try_element_at,
)

from fieldlens.functions.measures import total
from fieldlens.functions.pii import EMAIL_PATTERN, has_email, has_titled_name
from fieldlens.functions.text import lower_trim, tokens
from fieldlens.operators.exposure import count_documents_per_owner
from fieldlens.operators.joins import union_by_name, union_with_label
from fieldlens.operators.profiling import compute_pattern_rates
from fieldlens.operators.redaction import OwnerWordLookup
from fieldlens.plans.commercial import Commercial
from fieldlens.sources.schemas import CORE_TABLES
from fieldlens.sources.tables import SourceReader

PII_DETECTORS = {"email": has_email, "name": has_titled_name}
SCANNED_TABLES = (*CORE_TABLES, "hcp_changes", "rep_questions")


def classify_pii(
    spark: SparkSession, source_dir: str, min_rate: float = 0.01
) -> DataFrame:
    """Flag columns that contain names or emails, based on their values rather than column names."""
    sources = SourceReader(spark, source_dir)
    match_rates = {
        table: compute_pattern_rates(sources[table], PII_DETECTORS)
        for table in SCANNED_TABLES
    }
    is_pii = coalesce(col("match_rate") >= min_rate, lit(False))
    return union_with_label("table_name", match_rates).withColumn("is_pii", is_pii)


def audit_note_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the prescribers whose family name or email appears in raw notes.

    Many people share a family name, so it is matched only in the prescriber's own notes. Email
    addresses are matched across all notes.
    """
    data = Commercial(spark, source_dir)
    return (
        union_by_name([_find_name_leaks(data), _find_email_leaks(data)])
        .groupBy("hcp_id")
        .agg(
            total("n_name_notes").alias("n_name_notes"),
            total("n_email_notes").alias("n_email_notes"),
            F.max("note_date").alias("last_leak_date"),
        )
    )


def _find_name_leaks(data: Commercial) -> DataFrame:
    family_name = try_element_at(tokens("hcp_full_name"), lit(-1)).alias("word")
    name_lookup = OwnerWordLookup(
        data["hcp_master"].select("hcp_id", family_name), "hcp_id"
    )
    return (
        name_lookup.attach(data.notes, "note_id", col("note_text"))
        .filter(arrays_overlap("own_words", tokens("note_text")))
        .select("hcp_id", lit(1).alias("n_name_notes"), "note_date")
    )


def _find_email_leaks(data: Commercial) -> DataFrame:
    emails = transform(
        regexp_extract_all("note_text", lit(EMAIL_PATTERN), 0), lambda x: lower(x)
    )
    mentions = (
        data["field_notes"]
        .filter(col("note_text").contains("@"))
        .select("note_id", "note_date", explode(array_distinct(emails)))
        .toDF("document", "day", "value")
    )
    owners = (
        data["hcp_master"].select("hcp_id", lower_trim("email")).toDF("owner", "value")
    )
    leaks = count_documents_per_owner(mentions, owners.dropna())
    return leaks.toDF("hcp_id", "n_email_notes", "note_date")
