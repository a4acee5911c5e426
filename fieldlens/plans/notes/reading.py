"""Extract structured columns from notes. Tagging needs no shuffle for a typical glossary size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, inline, lit, upper

from fieldlens.functions.arrays import sorted_csv
from fieldlens.functions.text import extract_first_match, tokens
from fieldlens.operators.phrases import concept_summaries, matched_concepts
from fieldlens.operators.ranking import top_k
from fieldlens.plans.commercial import AS_OF, Commercial, newest_first


def latest_notes(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, k: int = 3
) -> DataFrame:
    """Return the latest ``k`` usable notes for each prescriber as of a date."""
    notes = get_latest_notes(Commercial(spark, source_dir).usable_notes, as_of, k)
    age_days = datediff(lit(as_of), "note_date").alias("age_days")
    return notes.select(
        "hcp_id", "note_rank", "note_id", "doc_type", "note_date", age_days
    )


def extract_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract products, competitors, cities, quarter, patient count and weeks from each note."""
    data = Commercial(spark, source_dir)
    entity_kinds = {
        "products": "product",
        "competitors": "competitor",
        "cities": "city",
    }
    tokenized = data.notes.select("note_id", tokens("note_text").alias("words"))
    matched = data.glossary.with_matches(
        tokenized, "note_id", col("words"), list(entity_kinds.values())
    )
    return matched.select(
        "note_id",
        *(
            sorted_csv(matched_concepts(kind)).alias(column)
            for column, kind in entity_kinds.items()
        ),
        upper(extract_first_match("words", "(q[1-4])")).alias("quarter"),
        extract_first_match("words", "([0-9]{1,4}) patients")
        .cast("int")
        .alias("n_patients"),
        extract_first_match("words", "([0-9]{1,4}) weeks").cast("int").alias("n_weeks"),
    )


def tag_themes(
    spark: SparkSession, source_dir: str, kinds: Sequence[str] = ("theme", "action")
) -> DataFrame:
    """Tag notes with themes and follow-up actions by matching glossary phrases."""
    data = Commercial(spark, source_dir)
    return with_glossary_matches(data, data.notes, kinds).select(
        "note_id", inline(concept_summaries())
    )


def get_latest_notes(notes: DataFrame, as_of: date, k: int) -> DataFrame:
    """Return each prescriber's latest ``k`` notes up to ``as_of``, ranked in ``note_rank``."""
    eligible_notes = notes.filter(
        col("hcp_id").isNotNull() & (col("note_date") <= as_of)
    )
    return top_k(eligible_notes, ["hcp_id"], newest_first(), k, "note_rank")


def with_glossary_matches(
    data: Commercial, notes: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Add a ``matches`` column with the glossary matches found in ``note_text``."""
    return data.glossary.with_matches(notes, "note_id", tokens("note_text"), kinds)
