"""Read-only reports of issues that rules cannot resolve, for review by a data steward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    datediff,
    explode,
    isnull,
    length,
    lit,
    overlay,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from fieldlens.functions.text import lower_trim, tokens
from fieldlens.operators.integrity import resent_rows
from fieldlens.operators.joins import lookup_join, union_by_name, union_with_label
from fieldlens.plans.commercial import LABEL_COLUMNS, Commercial
from fieldlens.sources.schemas import id_column
from fieldlens.sources.scratch import materialize

# Fuzzy matching shorter strings gives too many false positives, even at a single edit.
MIN_LENGTH_FOR_TYPOS = 5


def find_resent_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List prescriptions and notes that duplicate an earlier row's content under a new id.

    They may be legitimate repeats, so curation keeps them; ``days_later`` helps reviewers decide.
    """
    data = Commercial(spark, source_dir)
    duplicates = {
        table: resent_rows(
            data[table], id_column(table), "received_at", ["hcp_id"]
        ).select(
            col(id_column(table)).alias("row_id"),
            "original_id",
            "hcp_id",
            datediff("received_at", "arrived").alias("days_later"),
        )
        for table in ("prescriptions", "field_notes")
    }
    return union_with_label("table_name", duplicates)


def suggest_label_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """List unknown label values and suggest a canonical label for each by fuzzy matching.

    Aliases that differ only in punctuation and whitespace rank first, followed by those that match
    after deleting at most one letter from each side, which covers any single typo.
    ``suggestion`` is null unless all best matches map to the same canonical label.
    """
    data = Commercial(spark, source_dir)
    counts = union_by_name(
        data[table].groupBy(lit(kind).alias("kind"), col(column).alias("raw")).count()
        for table, column_kinds in LABEL_COLUMNS.items()
        for column, kind in column_kinds.items()
    )
    unknown_labels = materialize(
        data.labels.standardize(counts.dropna(), "raw", col("kind"), into="canonical")
        .filter(isnull("canonical"))
        .groupBy("kind", lower_trim("raw").alias("spelling"))
        .agg(F.sum("count").alias("n_rows"))
    )
    candidates = lookup_join(
        _generate_deletion_keys(unknown_labels, "typed"),
        _generate_deletion_keys(data["label_aliases"], "known").drop("spelling"),
        ["kind", "shortened"],
        "inner",
    )
    typo_penalty = (col("typed") != col("known")).cast("int")
    best_matches = candidates.groupBy("kind", "spelling").agg(
        F.min(struct(typo_penalty, "canonical"))["canonical"].alias("first"),
        F.max(struct(-typo_penalty, "canonical"))["canonical"].alias("last"),
    )
    suggestion = when(col("first") == col("last"), col("first")).alias("suggestion")
    return unknown_labels.join(best_matches, ["kind", "spelling"], "left").select(
        *unknown_labels.columns, suggestion
    )


def _generate_deletion_keys(df: DataFrame, normalized_col: str) -> DataFrame:
    """Explode each spelling into join keys: its normalized form and its single-letter deletions.

    The normalized form (letters and digits only) is stored in ``normalized_col``. Similar spellings
    share a key, so they can be matched with an equi-join (symmetric delete algorithm).
    """
    normalized = col(normalized_col)

    def delete_letter_at(pos: Column) -> Column:
        # Never delete digits: a different digit, as in "tier 4", is a different label, not a typo.
        is_letter = substring(normalized, pos, 1).rlike(r"\p{L}")
        is_deletable = is_letter & (length(normalized) >= MIN_LENGTH_FOR_TYPOS)
        return when(is_deletable, overlay(normalized, lit(""), pos, 1)).otherwise(
            normalized
        )

    deletion_keys = transform(
        sequence(lit(1), length(normalized) + 1), delete_letter_at
    )
    normalized_df = df.withColumn(normalized_col, array_join(tokens("spelling"), ""))
    return normalized_df.withColumn("shortened", explode(array_distinct(deletion_keys)))
