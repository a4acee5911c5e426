"""Aggregates of field note mentions and comparisons with prescription volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    try_divide,
)

from fieldlens.functions.dates import in_last_days, month_start
from fieldlens.functions.measures import safe_divide, total
from fieldlens.functions.text import is_missing
from fieldlens.operators.joins import union_by_name
from fieldlens.operators.phrases import matched_concepts, matched_kind_concept_pairs
from fieldlens.plans.commercial import AS_OF, TREND_DAYS, Commercial, volume_windows
from fieldlens.plans.notes.reading import with_glossary_matches
from fieldlens.sources.scratch import materialize


def note_digest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the notes mentioning each theme, product and competitor per region and month."""
    data = Commercial(spark, source_dir)
    notes_with_text = data.notes.filter(~is_missing("note_text"))
    matched = with_glossary_matches(
        data, notes_with_text, ["theme", "product", "competitor"]
    )
    # Append a null subject to every note; its count is the denominator for the shares.
    subject = explode(array_append(matched_kind_concept_pairs(), None)).alias("subject")
    counts = (
        matched.select(
            "region", month_start("note_date").alias("month"), "hcp_id", subject
        )
        .groupBy("region", "month", "subject.kind", "subject.concept")
        .agg(
            count("*").alias("n_notes"), count_distinct("hcp_id").alias("n_prescribers")
        )
    )
    total_notes = F.max("n_notes").over(Window.partitionBy("region", "month"))
    return counts.withColumn("share", col("n_notes") / total_notes).dropna(
        subset="kind"
    )


def mentions_vs_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each product's monthly note mentions with its prescription volume.

    Products with only mentions or only prescriptions are included.
    """
    data = Commercial(spark, source_dir)
    volumes = (
        data.with_canonical_product(data.dispensed)
        .groupBy("hcp_id", "product", month_start("prescription_date").alias("month"))
        .agg(F.sum("quantity").alias("volume"))
    )
    mentions = with_glossary_matches(data, data.notes, ["product"]).select(
        explode(matched_concepts("product")).alias("product"),
        month_start("note_date").alias("month"),
        lit(1).alias("n_notes"),
    )
    return (
        union_by_name(
            [data.of_known_prescribers(volumes).dropna(subset="product"), mentions]
        )
        .groupBy("product", "month")
        .agg(total("volume").alias("volume"), total("n_notes").alias("n_notes"))
        .withColumn("notes_per_1000", safe_divide(1000 * col("n_notes"), col("volume")))
    )


def declining_cohort_themes(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, days: int = TREND_DAYS
) -> DataFrame:
    """Compare theme prevalence between prescribers with declining volume and all others.

    A ``lift`` above 1 means the theme is associated with declining volume, not that it causes it.
    """
    data = Commercial(spark, source_dir)
    trends = volume_windows(as_of, days).compare(data.dispensed, ["hcp_id"])
    notes = data.notes.filter(in_last_days("note_date", as_of, 2 * days))
    # The set collected per prescriber is bounded by the size of the glossary.
    prescriber_themes = (
        with_glossary_matches(data, notes, ["theme"])
        .select("hcp_id", explode(matched_concepts("theme")).alias("theme"))
        .groupBy("hcp_id")
        .agg(collect_set("theme").alias("themes"))
    )
    # Append a null theme to every prescriber; its counts are the cohort sizes.
    cohort_themes = (
        data.prescriber_ids.join(trends, "hcp_id", "left")
        .join(prescriber_themes, "hcp_id", "left")
        .select(
            explode(array_append(coalesce("themes", array()), None)).alias("theme"),
            col("trend").eqNullSafe("down").alias("is_down"),
        )
    )
    theme_glossary = data["glossary"].filter(col("kind") == "theme")
    all_themes = theme_glossary.select(col("concept").alias("theme"))
    counts = materialize(
        union_by_name([cohort_themes, all_themes])
        .groupBy("theme")
        .agg(
            count_if("is_down").alias("n_down"),
            count_if(~col("is_down")).alias("n_other"),
        )
    )
    cohort_sizes = counts.filter(isnull("theme"))
    rates = {
        f"{cohort}_rate": try_divide(
            f"n_{cohort}", cohort_sizes.select(f"n_{cohort}").scalar()
        )
        for cohort in ("down", "other")
    }
    lift = try_divide("down_rate", "other_rate")
    return counts.withColumns(rates).withColumn("lift", lift).dropna(subset="theme")
