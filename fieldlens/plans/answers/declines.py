"""Detect statistically significant volume declines and attach context from field notes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    inline,
    sqrt,
    struct,
    when,
)

from fieldlens.functions.arrays import sorted_csv
from fieldlens.functions.dates import in_last_days
from fieldlens.operators.joins import lookup_join, prefilter_by_keys
from fieldlens.operators.phrases import matched_concepts, matched_kind_concept_pairs
from fieldlens.operators.ranking import first_row_per_group
from fieldlens.plans.commercial import (
    AS_OF,
    TREND_DAYS,
    Commercial,
    newest_first,
    volume_windows,
)
from fieldlens.plans.notes.reading import with_glossary_matches
from fieldlens.sources.scratch import materialize


def explain_declines(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    days: int = TREND_DAYS,
    min_z_score: float = 1.645,
) -> DataFrame:
    """Return prescribers with a significant volume decline, with the related product and notes.

    About half of all prescribers trend down by chance alone. ``z_score`` is the decline in standard
    deviations, and the default threshold gives a false positive rate of about 5%. ``product`` is
    the one with the largest drop. ``themes``, ``competitors`` and the latest redacted ``quote``
    come from the prescriber's notes on that product in the prior and recent windows.
    """
    data = Commercial(spark, source_dir)
    declines = materialize(
        _find_declines(data, as_of, days).filter(col("z_score") >= min_z_score)
    )

    recent_notes = data.notes.filter(in_last_days("note_date", as_of, 2 * days))
    recent_notes = prefilter_by_keys(recent_notes, declines, "hcp_id")
    decline_notes = lookup_join(
        recent_notes, declines.select("hcp_id", "product"), "hcp_id", "inner", "note_id"
    )
    matched = with_glossary_matches(
        data, decline_notes, ["product", "theme", "competitor"]
    )
    # Drop the note text before materializing so that unredacted text is never persisted.
    matched = materialize(
        matched.select("hcp_id", "product", "note_id", "note_date", "matches")
    )
    product_notes = matched.filter(
        array_contains(matched_concepts("product"), col("product"))
    )
    topic_aggs = [
        sorted_csv(collect_set(when(col("kind") == kind, col("concept")))).alias(
            f"{kind}s"
        )
        for kind in ("theme", "competitor")
    ]
    topics = (
        product_notes.select("hcp_id", inline(matched_kind_concept_pairs()))
        .groupBy("hcp_id")
        .agg(*topic_aggs)
    )
    quotes = data.quotes(first_row_per_group(product_notes, ["hcp_id"], newest_first()))
    return (
        declines.join(topics, "hcp_id", "left")
        .join(quotes.drop("note_date"), "hcp_id", "left")
        .fillna("", ["themes", "competitors"])
    )


def _find_declines(data: Commercial, as_of: date, days: int) -> DataFrame:
    windows = volume_windows(as_of, days)
    per_product = (
        data.with_canonical_product(data.dispensed.filter(windows.covers()))
        .groupBy("hcp_id", "product")
        .agg(*windows.sums(), windows.noise())
    )
    change = col("recent_qty") - col("prior_qty")
    has_declined = col("product").isNotNull() & (change < 0)
    largest_drop = F.min(when(has_declined, struct(change.alias("change"), "product")))
    per_prescriber = per_product.groupBy("hcp_id").agg(
        F.sum("prior_qty").alias("prior_qty"),
        F.sum("recent_qty").alias("recent_qty"),
        (-F.sum(change) / sqrt(F.sum("noise"))).alias("z_score"),
        largest_drop["product"].alias("product"),
        (-largest_drop["change"]).alias("product_lost_qty"),
    )
    return data.of_known_prescribers(per_prescriber)
