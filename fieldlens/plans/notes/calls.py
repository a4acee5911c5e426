"""Prescription volume before and after sales rep calls."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    unix_date,
)

from fieldlens.functions.measures import sum_if
from fieldlens.operators.joins import prefilter_by_keys
from fieldlens.operators.phrases import matched_concepts
from fieldlens.plans.commercial import AS_OF, Commercial
from fieldlens.plans.notes.reading import with_glossary_matches
from fieldlens.sources.scratch import materialize

CALL_NOTE_TYPE = "Rep Call Note"


def call_impact(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Compare a prescriber's volume in the ``days`` days before and after each call.

    The ``discussed_`` columns count only the ``products`` mentioned in that day's call notes. A
    call is ``complete`` once its post-call window has elapsed. The result does not imply causation.

    Both sides are pre-aggregated by day and the range join is binned by date, so a hot key costs
    no more than a prescriber who is active every day.
    """
    data = Commercial(spark, source_dir)
    calls = materialize(data.of_known_prescribers(_aggregate_daily_calls(data, as_of)))
    start_date = date_sub(
        lit(calls.agg(F.min("note_date")).first()[0]).cast("date"), days
    )
    prescriptions = data.dispensed.filter(
        col("prescription_date").between(start_date, as_of)
    )
    daily_volumes = (
        data.with_canonical_product(prefilter_by_keys(prescriptions, calls, "hcp_id"))
        .groupBy("hcp_id", "product", "prescription_date")
        .agg(F.sum("quantity").alias("quantity"))
    )

    def date_bin(date_col: Column | str) -> Column:
        return floor(unix_date(date_col) / (2 * days + 1))

    window_bins = sequence(
        *(date_bin(date_add("note_date", shift)) for shift in (-days, days))
    )
    joined = calls.withColumn("stretch", explode(window_bins)).join(
        daily_volumes.withColumn("stretch", date_bin("prescription_date")),
        ["hcp_id", "stretch"],
        "left",
    )
    day_offset = datediff("prescription_date", "note_date")
    periods = {
        "before": day_offset.between(-days, -1),
        "after": day_offset.between(1, days),
    }
    is_discussed = array_contains("products", col("product"))
    aggs = [
        sum_if(in_period, "quantity").alias(f"{period}_qty")
        for period, in_period in periods.items()
    ]
    aggs += [
        sum_if(in_period & is_discussed, "quantity").alias(f"discussed_{period}")
        for period, in_period in periods.items()
    ]
    return (
        joined.groupBy("hcp_id", "note_date", "n_notes", "products")
        .agg(*aggs)
        .withColumn("products", array_join("products", ","))
        .withColumn("complete", date_add("note_date", days) <= as_of)
    )


def _aggregate_daily_calls(data: Commercial, as_of: date) -> DataFrame:
    """Aggregate call notes into ``n_notes`` and mentioned ``products`` per prescriber and day."""
    notes = data.notes.filter(
        (col("doc_type") == CALL_NOTE_TYPE) & (col("note_date") <= as_of)
    )
    exploded_products = posexplode_outer(matched_concepts("product")).alias(
        "place", "product"
    )
    return (
        with_glossary_matches(data, notes, ["product"])
        .select("hcp_id", "note_date", exploded_products)
        .groupBy("hcp_id", "note_date")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_notes"),
            sort_array(collect_set("product")).alias("products"),
        )
    )
