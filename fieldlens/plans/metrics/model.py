"""The commercial semantic model: the single definition of measures, dimensions and relationships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fieldlens.functions.dates import month_start, quarter_start
from fieldlens.functions.measures import null_outside
from fieldlens.operators.semantic import Dimension, Relationship, Measure, SemanticModel
from fieldlens.plans.commercial import VALID_RANGES, Commercial, copay
from fieldlens.sources.lake import Lake

PRESCRIPTIONS = "prescriptions"
NOTES = "field_notes"
MASTER = "hcp_master"
TARGETING = "hcp_targeting"
TERRITORIES = "territory_performance"


def build_commercial_model() -> SemanticModel:
    """Build the semantic model over the tables returned by :func:`build_model_tables`."""
    patients = col("addressable_patients")
    score_col = "digital_engagement_score"
    return SemanticModel(
        links=[
            Relationship(PRESCRIPTIONS, MASTER, "hcp_id", required=True),
            Relationship(NOTES, MASTER, "hcp_id", required=True),
            Relationship(MASTER, TARGETING, "hcp_id", one_to_one=True),
            Relationship(MASTER, TERRITORIES, "territory_id"),
        ],
        dimensions={
            "date": Dimension((PRESCRIPTIONS,), col("date"), also_in=(NOTES,)),
            "month": Dimension((PRESCRIPTIONS,), col("month"), also_in=(NOTES,)),
            "quarter": Dimension(
                (PRESCRIPTIONS,), quarter_start("date"), also_in=(NOTES,)
            ),
            "product": Dimension((PRESCRIPTIONS,), col("product")),
            "doc_type": Dimension((NOTES,), col("doc_type")),
            "hcp_id": Dimension(
                (MASTER,), col("hcp_id"), also_in=(PRESCRIPTIONS, NOTES)
            ),
            "specialty": Dimension((MASTER,), col("specialty")),
            "country": Dimension((MASTER,), col("country")),
            "tier": Dimension(
                (MASTER, TARGETING), coalesce("targeting_tier", "master_tier")
            ),
            "priority": Dimension((TARGETING,), col("priority")),
            "territory_id": Dimension(
                (MASTER,), col("territory_id"), also_in=(TERRITORIES,)
            ),
            "region": Dimension((TERRITORIES,), col("region")),
        },
        measures={
            "n_prescriptions": Measure.sum_of(PRESCRIPTIONS, lit(1)),
            "volume": Measure.sum_of(PRESCRIPTIONS, col("quantity")),
            "avg_quantity": Measure.mean_of(PRESCRIPTIONS, col("quantity")),
            "copay_total": Measure.sum_of(PRESCRIPTIONS, copay(), "decimal(18,2)"),
            "n_prescribers": Measure(PRESCRIPTIONS, distinct="hcp_id"),
            "n_notes": Measure.sum_of(NOTES, lit(1)),
            "n_profiles": Measure.sum_of(MASTER, lit(1)),
            "avg_engagement": Measure.mean_of(
                MASTER,
                null_outside(col(score_col), *VALID_RANGES[score_col]),
                borrows=(TARGETING,),
            ),
            "active_reps": Measure.sum_of(TERRITORIES, col("active_reps")),
            "addressable_patients": Measure.sum_of(TERRITORIES, patients),
            "penetration": Measure.mean_of(
                TERRITORIES,
                when(patients > 0, col("market_penetration")),
                weight=patients,
            ),
        },
    )


def build_model_tables(data: Commercial) -> dict[str, DataFrame]:
    """Build the model's cleaned input tables.

    Unknown prescribers are excluded at query time by the model's required relationships.
    """
    prescriptions = data.with_canonical_product(data.dispensed)
    prescriptions_with_month = prescriptions.withColumn(
        "month", month_start("prescription_date")
    )
    return {
        PRESCRIPTIONS: prescriptions_with_month.withColumnRenamed(
            "prescription_date", "date"
        ),
        NOTES: _prepare_notes(data.usable_notes),
        MASTER: data.with_canonical_profile(data.profiles),
        TARGETING: data.targeting,
        TERRITORIES: data.territories,
    }


def read_model_tables(lake: Lake) -> dict[str, DataFrame]:
    """Read the model tables from the stored star schema, where month and label filters skip files."""
    table_names = ("prescribers", "prescriptions", "notes", "territories")
    star_tables = lake.read_together(*(f"analytics.{name}" for name in table_names))
    prescribers, prescriptions, notes, territories = star_tables
    targeting_columns = ["priority", "targeting_tier", "digital_engagement_score"]
    return {
        PRESCRIPTIONS: prescriptions.withColumnRenamed("prescription_date", "date"),
        NOTES: _prepare_notes(notes),
        MASTER: prescribers.drop(*targeting_columns),
        TARGETING: prescribers.select("hcp_id", *targeting_columns),
        TERRITORIES: territories,
    }


def _prepare_notes(notes: DataFrame) -> DataFrame:
    """Select the model's note columns, omitting region because the model uses the prescriber's."""
    note_date = col("note_date")
    return notes.select(
        "hcp_id",
        "doc_type",
        note_date.alias("date"),
        month_start(note_date).alias("month"),
    )
