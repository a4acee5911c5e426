"""Generators for the five synthetic tables. Each row is a pure function of the seed and row ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, when

from fieldlens.functions.dates import quarter_start
from fieldlens.functions.draws import UniformSampler
from fieldlens.functions.keys import KeyFormat
from fieldlens.functions.templates import fill, render_selected_template
from fieldlens.operators.defects import Defect, inject
from fieldlens.operators.joins import broadcast_if_small
from fieldlens.plans.commercial import HCP_ID
from fieldlens.plans.synthetic import vocabulary as words

N_TERRITORIES = 200

TERRITORY_ID = KeyFormat("TERR", 3)
PRESCRIPTION_ID = KeyFormat("RX", 10)
NOTE_ID = KeyFormat("NOTE", 9)

_ROWS_PER_TASK = (25_000, 5_000_000)


@dataclass(frozen=True)
class TableGenerator:
    """Generates synthetic tables of any size, with dates up to ``as_of``."""

    spark: SparkSession
    seed: int
    as_of: date

    def prescribers(self, n_rows: int) -> DataFrame:
        """Generate prescriber profiles with PII, some null names and inconsistent labels.

        Territory IDs are offset by one from :meth:`territories`, so the highest is an orphan key.
        """
        sampler = self.draws("prescribers")
        df = self.numbers(n_rows).select(
            HCP_ID.of(col("id")).alias("hcp_id"),
            sampler.pick("name", words.NAMES).alias("hcp_full_name"),
            fill("hcp{id}@clinic.example").alias("email"),
            sampler.pick("specialty", words.SPECIALTIES).alias("specialty"),
            sampler.pick("country", _spellings(words.COUNTRY_SPELLINGS)).alias(
                "country"
            ),
            TERRITORY_ID.of(sampler.integer("territory", 1, N_TERRITORIES)).alias(
                "territory_id"
            ),
            sampler.pick("tier", _spellings(words.TIER_SPELLINGS)).alias("hcp_tier"),
            sampler.day_before("onboarded", self.as_of, 1800).alias("onboarded_date"),
            "id",
        )
        return _with_defects(df, sampler, Defect("nameless", "hcp_full_name", 0.02))

    def targeting(self, n_rows: int) -> DataFrame:
        """Generate targeting data for the same prescribers, with an independently sampled tier."""
        sampler = self.draws("targeting")
        return self.numbers(n_rows).select(
            HCP_ID.of(col("id")).alias("hcp_id"),
            sampler.pick("priority", _spellings(words.PRIORITY_SPELLINGS)).alias(
                "priority"
            ),
            sampler.pick("tier", list(words.TIER_SPELLINGS)).alias("hcp_tier"),
            sampler.integer("engagement", 0, 100)
            .cast("int")
            .alias("digital_engagement_score"),
            sampler.chance("obesity", 0.5).alias("high_priority_obesity"),
            sampler.chance("diabetes", 0.5).alias("high_priority_diabetes"),
        )

    def territories(self) -> DataFrame:
        """Generate the ``as_of`` quarter's snapshot, with a few penetration rates above 1."""
        sampler = self.draws("territories")
        df = self.numbers(N_TERRITORIES).select(
            TERRITORY_ID.of(col("id")).alias("territory_id"),
            sampler.pick("region", words.REGIONS).alias("region"),
            sampler.integer("patients", 50_000, 400_000)
            .cast("int")
            .alias("addressable_patients"),
            sampler.hundredths("penetration", 5, 85)
            .cast("decimal(4,3)")
            .alias("market_penetration"),
            sampler.integer("reps", 3, 25).cast("int").alias("active_reps"),
            quarter_start(lit(self.as_of)).alias("report_quarter"),
            "id",
        )
        invalid_penetration = sampler.hundredths("excess", 101, 140)
        return _with_defects(
            df,
            sampler,
            Defect("overfull", "market_penetration", 0.05, invalid_penetration),
        )

    def prescriptions(self, n_rows: int, n_prescribers: int) -> DataFrame:
        """Generate the prescription fact table.

        Includes null and orphan prescriber IDs, inconsistent product case and negative quantities.
        """
        sampler = self.draws("prescriptions")
        df = self.numbers(n_rows).select(
            PRESCRIPTION_ID.of(col("id")).alias("prescription_id"),
            HCP_ID.of(
                sampler.integer("prescriber", 0, max(n_prescribers - 1, 0))
            ).alias("hcp_id"),
            sampler.pick("product", _spellings(words.PRODUCT_SPELLINGS)).alias(
                "product"
            ),
            sampler.day_before("date", self.as_of, 730).alias("prescription_date"),
            sampler.integer("quantity", 1, 60).cast("int").alias("quantity"),
            sampler.hundredths("copay", 20_00, 400_99)
            .cast("decimal(5,2)")
            .alias("copay_amount"),
            "id",
        )
        # Orphan IDs use the top 10% of the ID range, which grows tenfold until valid IDs fit below.
        id_limit = 10**HCP_ID.width
        while n_prescribers > id_limit * 9 // 10:
            id_limit *= 10
        orphan_id = HCP_ID.of(
            sampler.integer("stranger", id_limit * 9 // 10, id_limit - 1)
        )
        return _with_defects(df, sampler, *prescription_defects(sampler, orphan_id))

    def notes(
        self, n_rows: int, prescribers: DataFrame, n_prescribers: int
    ) -> DataFrame:
        """Generate field notes whose text contains PII in the form of the prescriber's name.

        ``prescribers`` must have one row for each ``number`` from 0 to ``n_prescribers`` - 1.
        """
        sampler = self.draws("notes")
        profiles = prescribers.select("number", "hcp_id", "hcp_full_name", "specialty")
        # Inject null prescriber IDs only after the join, to avoid skewing the join key.
        visits = self.numbers(n_rows).withColumn(
            "number", sampler.integer("prescriber", 0, max(n_prescribers - 1, 0))
        )
        visits = inject(
            visits.join(broadcast_if_small(profiles), "number", "left"),
            [Defect("unfiled", "hcp_id", 0.03)],
            sampler,
        )
        has_prescriber = ~col("unfiled")
        template_values = {
            "name": coalesce(
                when(has_prescriber, col("hcp_full_name")), lit("the HCP")
            ),
            "specialty": coalesce(
                when(has_prescriber, lower("specialty")), lit("general practice")
            ),
            "product": sampler.pick("product", words.DISCUSSED_PRODUCTS),
            "competitor": sampler.pick("competitor", words.COMPETITORS),
            "city": sampler.pick("city", words.CITIES),
            "quarter": sampler.pick("quarter", words.QUARTERS),
            "patients": sampler.integer("patients", 3, 40),
            "weeks": sampler.integer("weeks", 2, 12),
        }
        theme_templates = [theme.sentence for theme in words.THEMES]
        action_templates = [action.sentence for action in words.ACTIONS]
        template_groups = (
            words.OPENERS,
            theme_templates,
            words.DETAILS,
            action_templates,
        )
        sentences = [
            render_selected_template(
                templates, sampler.integer(f"sentence {i}", 0, len(templates) - 1)
            )
            for i, templates in enumerate(template_groups)
        ]
        df = visits.withColumns(template_values).select(
            NOTE_ID.of(col("id")).alias("note_id"),
            sampler.pick("type", words.NOTE_TYPES).alias("doc_type"),
            "hcp_id",
            sampler.pick("region", words.REGIONS).alias("region"),
            sampler.day_before("date", self.as_of, 540).alias("note_date"),
            concat_ws(" ", *sentences).alias("note_text"),
            "id",
        )
        return _with_defects(df, sampler, Defect("textless", "note_text", 0.02))

    def draws(self, table: str) -> UniformSampler:
        """Return a seeded sampler for ``table``, keyed on the row IDs from :meth:`numbers`."""
        return UniformSampler(self.seed, table, col("id"))

    def numbers(self, n_rows: int) -> DataFrame:
        """Return row IDs below ``n_rows``, partitioned for parallelism and bounded file sizes."""
        min_rows_per_task, max_rows_per_task = _ROWS_PER_TASK
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, n_rows // min_rows_per_task
        )
        return self.spark.range(
            0, n_rows, 1, max(parallelism, n_rows // max_rows_per_task + 1)
        )


def prescription_defects(sampler: UniformSampler, orphan_id: Column) -> list[Defect]:
    """Return the defects to inject into prescriptions; ``orphan_id`` must match no prescriber."""
    return [
        Defect("nulled", "hcp_id", 0.02),
        Defect("orphaned", "hcp_id", 0.03, orphan_id),
        Defect("negated", "quantity", 0.01, sampler.integer("negative", -5, -1)),
    ]


def _with_defects(
    df: DataFrame, sampler: UniformSampler, *defects: Defect
) -> DataFrame:
    return inject(df, defects, sampler).select(df.drop("id").columns)


def _spellings(variants: Mapping[str, Sequence[str]]) -> list[str]:
    return [spelling for spellings in variants.values() for spelling in spellings]
