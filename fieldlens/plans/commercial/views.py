"""Cleaned views over the raw tables. Views are lazy, so a job computes only those it uses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnull, lit

from fieldlens.functions.measures import is_out_of_range, null_outside
from fieldlens.functions.text import is_missing
from fieldlens.operators.joins import lookup_join, prune_to_keys, prefilter_by_keys
from fieldlens.operators.labels import LabelNormalizer
from fieldlens.operators.phrases import Glossary
from fieldlens.operators.redaction import Redactor
from fieldlens.operators.rules import ForeignKeyRule, RowRule
from fieldlens.operators.sizing import fits_broadcast, spread
from fieldlens.operators.survivorship import resolve_by_precedence, select_survivors
from fieldlens.plans.commercial.conventions import (
    TIER_PRECEDENCE,
    VALID_RANGES,
    has_positive_quantity,
)
from fieldlens.sources.schemas import PROFILE_ATTRIBUTES
from fieldlens.sources.scratch import materialize
from fieldlens.sources.tables import SourceReader


class Commercial:
    """Provides the tables of a source directory, as ``data["name"]``, and their derived views.

    Entries in ``tables`` override the source tables of the same name.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.sources = SourceReader(spark, source_dir)
        self._tables = dict(tables or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self.sources[table]
        return self._tables[table]

    @cached_property
    def labels(self) -> LabelNormalizer:
        """Normalizer for country, tier, priority and product labels."""
        return LabelNormalizer(self["label_aliases"])

    @cached_property
    def glossary(self) -> Glossary:
        """Glossary of business phrases."""
        return Glossary(self["glossary"])

    @cached_property
    def redactor(self) -> Redactor:
        """Redactor for emails, titled names and any name the master has for a note's prescriber."""
        return Redactor(self["hcp_master"], "hcp_id", "hcp_full_name")

    @cached_property
    def prescriber_ids(self) -> DataFrame:
        """Distinct ``hcp_id`` values in the master."""
        return self["hcp_master"].select("hcp_id").distinct()

    @cached_property
    def profiles(self) -> DataFrame:
        """The master deduplicated to each prescriber's earliest-onboarded row, unmodified."""
        return select_survivors(self["hcp_master"], "hcp_id", profile_order())

    @cached_property
    def targeting(self) -> DataFrame:
        """Targeting with canonical ``priority`` and ``targeting_tier`` alongside the raw labels."""
        renames = {"priority": "raw_priority", "hcp_tier": "raw_targeting_tier"}
        df = self["hcp_targeting"].withColumnsRenamed(renames)
        df = self.labels.standardize(df, "raw_priority", "priority", into="priority")
        return self.labels.standardize(
            df, "raw_targeting_tier", "tier", into="targeting_tier"
        )

    @cached_property
    def prescribers(self) -> DataFrame:
        """The prescriber dimension: profiles joined to targeting, with the resolved ``tier``."""
        return self.with_targeting(self.profiles)

    @cached_property
    def territories(self) -> DataFrame:
        """Territories with out-of-range penetration nulled; clamping would rank bad rows first."""
        raw_value = col("market_penetration")
        bounds = VALID_RANGES["market_penetration"]
        return self["territory_performance"].withColumns(
            {
                "raw_market_penetration": raw_value,
                "market_penetration": null_outside(raw_value, *bounds),
                "penetration_invalid": is_out_of_range(raw_value, *bounds),
            }
        )

    @cached_property
    def dispensed(self) -> DataFrame:
        """Prescriptions with a positive quantity; those with a known prescriber are *accepted*.

        Jobs aggregate these first and then apply :meth:`of_known_prescribers` or join a dimension,
        which avoids a row-level shuffle of the largest table.
        """
        return self["prescriptions"].filter(has_positive_quantity())

    @cached_property
    def accepted(self) -> DataFrame:
        """Row-level prescriptions with a positive quantity and a known prescriber."""
        return lookup_join(self.dispensed, self.prescriber_ids, "hcp_id", "left_semi")

    @cached_property
    def notes(self) -> DataFrame:
        """All notes, partitioned for text processing."""
        return spread(self["field_notes"], "note_id")

    @cached_property
    def questions(self) -> DataFrame:
        """All questions, partitioned for text processing."""
        return spread(self["rep_questions"], "question_id")

    @cached_property
    def usable_notes(self) -> DataFrame:
        """Notes that have text. Those without a prescriber are kept, as they remain searchable."""
        return self["field_notes"].filter(~is_missing("note_text"))

    @cached_property
    def prescription_rules(self) -> list[RowRule | ForeignKeyRule]:
        """Validation rules that a prescription must pass to be accepted."""
        return [
            *self.prescriber_rules,
            RowRule("bad_quantity", ~has_positive_quantity()),
        ]

    @cached_property
    def prescriber_rules(self) -> list[RowRule | ForeignKeyRule]:
        """Not-null and foreign key rules for ``hcp_id``."""
        return [
            RowRule("null_hcp", isnull("hcp_id")),
            ForeignKeyRule("unknown_hcp", "hcp_id", self["hcp_master"]),
        ]

    @cached_property
    def note_rules(self) -> list[RowRule]:
        """Validation rules that a note must pass to be usable."""
        return [RowRule("no_text", is_missing("note_text"))]

    def of_known_prescribers(self, totals: DataFrame) -> DataFrame:
        """Keep rows whose ``hcp_id`` is in the master. Meant for few rows per prescriber."""
        ids = self["hcp_master"].select("hcp_id")
        if fits_broadcast(ids):
            return totals.join(broadcast(ids), "hcp_id", "left_semi")
        # Use an inner join, because Spark may push a semi join below the upstream aggregation.
        return totals.join(prune_to_keys(ids, totals, ["hcp_id"]).distinct(), "hcp_id")

    def quotes(self, citations: DataFrame) -> DataFrame:
        """Return the redacted ``quote``, ``hcp_id`` and ``note_date`` of each cited ``note_id``.

        Uncited notes and the names of other prescribers are filtered out before any shuffle.
        """
        cited_keys = materialize(
            citations.select("note_id", "hcp_id").dropna().distinct()
        )
        notes = prefilter_by_keys(self["field_notes"], cited_keys, "note_id")
        if not fits_broadcast(cited_keys):
            notes = notes.join(cited_keys, "note_id", "left_semi")
        redactor = Redactor(
            prefilter_by_keys(self["hcp_master"], cited_keys, "hcp_id"),
            "hcp_id",
            "hcp_full_name",
        )
        redacted = redactor.redact(notes, "note_id", "note_text")
        return redacted.select(
            "note_id", "hcp_id", "note_date", col("note_text").alias("quote")
        )

    def with_canonical_product(self, prescriptions: DataFrame) -> DataFrame:
        """Standardize ``product`` and keep the original value as ``raw_product``."""
        df = prescriptions.withColumn("raw_product", col("product"))
        return self.labels.standardize(df, "product", "product")

    def with_canonical_profile(self, profiles: DataFrame) -> DataFrame:
        """Add canonical ``country`` and ``master_tier`` to master rows, keeping the raw labels."""
        df = profiles.withColumnsRenamed(
            {"country": "raw_country", "hcp_tier": "raw_master_tier"}
        )
        df = self.labels.standardize(df, "raw_country", "country", into="country")
        return self.labels.standardize(
            df, "raw_master_tier", "tier", into="master_tier"
        )

    def with_targeting(
        self,
        profiles: DataFrame,
        how: str = "left",
        precedence: Sequence[str] = TIER_PRECEDENCE,
    ) -> DataFrame:
        """Join profiles to targeting and derive ``tier``, ``tier_source`` and ``tier_conflict``."""
        master = self.with_canonical_profile(profiles).withColumn(
            "in_master", lit(True)
        )
        targeting = self.targeting.withColumn("in_targeting", lit(True))
        if how != "full":
            targeting = prune_to_keys(targeting, profiles, ["hcp_id"])
        joined = master.join(targeting, "hcp_id", how)
        source_flags = {
            flag: col(flag).isNotNull() for flag in ("in_master", "in_targeting")
        }
        tier_by_source = {
            "targeting": col("targeting_tier"),
            "master": col("master_tier"),
        }
        return joined.withColumns(
            {
                **source_flags,
                **resolve_by_precedence("tier", tier_by_source, precedence),
            }
        )


def profile_order() -> list[str]:
    """Return the master's dedup sort columns: onboarding date, then the rest in schema order."""
    return [
        "onboarded_date",
        *(name for name in PROFILE_ATTRIBUTES if name != "onboarded_date"),
    ]
