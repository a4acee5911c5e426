"""Rule set evaluation: pass/fail scorecard, before/after curation report and monthly monitoring."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, exists, isnull, lit, signum

from fieldlens.errors import ReconciliationError
from fieldlens.functions.dates import month_start
from fieldlens.functions.measures import total
from fieldlens.operators.joins import union_with_label
from fieldlens.operators.rules import (
    ForeignKeyRule,
    RowRule,
    Rule,
    UniqueRule,
    exceeds_threshold,
    count_failures,
    split_valid_invalid,
    with_previous_rate,
    with_reasons,
)
from fieldlens.plans.commercial import LABEL_COLUMNS, Commercial, has_positive_quantity
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize
from fieldlens.sources.tables import SourceReader

RuleSet = Callable[[Commercial], Mapping[str, Sequence[Rule]]]

MONTHLY_THRESHOLDS = {"null_hcp": 0.03, "unknown_hcp": 0.05, "bad_quantity": 0.02}


def standard_rules(data: Commercial) -> dict[str, list[Rule]]:
    """Return the default data quality rules for each source table.

    Besides the source columns, a rule can reference ``canonical_<column>`` for each label column
    and, on ``hcp_targeting``, ``master_tiers``: the canonical tiers of the prescriber's master rows.
    """

    def build_drift_rule(name: str, column: str) -> RowRule:
        return RowRule(name, ~col(column).eqNullSafe(col(f"canonical_{column}")))

    has_tier_conflict = exists(
        "master_tiers", lambda tier: tier != col("canonical_hcp_tier")
    )
    return {
        "hcp_master": [
            UniqueRule("repeated_id", "hcp_id"),
            RowRule("null_name", isnull("hcp_full_name")),
            build_drift_rule("country_drift", "country"),
            build_drift_rule("tier_drift", "hcp_tier"),
            ForeignKeyRule(
                "unknown_territory", "territory_id", data["territory_performance"]
            ),
        ],
        "prescriptions": [
            *data.prescription_rules,
            build_drift_rule("product_drift", "product"),
        ],
        "territory_performance": [
            RowRule("bad_penetration", ~col("market_penetration").between(0, 1))
        ],
        "hcp_targeting": [
            build_drift_rule("priority_drift", "priority"),
            RowRule("tier_conflict", has_tier_conflict),
        ],
        "field_notes": [*data.prescriber_rules, *data.note_rules],
    }


def quality_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rules: RuleSet = standard_rules,
    max_fail_rate: float = 0.01,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Evaluate a rule set on the source tables and write a pass/fail result per rule.

    A rule passes when its failure rate is at most its entry in ``thresholds``, or
    ``max_fail_rate`` if it has none. Writes ``app.quality_scorecard``.
    """
    scorecard = build_scorecard(
        Commercial(spark, source_dir), rules, max_fail_rate, thresholds
    )
    return Lake(spark, output_dir)["app.quality_scorecard"].replace(scorecard)


def build_scorecard(
    data: Commercial,
    rules: RuleSet = standard_rules,
    max_fail_rate: float = 0.01,
    thresholds: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute the results for :func:`quality_scorecard` with one scan of each table."""
    counts = {
        table: count_failures(_with_rule_columns(data, table, data[table]), table_rules)
        for table, table_rules in rules(data).items()
    }
    passed = ~exceeds_threshold(thresholds or {}, max_fail_rate)
    return union_with_label("table_name", counts).withColumn("passed", passed)


def quality_before_after(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the effect of curation by evaluating the same rules on raw and curated rows.

    Raises :class:`ReconciliationError` unless the number of rows removed by curation equals the
    number of quarantined rows and dropped master duplicates.
    """
    data = _weighted(spark, source_dir)
    curated = {
        "hcp_master": data.labels.standardize(data.profiles, "country", "country"),
        "prescriptions": data.with_canonical_product(data.accepted),
        "field_notes": data.usable_notes,
    }
    rules = _curation_rules(data)

    def evaluate_stage(
        stage: str, tables: Mapping[str, DataFrame] | Commercial
    ) -> DataFrame:
        counts = {
            table: count_failures(
                _with_rule_columns(data, table, tables[table]),
                rules[table],
                weight="count",
            )
            for table in rules
        }
        renames = {"n_checked": f"rows_{stage}", "n_failed": f"failed_{stage}"}
        return union_with_label("table_name", counts).withColumnsRenamed(renames)

    joined = evaluate_stage("before", data).join(
        evaluate_stage("after", curated), ["table_name", "rule"]
    )
    rows_removed = (col("rows_before") - col("rows_after")).alias("rows_removed")
    comparison = joined.select(
        "table_name",
        "rule",
        "rows_before",
        "rows_after",
        rows_removed,
        "failed_before",
        "failed_after",
    )
    report, expected_removals = run_concurrently(
        spark, lambda: materialize(comparison), lambda: _count_expected_removals(data)
    )
    for row in report.take(sum(map(len, rules.values()))):
        if row.rows_removed != expected_removals[row.table_name]:
            raise ReconciliationError(
                f"{row.table_name}: {row.rows_removed} rows were removed"
                f" but {expected_removals[row.table_name]} are accounted for"
            )
    return report


def quality_monitor(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    thresholds: Mapping[str, float] = MONTHLY_THRESHOLDS,
) -> DataFrame:
    """Track monthly failure rates of the prescription rules and flag threshold breaches.

    Late-arriving rows change past months, so the full history is recomputed. Writes
    ``app.quality_history`` and, for the breaches, ``app.quality_alerts``.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    prescriptions = data["prescriptions"].withColumn(
        "month", month_start("prescription_date")
    )
    rates = count_failures(prescriptions, data.prescription_rules, by=["month"])
    rates = rates.select("rule", "month", "n_checked", "n_failed", "fail_rate")
    history = with_previous_rate(rates, "month").withColumn(
        "breach", exceeds_threshold(thresholds)
    )
    saved_history = lake["app.quality_history"].replace(history)
    lake["app.quality_alerts"].replace(saved_history.filter("breach"))
    return saved_history


def _with_rule_columns(data: Commercial, table: str, df: DataFrame) -> DataFrame:
    for column, kind in LABEL_COLUMNS.get(table, {}).items():
        df = data.labels.standardize(df, column, kind, into=f"canonical_{column}")
    if table != "hcp_targeting":
        return df
    master = data.labels.standardize(data["hcp_master"], "hcp_tier", "tier")
    master_tiers = master.groupBy("hcp_id").agg(
        collect_set("hcp_tier").alias("master_tiers")
    )
    return df.join(master_tiers, "hcp_id", "left")


def _weighted(spark: SparkSession, source_dir: str) -> Commercial:
    """Load the tables with a ``count`` weight column, so the largest is scanned only once.

    Prescriptions are pre-aggregated on the only values that curation and its rules depend on.
    """
    sources = SourceReader(spark, source_dir)
    quantity_sign = signum("quantity").alias("quantity")
    tables = {
        name: sources[name].withColumn("count", lit(1))
        for name in ("hcp_master", "field_notes")
    }
    prescription_counts = (
        sources["prescriptions"].groupBy("hcp_id", "product", quantity_sign).count()
    )
    return Commercial(
        spark, source_dir, tables | {"prescriptions": materialize(prescription_counts)}
    )


def _curation_rules(data: Commercial) -> dict[str, list[Rule]]:
    def build_canonical_rule(name: str, column: str) -> RowRule:
        is_canonical = col(column) == col(f"canonical_{column}")
        return RowRule(name, ~is_canonical.eqNullSafe(True))

    hcp_fk_rule = ForeignKeyRule(
        "unlinked", "hcp_id", data["hcp_master"], required=True
    )
    return {
        "hcp_master": [
            UniqueRule("repeated_id", "hcp_id"),
            RowRule("null_name", isnull("hcp_full_name")),
            build_canonical_rule("bad_country", "country"),
        ],
        "prescriptions": [
            hcp_fk_rule,
            RowRule("bad_quantity", ~has_positive_quantity()),
            build_canonical_rule("bad_product", "product"),
        ],
        "field_notes": [hcp_fk_rule, *data.note_rules],
    }


def _count_expected_removals(data: Commercial) -> dict[str, int]:
    """Count quarantined rows and master duplicates independently of the curated tables."""
    duplicate_counts = (
        data["hcp_master"].groupBy("hcp_id").agg((count("*") - 1).alias("count"))
    )
    removed = {"hcp_master": duplicate_counts}
    quarantine_rules = {
        "prescriptions": data.prescription_rules,
        "field_notes": data.note_rules,
    }
    for table, rules in quarantine_rules.items():
        _, removed[table] = split_valid_invalid(with_reasons(data[table], rules))
    totals = {
        table: df.agg(total("count").alias("count")) for table, df in removed.items()
    }
    return dict(union_with_label("table_name", totals).take(len(totals)))
