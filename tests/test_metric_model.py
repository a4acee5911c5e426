"""Tests that the metric model resolves names, avoids double counting and rejects bad requests."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from fieldlens.errors import ModelError
from fieldlens.operators.semantic import (
    Between,
    Dimension,
    Relationship,
    Measure,
    Request,
)
from fieldlens.plans import curation, metrics
from fieldlens.plans.metrics.model import build_commercial_model
from tests.support import assert_same_rows, days_ago, query, collect_sorted_tuples


def test_volume_is_additive_across_all_dimensions(spark, awkward_dir):
    dimensions = build_commercial_model().dimensions_of("volume")
    request = Request(["volume"], dimensions, subtotals=[[name] for name in dimensions])
    totals_df = (
        metrics.metric_query(spark, awkward_dir, request).groupBy("level").sum("volume")
    )
    (expected,) = query(awkward_dir, "SELECT sum(quantity) AS volume FROM accepted")
    assert [total for _, total in totals_df.collect()] == [expected["volume"]] * len(
        dimensions
    )


def test_filters_support_scalars_lists_nulls_and_ranges(spark, awkward_dir):
    filters = {
        "product": "Alfa",
        "country": ["Norway", None],
        "date": Between(days_ago(179), days_ago(1)),
    }
    request = Request(["n_prescriptions", "n_prescribers"], ["tier"], filters)
    expected = query(
        awkward_dir,
        """
        SELECT tier, count(*), count(DISTINCT hcp_id) FROM accepted JOIN prescribers USING (hcp_id)
        WHERE product = 'Alfa' AND coalesce(country, 'Norway') = 'Norway'
            AND DATE '2026-06-30' - prescription_date BETWEEN 1 AND 179
        GROUP BY tier
        """,
    )
    actual = collect_sorted_tuples(metrics.metric_query(spark, awkward_dir, request))
    assert actual and set(actual) == {tuple(row.values()) for row in expected}


def test_star_schema_queries_match_source_queries(spark, awkward_dir, output_dir):
    curation.curate_star_schema(spark, awkward_dir, output_dir)
    requests = [
        Request(list(build_commercial_model().measures), ["region"]),
        Request(
            ["volume", "n_notes"], ["tier", "month"], {"month": Between("2026-04-01")}
        ),
    ]
    for request in requests:
        result_df = metrics.metric_query(spark, "unused", request, star_dir=output_dir)
        assert_same_rows(
            collect_sorted_tuples(result_df),
            collect_sorted_tuples(metrics.metric_query(spark, awkward_dir, request)),
        )


@pytest.mark.parametrize(
    "text", ["", "[]", '{"measure": ["volume"]}', '{"filters": 1}']
)
def test_rejects_malformed_request_json(text):
    with pytest.raises(ValueError):
        Request.from_json(text)


@pytest.mark.parametrize(
    ("request_", "message"),
    [
        (Request([]), "at least one measure"),
        (Request(["profit"]), "unknown measure profit"),
        (Request(["volume"], ["colour"]), "unknown dimension colour"),
        (Request(["volume"], filters={"email": "a"}), "unknown dimension email"),
        (
            Request(["volume"], ["tier"], subtotals=[["region"]]),
            "subtotal dimension region",
        ),
        (
            Request(["volume", "active_reps"], ["product"]),
            "active_reps cannot reach product",
        ),
        (
            Request(["n_profiles"], filters={"month": None}),
            "n_profiles cannot reach month",
        ),
        (Request(["n_notes"], ["product"]), "n_notes cannot reach product"),
    ],
)
def test_rejects_invalid_requests(spark, awkward_dir, request_, message):
    with pytest.raises(ModelError, match=message):
        metrics.metric_query(spark, awkward_dir, request_)


def test_rejects_model_referencing_missing_table_or_column(spark, awkward_dir):
    invalid_overrides = {
        "unknown table payers": {
            "links": [Relationship("prescriptions", "payers", "hcp_id")]
        },
        "column payer_id": {
            "links": [Relationship("prescriptions", "hcp_master", "payer_id")]
        },
        "colour does not fit": {
            "dimensions": {"colour": Dimension(("hcp_master",), col("hue"))}
        },
        "profit does not fit": {
            "measures": {"profit": Measure.sum_of("prescriptions", col("x"))}
        },
    }
    for message, overrides in invalid_overrides.items():
        with pytest.raises(ModelError, match=message):
            metrics.validate_semantic_model(
                spark, awkward_dir, replace(build_commercial_model(), **overrides)
            )


@pytest.mark.parametrize(("grain", "periods"), [("week", 27), ("quarter", 2)])
def test_volume_series_preserves_totals_across_time_grains(
    spark, awkward_dir, grain, periods
):
    series_df = metrics.volume_series(spark, awkward_dir, days_back=180, grain=grain)
    (expected,) = query(
        awkward_dir,
        f"""
        SELECT sum(quantity) AS volume FROM accepted WHERE date_trunc('{grain}', prescription_date)
            BETWEEN date_trunc('{grain}', DATE '2026-01-01') AND DATE '2026-06-30'
        """,
    )
    assert series_df.agg(count_distinct(grain), F.sum("volume")).first() == (
        periods,
        expected["volume"],
    )
