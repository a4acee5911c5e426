"""Test that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest

from fieldlens.plans import metrics, quality
from fieldlens.sql import get_job_sql
from tests.support import query, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_distinct_counts_are_within_tolerance(spark, source_dir):
    exact_rows = run_sql(source_dir, get_job_sql(quality.profile_columns)).to_pylist()
    estimates = {
        row[:2]: row
        for row in quality.profile_columns_approx(spark, source_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for expected in exact_rows:
        row = estimates[expected["table_name"], expected["column_name"]]
        assert (row.n_rows, row.n_null) == (expected["n_rows"], expected["n_null"])
        assert is_within_tolerance(row.approx_distinct, expected["n_distinct"])
        assert row.approx_distinct <= row.n_rows - row.n_null


def test_approx_quantiles_are_within_rank_tolerance(spark, source_dir):
    groups = query(
        source_dir,
        """
        SELECT product, measure, list(value ORDER BY value) AS sorted
        FROM (SELECT product, quantity::DOUBLE AS quantity, copay_amount::DOUBLE AS copay_amount
            FROM checked_prescriptions) UNPIVOT (value FOR measure IN (quantity, copay_amount))
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:3]: row
        for row in quality.measure_quantiles_approx(spark, source_dir).collect()
    }
    assert len(estimates) == 5 * len(groups)
    for product, measure, values in map(dict.values, groups):
        for percentile in (1, 25, 50, 75, 99):
            row = estimates[product, measure, percentile]
            min_rank = bisect_left(values, row.approx_value) + 1
            max_rank = bisect_right(values, row.approx_value)
            tolerance = 0.005 * len(values) + 1
            assert row.n_values == len(values) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(values) * percentile / 100
                <= max_rank + tolerance
            )


def test_approx_reach_is_within_tolerance(spark, source_dir):
    monthly_rows = query(
        source_dir,
        "SELECT product, month, sum(quantity) AS volume, list(hcp_id) AS ids"
        " FROM accepted GROUP BY ALL",
    )
    estimates = {
        row[:2]: row
        for row in metrics.prescriber_reach_approx(spark, source_dir).collect()
    }
    assert len(estimates) == len(monthly_rows)

    def to_month_index(month):
        return month.year * 12 + month.month

    for product, month, volume, _ in map(dict.values, monthly_rows):
        row = estimates[product, month]
        assert row.volume == volume
        for window_months in (1, 3, 12):
            ids_in_window = [
                other["ids"]
                for other in monthly_rows
                if other["product"] == product
                and 0
                <= to_month_index(month) - to_month_index(other["month"])
                < window_months
            ]
            assert is_within_tolerance(
                row[f"reach_{window_months}m"], len(set().union(*ids_in_window))
            )
