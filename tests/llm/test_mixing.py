"""Tests for resampling sources to match target weights."""

from collections import Counter

import pytest

from fieldlens.llm.jobs import source_mix
from fieldlens.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    make_docs_df,
    make_edge_case_df,
    run_packaged_sql,
    write_documents_source,
)
from tests.support import assert_same_rows


def create_weights_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weight double").coalesce(1)


def test_sampling_rates_caps_and_copies_match_hand_computed_values(spark):
    sizes = {"big": 6_000, "mid": 3_000, "small": 900, "tiny": 50, "unwanted": 50}
    sources = list(Counter(sizes).elements())
    docs = make_docs_df(spark, ["word"] * len(sources), source=sources)
    weights = create_weights_df(
        spark, ("big", 2.0), ("mid", 3.0), ("small", 2.0), ("tiny", 3.0)
    )
    rows = plan_mix(docs, weights).collect()
    # "tiny" hits its cap first, and redistributing its excess caps "small" too.
    # "big" and "mid" split the remaining 7,150 words.
    expected_targets = {
        "big": 2_860,
        "mid": 4_290,
        "small": 2_700,
        "tiny": 150,
        "unwanted": 0,
    }
    expected_copies = {
        "big": {0, 1},
        "mid": {1, 2},
        "small": {3},
        "tiny": {3},
        "unwanted": {0},
    }
    for source, target in expected_targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], target)
        }
        assert {row.copies for row in source_rows} == expected_copies[source]
        assert sum(row.copies for row in source_rows) == pytest.approx(target, rel=0.04)
    mixed_counts = Counter(
        row.doc_id for row in mix_sources(docs.repartition(3), weights).collect()
    )
    assert mixed_counts == +Counter({row.doc_id: row.copies for row in rows})


@pytest.mark.parametrize("realistic", [True, False])
def test_targets_match_reference_sql(spark, medium_dir, tmp_path, realistic):
    sources = ["a", "a", "Z", None, "é", "", "b", None, "𝔘", "￿"]
    source_dir = (
        medium_dir
        if realistic
        else write_documents_source(
            make_docs_df(spark, EDGE_CASE_TEXTS, source=sources), tmp_path
        )
    )
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").toArrow()
    columns, expected = run_packaged_sql("source_targets", documents)
    rows = source_mix(spark, source_dir).collect()
    assert_same_rows([tuple(row[name] for name in columns) for row in rows], expected)
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
    )


def test_edge_case_rows_with_null_source_are_sampled_once(spark):
    docs = make_edge_case_df(spark).selectExpr(
        "*", "string(NULL) AS source", "'own' AS copies"
    )
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, [1, 2]))
    assert mixed_df.columns == docs.columns
    assert_rows_preserved(mixed_df.collect(), docs)
    assert (
        mix_sources(
            docs, create_weights_df(spark, (None, -1.0), (None, None))
        ).collect()
        == []
    )
    assert (
        plan_mix(docs.limit(0), assign_cyclic_weights(docs.limit(0), [1])).collect()
        == []
    )
