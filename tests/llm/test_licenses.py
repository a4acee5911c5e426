"""Tests for licence detection. The notices are synthetic, based on the text of public licences."""

import random
import re

import pytest

from fieldlens.llm.jobs import license_report
from fieldlens.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from fieldlens.llm.licenses import scan_licenses, compute_word_idf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_rows_preserved,
    index_by_doc_id,
    make_docs_df,
    make_edge_case_df,
    run_packaged_sql,
    write_documents_source,
)
from tests.support import assert_same_rows

LICENSE_NOTICES = [
    "UNDER THE\nMIT_LICENSE; under the MIT license",
    "cc by cc by nc cc-by-nc",
    "Apache License, Version 2.0 © under the mit licenseé",
    "apache license version 20 and under the mit",
    "filler " * 50_000
    + "This work is licensed under the GNU General Public License, version 3.",
]


def reference_matches(text, idf):
    words = dict(enumerate(re.findall(WORD_PATTERN, text.encode().lower().decode())))
    for start in words:
        for template_index, template in enumerate(TEMPLATES):
            tokens = template.words()
            matched = [
                token
                for token in tokens
                if words.get(start + token["offset"]) == token["word"]
            ]
            coverage = sum(idf[t["word"]] for t in matched) / sum(
                idf[t["word"]] for t in tokens
            )
            if coverage >= 0.5 and all(
                token in matched for token in tokens if token["key"]
            ):
                yield start, template_index, template.label, pytest.approx(coverage)


def test_scan_matches_brute_force(spark):
    rng = random.Random(0)

    def corrupt_template(template):
        return " ".join(
            token["word"] if rng.random() < 0.88 else "x" for token in template.words()
        )

    texts = [
        ". ".join(map(corrupt_template, rng.sample(TEMPLATES, 3))) for _ in range(60)
    ]
    docs_df = make_docs_df(spark, texts)
    idf = compute_word_idf(docs_df)
    rows = scan_licenses(docs_df).collect()
    assert idf["mozilla"] > idf["license"]
    assert sum(match.coverage < 1 for row in rows for match in row.matches) > 3
    for row in rows:
        assert list(map(tuple, row.matches)) == list(reference_matches(row.text, idf))


def test_requires_all_key_phrases_at_expected_offsets(spark):
    templates = [Template("own", "you may {copy this} if you {name us}")]
    texts = [
        "copy this when you name us",
        "you may copy this if you name",
        "copy this, name us",
    ]
    rows = index_by_doc_id(
        scan_licenses(make_docs_df(spark, texts), templates=templates, min_coverage=0.3)
    )
    assert [[match.start for match in rows[n].matches] for n in range(3)] == [
        [0],
        [],
        [],
    ]
    with pytest.raises(ValueError, match="no key phrase"):
        Template("own", "nothing is mandatory").words()


def test_report_matches_expected_values(spark, tmp_path):
    rows = index_by_doc_id(
        license_report(
            spark,
            write_documents_source(
                make_docs_df(spark, [*LICENSE_NOTICES, None]), tmp_path
            ),
        )
    )
    assert [tuple(rows[n])[1:] for n in range(6)] == [
        (8, 2, 0, 4, "mit", "mit", 1.0),
        (8, 2, 2, 5, "cc-by-nc", "cc-by-nc", 1.0),
        (10, 1, 0, 0, "apache-2", "apache-2", 1.0),
        (8, 0, None, None, "", "", 0.0),
        (50_012, 0, None, None, "", "gpl-3", 1.0),
        (0, 0, None, None, "", "", 0.0),
    ]


@pytest.mark.parametrize("realistic", [True, False])
def test_report_matches_reference_sql_and_uses_no_python_udfs(
    spark, medium_dir, tmp_path, realistic
):
    source_dir = (
        medium_dir
        if realistic
        else write_documents_source(
            make_docs_df(spark, LICENSE_NOTICES + EDGE_CASE_TEXTS), tmp_path
        )
    )
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").toArrow()
    columns, expected = run_packaged_sql("license_phrase_places", documents)
    report_df = license_report(spark, source_dir)
    assert_same_rows(map(tuple, report_df.select(columns).collect()), expected)
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_preserves_edge_case_rows(spark):
    docs_df = make_edge_case_df(spark)
    rows = scan_licenses(docs_df.selectExpr("*", "'old' AS matches")).collect()
    assert_rows_preserved(rows, docs_df)
    assert not any(row.matches for row in rows)
    assert scan_licenses(docs_df.limit(0)).collect() == []
