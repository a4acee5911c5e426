"""Tests for the corpus pipeline stages, using synthetic texts and made-up insults."""

from collections import Counter

import pytest

import corpus_pipeline
from fieldlens.llm.pieces import decode_pieces, load_vocabulary
from fieldlens.sources.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMNS, generate_text, write_documents_source

SYLLABLES = {"aa": "ba ke li mo nu ra se ti", "bb": "zyx qwy jyw xyq wyz"}
EXTRA_COLUMNS = (
    *CONFLICTING_COLUMNS,
    "score",
    "lang_pred",
    "fingerprint",
    "size",
    "copies",
)
CLEAN_DOC_IDS = {n for n in range(150) if n % 7}
TOXIC_DOC_IDS = set(range(150)) - CLEAN_DOC_IDS
LETTERLESS = {200, 201, 202}
COPIES = {300, 301}
LONG = 400


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    def make_document(doc_id, n_words=60):
        lang = "aa" if doc_id % 3 else "bb"
        insults = " grobnik snarfle" * (doc_id in TOXIC_DOC_IDS)
        return (
            doc_id,
            generate_text(doc_id, n_words, SYLLABLES[lang]) + insults,
            lang,
            f"s{doc_id % 2}",
        )

    rows = [
        *map(make_document, range(150)),
        make_document(2),
        (*make_document(LONG, 7_000)[:2], None, None),
    ]
    rows += [(n, text, "aa", "s0") for n, text in zip(LETTERLESS, (None, "", "12 34"))]
    rows += [(n, *make_document(1)[1:]) for n in COPIES]
    schema = ", ".join(
        f"`{name}` string" for name in ("text", "lang", "source", *EXTRA_COLUMNS)
    )
    docs = spark.createDataFrame(
        [(*row, *EXTRA_COLUMNS) for row in rows], f"doc_id long, {schema}"
    )
    corpus_dir = write_documents_source(
        docs.coalesce(1), tmp_path_factory.mktemp("corpus")
    )
    labels = spark.createDataFrame(
        [(n, int(n in TOXIC_DOC_IDS)) for n in range(110)], ["doc_id", "toxic"]
    )
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    return corpus_dir


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, source_dir):
    results = [spark.read.parquet(f"{source_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], source_dir)))
    input_rows, *stage_rows = (docs.collect() for docs in results[:-1])
    assert all(docs.dtypes == results[0].dtypes for docs in results[:-1])
    assert all(set(rows) <= set(input_rows) for rows in stage_rows)

    known_language, non_toxic, deduplicated, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )
    assert known_language == Counter([*CLEAN_DOC_IDS, *TOXIC_DOC_IDS, *COPIES, LONG, 2])
    assert non_toxic == Counter([*CLEAN_DOC_IDS, *COPIES, LONG, 2])
    assert deduplicated == Counter([*CLEAN_DOC_IDS, LONG])
    assert set(mixed) < set(deduplicated) and max(mixed.values()) == 2 and LONG in mixed
    decoded = (
        decode_pieces(results[-1], load_vocabulary())
        .select("doc_id", "decoded")
        .collect()
    )
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, row.text) for row in stage_rows[-1]
    )


def test_empty_input_returns_no_rows(spark, source_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{source_dir}/{table}").limit(0).write.parquet(
            f"{tmp_path}/{table}"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.collect() == []
