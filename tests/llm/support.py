"""Test helpers and small synthetic corpora."""

import random
from importlib.resources import files

import duckdb

# Common failure cases: null, blank, no words, non-Latin, control characters and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!… 🙂",
    "12 345",
    "x",
    "İSTANBUL ΣΟΦΟΣ Straße K é 日本語 𝔘𝔫𝔦 end",
    "nul\x00byte\x1cand\x85more",
    "y" * 3_000,
    "long text of the same few words " * 8_000,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "key",
    "draw",
    "digest",
    "rate",
    "weight",
    "_piece",
    "_place",
    "a.b",
)


def make_docs_df(spark, texts, **extra_columns):
    """Create a documents DataFrame with IDs from 0 and any extra string columns given as lists."""
    rows = list(zip(range(len(texts)), texts, *extra_columns.values()))
    columns = [
        "doc_id long",
        "text string",
        *(f"{name} string" for name in extra_columns),
    ]
    return spark.createDataFrame(rows, ", ".join(columns)).coalesce(2)


def make_edge_case_df(spark):
    """Create edge-case documents with a duplicate row, a null ID and conflicting column names."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, EDGE_CASE_TEXTS[5]),
        (None, "a text without an id"),
    ]
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    full_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return spark.createDataFrame(
        full_rows, f"doc_id long, text string, {extra_schema}"
    ).coalesce(2)


def assert_rows_preserved(result_rows, docs_df):
    """Assert that ``result_rows`` has exactly the rows of ``docs_df``, ignoring added columns."""
    actual = [tuple(row[name] for name in docs_df.columns) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(map(tuple, docs_df.collect()), key=repr)


def index_by_doc_id(rows):
    return {
        row.doc_id: row for row in (rows if isinstance(rows, list) else rows.collect())
    }


def generate_text(
    seed, n_words, syllables="ba ke li mo nu ra se ti vo zu", common="the of and to in"
):
    """Generate random text that mixes pseudo-words with common words."""
    rng, syllables, common = random.Random(seed), syllables.split(), common.split()
    return " ".join(
        (
            rng.choice(common)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    )


def reference_connected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component, using naive label propagation."""
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def write_documents_source(docs_df, source_dir):
    """Write ``docs_df`` as the documents table in ``source_dir`` and return the directory path."""
    docs_df.write.parquet(f"{source_dir}/documents.parquet")
    return str(source_dir)


def run_packaged_sql(name, documents):
    """Run a packaged SQL query on an Arrow table in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        result = connection.sql(
            (files("fieldlens.llm") / f"{name}.sql").read_text("utf-8")
        )
        return result.columns, result.fetchall()
