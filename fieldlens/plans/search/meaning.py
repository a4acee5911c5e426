"""Vector and semantic search, using precomputed embeddings or a model trained on the notes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlens.functions.text import tokens
from fieldlens.functions.vectors import is_valid_vector
from fieldlens.operators.embedding import TextEmbedding
from fieldlens.operators.joins import union_with_label
from fieldlens.operators.matrices import to_list_column
from fieldlens.operators.neighbors import nearest_neighbors
from fieldlens.operators.vector_index import MAX_CELLS, VectorIndex, exact_search
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.search.note_index import extract_redacted_terms
from fieldlens.sources.lake import Lake
from fieldlens.sources.schemas import EMBEDDING_SIZE
from fieldlens.sources.scratch import materialize, scratch_scope
from fieldlens.sources.tables import SourceReader

_HIT_COLUMNS = ("search_id", "hit_rank", "note_id", "cosine")


def vector_search(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Return each saved search's top ``k`` notes by exact cosine similarity of source vectors."""
    sources = SourceReader(spark, source_dir)
    notes = note_vectors(sources["note_vectors"])
    searches = _get_query_vectors(sources["saved_searches"])
    return exact_search(notes, searches, k).toDF(*_HIT_COLUMNS)


def vector_search_approx(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Run the saved searches against a persisted approximate nearest neighbour (ANN) index.

    Writes ``analytics.vector_index`` and ``analytics.vector_centroids``. A later search with the
    same ``output_dir`` reuses them unless the note vectors or ``k`` have changed.
    """
    sources = SourceReader(spark, source_dir)
    lake = Lake(spark, output_dir)
    fingerprint = f"{sources.location('note_vectors').fingerprint()}, top {k}"
    tables = (lake["analytics.vector_index"], lake["analytics.vector_centroids"])
    if any(table.mark("built_from") != fingerprint for table in tables):
        index = VectorIndex.build(note_vectors(sources["note_vectors"]), k)
        store_vector_index(index, lake, fingerprint)
    hits = open_vector_index(lake).search(
        _get_query_vectors(sources["saved_searches"]), k
    )
    return hits.toDF(*_HIT_COLUMNS)


def similar_notes_approx(
    spark: SparkSession, source_dir: str, k: int = 5, tolerance: float = 0.02
) -> DataFrame:
    """Find each note's approximate nearest neighbours, to see where else an issue came up.

    Nearly all hits have a cosine similarity within ``tolerance`` of the exact neighbour at the
    same rank.
    """
    vectors = note_vectors(SourceReader(spark, source_dir)["note_vectors"])
    neighbors = nearest_neighbors(vectors, k, tolerance)
    return neighbors.toDF("note_id", "hit_rank", "neighbor_id", "cosine")


def embed_notes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed redacted notes and queries as unit vectors in a shared space, with no external model.

    Returns ``kind`` (``note`` or ``search``), ``item_id`` and ``embedding``, which is null for a
    text with no in-vocabulary terms. See :func:`write_embeddings` for the output tables.
    """
    notes, searches = write_embeddings(
        Commercial(spark, source_dir), Lake(spark, output_dir)
    )
    embeddings_by_kind = {
        kind: df.select(col(f"{kind}_id").cast("string").alias("item_id"), "embedding")
        for kind, df in {"note": notes, "search": searches}.items()
    }
    return union_with_label("kind", embeddings_by_kind)


def semantic_search(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the ``k`` notes most similar to each query, using :func:`embed_notes` embeddings."""
    notes, searches = write_embeddings(
        Commercial(spark, source_dir), Lake(spark, output_dir)
    )
    return exact_search(note_vectors(notes), _get_query_vectors(searches), k).toDF(
        *_HIT_COLUMNS
    )


def write_embeddings(data: Commercial, lake: Lake) -> tuple[DataFrame, DataFrame]:
    """Write and return ``analytics.note_embeddings`` and ``analytics.search_embeddings``.

    The model goes to ``analytics.embedding_model``. While notes and master are unchanged, later
    calls reuse it and the notes' embeddings, and embed only the searches.
    """
    input_tables = ("field_notes", "hcp_master")
    fingerprints = [
        data.sources.location(table).fingerprint() for table in input_tables
    ]
    output_tables = "analytics.embedding_model", "analytics.note_embeddings"
    if lake[output_tables[0]].mark("built_from") != fingerprints:
        with scratch_scope(lake.spark):
            redacted = extract_redacted_terms(data["field_notes"], data.redactor)
            terms = materialize(redacted.select("note_id", "terms"))
            model = TextEmbedding.fit(terms, EMBEDDING_SIZE)
            output_dfs = model.to_table(lake.spark), model.transform(terms)
            lake.replace_all(
                dict(zip(output_tables, output_dfs)), built_from=fingerprints
            )
    model_df, note_embeddings = lake.read_together(*output_tables)
    searches = data["saved_searches"].select(
        "search_id", tokens("query_text").alias("terms")
    )
    search_embeddings = TextEmbedding.from_table(model_df).transform(searches)
    return note_embeddings, lake["analytics.search_embeddings"].replace(
        search_embeddings
    )


def store_vector_index(index: VectorIndex, lake: Lake, fingerprint: str) -> None:
    """Write the index range-partitioned by cell, so a search reads only the probed cells' files."""
    cells = {
        "cell": np.arange(len(index.centroids)),
        "centroid": to_list_column(index.centroids),
    }
    members = index.members.repartitionByRange("cell", "id").sortWithinPartitions(
        "cell"
    )
    centroids = lake.spark.createDataFrame(pa.table(cells)).coalesce(1)
    lake["analytics.vector_index"].replace(
        members, built_from=fingerprint, n_probes=index.n_probes
    )
    lake["analytics.vector_centroids"].replace(centroids, built_from=fingerprint)


def open_vector_index(lake: Lake) -> VectorIndex:
    """Load the persisted vector index."""
    index_table = lake["analytics.vector_index"]
    cells = lake["analytics.vector_centroids"].read().orderBy("cell").take(MAX_CELLS)
    centroids = np.array([cell.centroid for cell in cells])
    return VectorIndex(index_table.read(), centroids, index_table.mark("n_probes"))


def note_vectors(note_embeddings: DataFrame) -> DataFrame:
    """Return note embeddings as ``id`` and ``vector``, dropping invalid ones."""
    return _filter_valid_embeddings(note_embeddings, "note_id").toDF("id", "vector")


def _get_query_vectors(search_embeddings: DataFrame) -> DataFrame:
    return _filter_valid_embeddings(search_embeddings, "search_id").toDF(
        "query_id", "vector"
    )


def _filter_valid_embeddings(df: DataFrame, key_col: str) -> DataFrame:
    return df.filter(is_valid_vector(col("embedding"), EMBEDDING_SIZE)).select(
        key_col, "embedding"
    )
