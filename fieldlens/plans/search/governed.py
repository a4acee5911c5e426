"""Note search with row-level security enforced for each search's owner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    collect_set,
    sort_array,
)

from fieldlens.operators.joins import lookup_join
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.governance.access import coverage
from fieldlens.plans.search.keywords import (
    EXACT_FILTER_COLUMNS,
    load_or_build_index,
    is_in_date_range,
)
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy


@tidy
def governed_note_search(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Run each saved search, with its filters, over only the notes its owner can access.

    Access to a note is determined by its prescriber's territory. Grants and territories are read
    at query time, so changing either requires no reindexing. A search with no owner or no grant
    returns no hits. Writes ``app.search_hits`` and, for every search, ``app.search_audit``.
    """
    data = Commercial(spark, source_dir)
    saved_searches = data["saved_searches"].drop("embedding")
    searches_with_owner = saved_searches.join(
        data["search_owners"], "search_id", "left"
    )
    user_grants = (
        coverage(data)
        .groupBy("user_id")
        .agg(collect_set("territory_id").alias("granted"))
    )
    searches = materialize(
        lookup_join(searches_with_owner, user_grants, "user_id", "inner", "search_id")
    )
    hcp_territories = data.profiles.select("hcp_id", "territory_id")

    def with_territory(postings: DataFrame) -> DataFrame:
        return lookup_join(
            postings, hcp_territories, "hcp_id", "inner", "note_id", data["field_notes"]
        )

    predicate = is_in_date_range() & array_contains("granted", col("territory_id"))
    hits = load_or_build_index(spark, data, index_dir).search(
        searches,
        "search_id",
        "query_text",
        k,
        EXACT_FILTER_COLUMNS,
        predicate,
        with_territory,
    )
    results = materialize(
        searches_with_owner.select("search_id", "user_id").join(
            hits, "search_id", "left"
        )
    )
    note_ids = sort_array(collect_list("note_id")).alias("note_ids")
    hit_cols = ["search_id", "hit_rank", "user_id", "note_id", "score"]
    outputs = {
        "app.search_hits": results.dropna(subset="note_id").select(hit_cols),
        "app.search_audit": results.groupBy("search_id", "user_id").agg(note_ids),
    }
    return Lake(spark, output_dir).replace_all(outputs)["app.search_hits"]
