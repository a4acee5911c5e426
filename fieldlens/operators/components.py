"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from fieldlens.operators.joins import lookup_join
from fieldlens.sources.scratch import materialize


def connected_components(
    edges_df: DataFrame, node_col: str, component_col: str
) -> DataFrame:
    """Map each node to its component's root (minimum node). Roots get no row of their own.

    ``edges_df`` has two columns, the endpoints of an undirected edge.
    """
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    return _contract_to_stars(_edges(oriented_df)).toDF(node_col, component_col)


def group_by_shared_values(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Group nodes that are transitively connected by shared non-null values.

    Returns each node with its ``component`` (the minimum node in it) and the component's ``size``.
    Nodes that share a value are linked to the minimum node with that value rather than pairwise,
    so a high-frequency value adds only one edge per node.
    """
    node_values_df = df.filter(col(value_col).isNotNull()).select(
        col(node_col).alias("high"), value_col
    )
    min_nodes_df = node_values_df.groupBy(value_col).agg(F.min("high").alias("low"))
    stars_df = _contract_to_stars(
        _edges(lookup_join(node_values_df, min_nodes_df, value_col, "inner"))
    )
    sizes_df = stars_df.groupBy("low").agg((count("*") + 1).alias("size"))
    members_df = lookup_join(stars_df, sizes_df, "low", "inner", "high").select(
        "high", "low", "size"
    )
    components_df = members_df.union(sizes_df.select("low", "low", "size")).toDF(
        node_col, "component", "size"
    )
    return (
        df.select(node_col)
        .distinct()
        .join(components_df, node_col, "left")
        .select(
            node_col,
            coalesce("component", node_col).alias("component"),
            coalesce("size", lit(1)).alias("size"),
        )
    )


def _contract_to_stars(edges_df: DataFrame) -> DataFrame:
    """Alternate large-star and small-star until every edge points to its component's minimum node.

    Each iteration roughly halves path lengths and is materialized to shared storage.
    """
    edges_df = materialize(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    parents_df = (
        edges_df.groupBy("high").agg(F.min("low").alias("parent")).toDF("low", "parent")
    )
    joined_df = lookup_join(edges_df, parents_df, "low", row_id="high")
    return joined_df.select("high", coalesce("parent", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    joined_df = lookup_join(edges_df, parents_df, "high", "inner", "low")
    return _edges(joined_df.select(child.alias("high"), col("parent").alias("low")))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()


def _edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.filter(col("high") != col("low")).select("high", "low").distinct()
