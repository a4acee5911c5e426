"""Count the distinct documents that mention any of an owner's values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    posexplode,
    sort_array,
    struct,
)

from fieldlens.operators.joins import lookup_join
from fieldlens.sources.scratch import materialize


def count_documents_per_owner(mentions: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``n_documents`` and ``last_day`` per ``owner``.

    ``mentions`` has distinct rows of ``document``, ``day`` and ``value``; ``owners`` has ``owner``
    and ``value``. A value can have many documents and many owners, so the many-to-many join is
    avoided. Instead, each document is counted under the first of its values that the owner has.
    Values are sorted by descending owner count, so widely shared values have few distinct prefixes
    of earlier values, and their documents are pre-aggregated before the join to owners.
    """
    owners = materialize(owners.select("owner", "value").distinct())
    owner_counts = owners.groupBy("value").count()
    sorted_by_owner_count = sort_array(
        collect_list(struct("count", "value")), asc=False
    )
    prefix_counts = materialize(
        lookup_join(mentions, owner_counts, "value", "inner", "document")
        .groupBy("document", "day")
        .agg(sorted_by_owner_count["value"].alias("values"))
        .select("day", "values", posexplode("values").alias("index", "value"))
        .groupBy("value", F.slice("values", 1, col("index")).alias("earlier"))
        .agg(count("*").alias("n"), F.max("day").alias("day"))
    )
    matched = lookup_join(owners, prefix_counts, "value", "inner", "owner")
    owned_values = owners.select(
        "owner", col("value").alias("other"), lit(True).alias("held")
    )
    return (
        lookup_join(
            matched.withColumn("other", explode_outer("earlier")),
            owned_values,
            ["owner", "other"],
        )
        .groupBy("owner", "value", "earlier", "n", "day")
        .agg(count("held").alias("n_earlier_held"))
        .filter(col("n_earlier_held") == 0)
        .groupBy("owner")
        .agg(F.sum("n").alias("n_documents"), F.max("day").alias("last_day"))
    )
