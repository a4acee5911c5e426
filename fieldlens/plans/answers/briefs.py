"""Pre-call briefs for sales reps. Redaction runs only on the notes included in the output."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    lower,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldlens.functions.dates import in_last_days, window_start
from fieldlens.functions.text import token_set
from fieldlens.operators.joins import lookup_join, prefilter_by_keys
from fieldlens.operators.ranking import top_k
from fieldlens.operators.redaction import Redactor
from fieldlens.operators.semantic import Between, request_json
from fieldlens.operators.sizing import input_bytes, collect_if_small
from fieldlens.operators.survivorship import select_survivors
from fieldlens.operators.trends import trend
from fieldlens.plans.commercial import (
    AS_OF,
    DEFAULT_ROLE,
    MASKING_POLICY,
    TREND_DAYS,
    Commercial,
    newest_first,
    profile_order,
    volume_windows,
)
from fieldlens.plans.governance.access import filter_visible_rows
from fieldlens.plans.notes.reading import get_latest_notes
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize

_MASTER_BYTES_PER_BUCKET = 32 * 1024 * 1024
_MAX_BUCKETS = 16_384
_MAX_LISTED_PRODUCTS = 1_000


def declining_prescribers_with_notes(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    tier: str = "Tier 1",
    region: str = "Nordics",
    n_notes: int = 3,
    role: str = DEFAULT_ROLE,
    min_drop: float = 0.0,
    min_prescriptions: int = 1,
    user_id: int | None = None,
) -> DataFrame:
    """Return prescribers in a tier and region with declining volume, and their latest notes.

    The region comes from the prescriber's territory. To filter out noise, set ``min_drop`` (the
    minimum fractional decline) and ``min_prescriptions`` (the minimum count in the prior window).
    A prescriber without notes has one row with null note columns. If ``user_id`` is given, only
    prescribers covered by that user's access grants are returned.
    """
    data = Commercial(spark, source_dir)
    declining = (
        volume_windows(as_of)
        .compare(data.dispensed, ["hcp_id"])
        .filter((col("trend") == "down") & (col("change_ratio") <= -min_drop))
        .filter(col("prior_rows") >= min_prescriptions)
    )
    territories = data.territories.filter(col("region") == region).select(
        "territory_id"
    )
    in_tier = data.prescribers.filter(col("tier") == tier)
    if user_id is not None:
        in_tier = filter_visible_rows(data, in_tier, user_id)
    in_region = lookup_join(in_tier, territories, "territory_id", "left_semi", "hcp_id")
    cohort_cols = ["hcp_id", "tier", "territory_id", "prior_qty", "recent_qty"]
    cohort = materialize(in_region.join(declining, "hcp_id").select(cohort_cols))

    # Prefilter so that only the cohort's notes and names are ranked, shuffled and redacted.
    notes, master = (
        prefilter_by_keys(t, cohort, "hcp_id")
        for t in (data.usable_notes, data["hcp_master"])
    )
    names = select_survivors(master, "hcp_id", profile_order()).select(
        "hcp_id", "hcp_full_name"
    )
    with_notes = cohort.join(names, "hcp_id").join(
        get_latest_notes(notes, as_of, n_notes), "hcp_id", "left"
    )
    redactor = Redactor(master, "hcp_id", "hcp_full_name")
    return redactor.redact(with_notes, "note_id", "note_text", skewed=False).select(
        "hcp_id",
        MASKING_POLICY.view("hcp_full_name", role).alias("hcp_name"),
        "tier",
        "territory_id",
        "prior_qty",
        "recent_qty",
        "note_rank",
        "note_id",
        "note_date",
        col("note_text").alias("quote"),
    )


def pre_call_brief(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    role: str = DEFAULT_ROLE,
) -> DataFrame:
    """Write one masked brief per prescriber: tier, volume, trend, territory and the latest note.

    Writes ``app.briefs``; :func:`find_brief` looks up a single brief without a full table scan.
    """
    data = Commercial(spark, source_dir)
    briefs = build_briefs(
        data.prescribers,
        data.territories,
        data.dispensed,
        data.usable_notes,
        data.redactor,
        as_of,
        role,
    )
    return store_briefs(briefs, Lake(spark, output_dir), data["hcp_master"])


def store_briefs(briefs: DataFrame, lake: Lake, master: DataFrame) -> DataFrame:
    """Write briefs hash-partitioned by ``hcp_id``, scaling the bucket count to the master table."""
    n_buckets = (
        min(math.ceil(input_bytes(master) / _MASTER_BYTES_PER_BUCKET), _MAX_BUCKETS)
        or 1
    )
    bucketed = briefs.withColumn("bucket", _hash_bucket(col("hcp_id"), n_buckets))
    return (
        lake["app.briefs"]
        .replace(bucketed, "bucket", n_buckets=n_buckets)
        .drop("bucket")
    )


def find_brief(lake: Lake, hcp_id: str) -> DataFrame:
    """Return a prescriber's stored brief, scanning only its hash bucket."""
    briefs = lake["app.briefs"]
    in_bucket = col("bucket") == _hash_bucket(lit(hcp_id), briefs.mark("n_buckets"))
    return briefs.read().filter(in_bucket & (col("hcp_id") == hcp_id)).drop("bucket")


def build_briefs(
    prescribers: DataFrame,
    territories: DataFrame,
    prescriptions: DataFrame,
    notes: DataFrame,
    redactor: Redactor,
    as_of: date,
    role: str,
) -> DataFrame:
    """Build briefs from curated tables, pre-aggregating both fact tables by prescriber."""
    volumes = volume_windows(as_of).compare(prescriptions, ["hcp_id"])
    latest = F.max(struct("note_date", "note_id", "note_text")).alias("latest")
    note_summary = (
        notes.filter(col("note_date") <= as_of)
        .groupBy("hcp_id")
        .agg(count("*").alias("n_notes"), latest)
        .select("hcp_id", "n_notes", "latest.*")
    )
    briefs = (
        lookup_join(prescribers, territories, "territory_id", row_id="hcp_id")
        .join(volumes, "hcp_id", "left")
        .join(note_summary, "hcp_id", "left")
        .fillna(0, ["prior_qty", "recent_qty", "n_notes"])
    )
    return redactor.redact(briefs, "note_id", "note_text", skewed=False).select(
        "hcp_id",
        MASKING_POLICY.view("hcp_full_name", role).alias("hcp_name"),
        "tier",
        "territory_id",
        "market_penetration",
        "prior_qty",
        "recent_qty",
        trend().alias("trend"),
        "n_notes",
        "note_id",
        col("note_text").alias("quote"),
    )


def answer_evidence(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    days: int = TREND_DAYS,
    n_notes: int = 3,
) -> DataFrame:
    """Return recent volume per prescriber and product, with supporting evidence for each total.

    ``request`` can be rerun with ``metric_query``. The cited notes and their redacted text
    are written to ``app.answer_evidence``.
    """
    data = Commercial(spark, source_dir)
    keys = ["hcp_id", "product"]
    recent = data.dispensed.filter(in_last_days("prescription_date", as_of, days))
    volumes = (
        data.with_canonical_product(recent)
        .groupBy(keys)
        .agg(F.sum("quantity").alias("volume"), count("*").alias("n_source_rows"))
    )
    volumes = materialize(data.of_known_prescribers(volumes.dropna(subset="product")))

    cited_notes = top_k(
        _product_mentions(data, as_of), keys, newest_first(), n_notes, "note_rank"
    )
    cited_notes = cited_notes.join(volumes, keys, "left_semi")
    quotes = data.redactor.redact(
        cited_notes, "note_id", "note_text", skewed=False
    ).select(
        *keys, "note_rank", "note_id", "note_date", col("note_text").alias("quote")
    )
    evidence = Lake(spark, output_dir)["app.answer_evidence"].replace(quotes)

    ranked_ids = sort_array(collect_list(struct("note_rank", "note_id")))["note_id"]
    citations = evidence.groupBy(keys).agg(
        array_join(ranked_ids, ",").alias("note_ids")
    )
    period = Between(window_start(as_of, days), as_of)
    filters = {"hcp_id": col("hcp_id"), "product": col("product"), "date": period}
    return volumes.join(citations, keys, "left").select(
        *volumes.columns,
        coalesce("note_ids", lit("")).alias("note_ids"),
        when(isnull("note_ids"), "metrics").otherwise("both").alias("tool"),
        request_json(["volume"], filters).alias("request"),
    )


def _hash_bucket(hcp_id: Column, n_buckets: int) -> Column:
    return pmod(xxhash64(hcp_id), lit(n_buckets)).cast("int")


def _product_mentions(data: Commercial, as_of: date) -> DataFrame:
    """Return one row per note up to ``as_of`` and canonical product found in its tokens."""
    products = data.labels.canonical_values("product").withColumn(
        "word", lower("product")
    )
    notes = data.notes.filter(col("hcp_id").isNotNull() & (col("note_date") <= as_of))
    words = token_set("note_text")
    product_rows = collect_if_small(products, _MAX_LISTED_PRODUCTS)
    if product_rows is not None:
        # Drop non-product tokens before exploding to avoid copying the note text for each one.
        words = F.filter(
            words, lambda word: word.isin([product.word for product in product_rows])
        )
    mentions = notes.withColumn("word", explode(words))
    return lookup_join(mentions, products, "word", "inner", "note_id")
