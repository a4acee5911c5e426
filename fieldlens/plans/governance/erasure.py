"""Cascade the erasure of a prescriber to every table that references them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    split,
    when,
    zip_with,
)

from fieldlens.errors import PiiLeakError
from fieldlens.functions.measures import or_zero
from fieldlens.functions.pii import IDENTIFIER_PATTERN, MASK
from fieldlens.functions.text import lower_trim
from fieldlens.operators.joins import (
    broadcast_if_small,
    flag_key_exists,
    lookup_join,
    union_by_name,
    union_with_label,
)
from fieldlens.operators.profiling import count_rows
from fieldlens.operators.rules import reconcile_row_counts
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.incremental.master_changes import prepare_upserts
from fieldlens.sources.lake import Lake
from fieldlens.sources.schemas import SCHEMAS, id_column
from fieldlens.sources.scratch import materialize, tidy

RETAINED_LAYER = "retained"
ERASURE_LOG_TABLE = "app.erasure_log"
# Action applied to an erased prescriber's rows. Unlinked rows get a null id but stay in totals.
ERASURE_ACTIONS = {
    "hcp_master": "deleted",
    "hcp_targeting": "deleted",
    "hcp_changes": "deleted",
    "field_notes": "deleted",
    "prescriptions": "unlinked",
    "rep_questions": "unlinked",
}


@tidy
def erase_prescribers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Erase prescribers whose latest valid change is a delete, and return a log of affected rows.

    Deletes their profiles, targeting, notes, note vectors and changes, except the delete records.
    Sets ``hcp_id`` to null on their prescriptions and questions. In the remaining notes, masks
    every email or titled name ever recorded for them, which also masks people with the same name.

    Writes the tables to the ``retained`` layer and the log, which has no free text, to
    ``app.erasure_log``. Nothing is published unless no erased id remains and the retained and
    deleted row counts reconcile. Source files and previously stored tables are not modified and
    must be removed by their owner.
    """
    data = Commercial(spark, source_dir)
    erased_ids = materialize(
        prepare_upserts(data["hcp_changes"])[0].filter("deleted").select("hcp_id")
    )
    flagged_tables = {
        table: _with_erasure_action(data[table], erased_ids, "hcp_id", table)
        for table in ERASURE_ACTIONS
    }
    deleted_note_ids = materialize(
        flagged_tables["field_notes"].dropna(subset="action").select("note_id")
    )
    flagged_tables["note_vectors"] = _with_erasure_action(
        data["note_vectors"], deleted_note_ids, "note_id", "field_notes"
    )
    flagged_tables["field_notes"] = _mask_identifiers(
        flagged_tables["field_notes"], _get_erased_identifiers(data, erased_ids)
    )

    affected_rows = {
        table: df.dropna(subset="action").select(
            col(id_column(table)).cast("string").alias("row_id"), "action", "n_replaced"
        )
        for table, df in flagged_tables.items()
    }
    affected_rows = materialize(union_with_label("table_name", affected_rows))
    erasure_log = affected_rows.groupBy("table_name", "row_id", "action").agg(
        F.count("*").alias("n_rows"), F.max("n_replaced").alias("n_replaced")
    )

    def validate_outputs(written: dict[str, DataFrame]) -> None:
        retained = {
            table: written[f"{RETAINED_LAYER}.{table}"] for table in flagged_tables
        }
        deleted = affected_rows.filter(col("action") == "deleted")
        assert_ids_erased(retained, erased_ids)
        reconcile_row_counts(
            {
                t: (data[t], [retained[t], deleted.filter(deleted.table_name == t)])
                for t in retained
            }
        )

    outputs = {
        f"{RETAINED_LAYER}.{table}": _select_retained_rows(df, table)
        for table, df in flagged_tables.items()
    }
    return Lake(spark, output_dir).replace_all(
        {**outputs, ERASURE_LOG_TABLE: erasure_log}, check=validate_outputs
    )[ERASURE_LOG_TABLE]


def assert_ids_erased(tables: dict[str, DataFrame], erased_ids: DataFrame) -> None:
    """Raise :class:`PiiLeakError` if an erased id appears anywhere other than a delete record."""
    remaining_ids = {
        table: tables[table].filter(_is_erasable(table)).select("hcp_id").distinct()
        for table in ERASURE_ACTIONS
    }
    leaked_ids = {
        t: ids.join(broadcast_if_small(erased_ids), "hcp_id")
        for t, ids in remaining_ids.items()
    }
    leaking_tables = [
        table for table, count in count_rows(leaked_ids).take(len(leaked_ids)) if count
    ]
    if leaking_tables:
        raise PiiLeakError(
            f"nothing was published: erased ids remain in {', '.join(leaking_tables)}"
        )


def _is_erasable(table: str) -> Column:
    """Match all rows except delete records, kept as tombstones so a prescriber cannot reappear."""
    return (
        ~col("change_type").eqNullSafe("delete")
        if table == "hcp_changes"
        else lit(True)
    )


def _with_erasure_action(
    df: DataFrame, erased_keys: DataFrame, join_key: str, policy_table: str
) -> DataFrame:
    action = when(
        col("_doomed") & _is_erasable(policy_table), ERASURE_ACTIONS[policy_table]
    )
    flagged = flag_key_exists(df, erased_keys, join_key, "_doomed")
    return flagged.withColumns({"action": action, "n_replaced": lit(0)})


def _get_erased_identifiers(data: Commercial, erased_ids: DataFrame) -> DataFrame:
    """Return all current and past names and emails of erased prescribers, normalized for matching."""
    all_records = union_by_name(data[table] for table in ("hcp_master", "hcp_changes"))
    erased_records = lookup_join(all_records, erased_ids, "hcp_id", "left_semi")
    identifier = explode(array(lower_trim("email"), lower_trim("hcp_full_name"))).alias(
        "identifier"
    )
    return materialize(erased_records.select(identifier).dropna().distinct())


def _mask_identifiers(notes: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Mask the identifiers in retained notes. The lookup shuffles only the regex matches."""
    matches = regexp_extract_all("note_text", lit(IDENTIFIER_PATTERN), 0)
    candidates = notes.filter(isnull("action")).select(
        "note_id", explode(matches).alias("match")
    )
    candidates = candidates.withColumn("identifier", lower("match"))
    hits = lookup_join(
        candidates, identifiers, "identifier", "left_semi", "note_id"
    ).groupBy("note_id")
    hits = hits.agg(
        collect_set("match").alias("hits"), F.count("*").cast("int").alias("n_hits")
    )

    def mask_segment(prefix: Column, match: Column) -> Column:
        return concat_ws(
            "", prefix, when(array_contains("hits", match), MASK).otherwise(match)
        )

    masked_text = array_join(
        zip_with(split("note_text", IDENTIFIER_PATTERN), matches, mask_segment), ""
    )
    has_hits = col("hits").isNotNull()
    return notes.join(
        broadcast_if_small(materialize(hits)), "note_id", "left"
    ).withColumns(
        {
            "note_text": when(has_hits, masked_text).otherwise(col("note_text")),
            "action": when(has_hits, "scrubbed").otherwise(col("action")),
            "n_replaced": or_zero("n_hits"),
        }
    )


def _select_retained_rows(flagged: DataFrame, table: str) -> DataFrame:
    retained = flagged.filter(~col("action").eqNullSafe("deleted"))
    if ERASURE_ACTIONS.get(table) == "unlinked":
        retained = retained.withColumn("hcp_id", when(isnull("action"), col("hcp_id")))
    return retained.select(*SCHEMAS[table])
