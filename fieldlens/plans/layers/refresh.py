"""End-to-end pipeline from source files to application tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, now, split

from fieldlens.operators.profiling import count_rows
from fieldlens.plans.answers.briefs import build_briefs, store_briefs
from fieldlens.plans.commercial import AS_OF, DEFAULT_ROLE, Commercial
from fieldlens.plans.curation.star import write_star_schema
from fieldlens.plans.quality.scorecards import build_scorecard
from fieldlens.plans.search.note_index import index_notes, store_index
from fieldlens.sources.lake import Lake, Table
from fieldlens.sources.literals import single_row_df
from fieldlens.sources.schemas import CORE_TABLES
from fieldlens.sources.scratch import scratch_scope
from fieldlens.sources.tables import SourceReader

INPUT_TABLES = (*CORE_TABLES, "label_aliases")
STAR_TABLES = ("prescribers", "territories", "prescriptions", "notes")
REPORTED_TABLES = (
    *(f"raw.{table}" for table in CORE_TABLES),
    *(f"analytics.{table}" for table in STAR_TABLES),
    "quarantine.prescriptions",
    "quarantine.notes",
    "app.briefs",
)

log = logging.getLogger(__name__)


def load_raw_layer(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the five source tables unchanged into the ``raw`` layer, and return their row counts.

    A missing column or type mismatch fails the job before anything is written.
    """
    sources = SourceReader(spark, source_dir)
    sources.validate(*CORE_TABLES)
    stored = _write_raw(sources, Lake(spark, output_dir))
    return count_rows({table.upper(): stored[f"raw.{table}"] for table in CORE_TABLES})


def refresh_all_layers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    role: str = DEFAULT_ROLE,
) -> DataFrame:
    """Run the load, curate, index, brief and score stages, and return the stored row counts.

    Each stage reads the stored output of earlier stages. Completed stages are checkpointed in
    ``app.refresh_log``, and a restart with the same inputs and settings skips them.
    """
    sources = SourceReader(spark, source_dir)
    lake = Lake(spark, output_dir)
    sources.validate(*INPUT_TABLES)

    def read_raw_layer() -> Commercial:
        raw_tables = {table: lake[f"raw.{table}"].read() for table in CORE_TABLES}
        return Commercial(spark, source_dir, raw_tables)

    def run_index_stage() -> None:
        notes = lake["analytics.notes"].read()
        store_index(index_notes(notes, read_raw_layer().redactor, to_store=True), lake)

    def run_brief_stage() -> None:
        star_tables = (lake[f"analytics.{table}"].read() for table in STAR_TABLES)
        data = read_raw_layer()
        store_briefs(
            build_briefs(*star_tables, data.redactor, as_of, role),
            lake,
            data["hcp_master"],
        )

    stages = {
        "load": lambda: _write_raw(sources, lake),
        "curate": lambda: write_star_schema(read_raw_layer(), lake),
        "index": run_index_stage,
        "brief": run_brief_stage,
        "score": lambda: lake["app.quality_scorecard"].replace(
            build_scorecard(read_raw_layer())
        ),
    }
    fingerprints = [sources.location(table).fingerprint() for table in INPUT_TABLES]
    run_id = hashlib.sha256(repr((fingerprints, as_of, role)).encode()).hexdigest()[:16]
    _run_pending_stages(stages, run_id, lake["app.refresh_log"])

    name_parts = split("tbl", r"\.")
    counts = count_rows({table: lake[table].read() for table in REPORTED_TABLES})
    return counts.select(
        name_parts[0].alias("layer"), name_parts[1].alias("table_name"), "row_count"
    )


def _write_raw(sources: SourceReader, lake: Lake) -> dict[str, DataFrame]:
    lake.create_layers()
    return lake.replace_all({f"raw.{table}": sources[table] for table in CORE_TABLES})


def _run_pending_stages(
    stages: Mapping[str, Callable[[], object]], run_id: str, run_log: Table
) -> None:
    finished_stages = run_log.mark("finished") if run_log.mark("run") == run_id else []

    def record_event(event: str) -> None:
        event_df = single_row_df(run_log.location.spark, lit(run_id), lit(event), now())
        run_log.append(
            event_df.toDF("run", "event", "logged_at"),
            run=run_id,
            finished=finished_stages,
        )

    if not finished_stages:
        # Record the start before modifying any table, so an earlier run is not treated as complete.
        record_event("started")
    for stage, run_stage in stages.items():
        if stage in finished_stages:
            log.info("skipping %s, which run %s has finished", stage, run_id)
            continue
        with scratch_scope(run_log.location.spark):
            run_stage()
        finished_stages.append(stage)
        record_event(f"finished {stage}")
