"""Structured Streaming jobs that ingest Parquet files as they arrive in a directory.

Without ``target_lag``, a job processes all available files, stops and returns its table. With a
value such as ``"5 minutes"``, it polls for new files at that interval until its query is stopped.
In both modes it resumes from its checkpoint when given the same ``output_dir``. There is no
watermark, so late data is never dropped.
"""

from fieldlens.streaming.master import stream_master_upsert
from fieldlens.streaming.note_index import stream_note_index
from fieldlens.streaming.prescriptions import (
    stream_curate_prescriptions,
    stream_prescriber_trends,
    stream_quality_alerts,
)

__all__ = [
    "stream_curate_prescriptions",
    "stream_master_upsert",
    "stream_note_index",
    "stream_prescriber_trends",
    "stream_quality_alerts",
]
