"""Registry of all jobs by name, for the CLI and any other code that lists them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldlens import streaming
from fieldlens.plans import (
    answers,
    curation,
    governance,
    incremental,
    layers,
    metrics,
    notes,
    quality,
    search,
    segments,
    synthetic,
)

JOB_MODULES = (
    layers,
    answers,
    metrics,
    search,
    notes,
    quality,
    curation,
    governance,
    segments,
    incremental,
    streaming,
    synthetic,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
