"""PII masking, redaction and pseudonymization jobs.

The role is supplied by the caller, so these jobs only control what their output contains. They do
not replace storage-level access control: anyone with access to the raw files can read everything.
"""

from __future__ import annotations

import logging
import os
import secrets
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit

from fieldlens.errors import PiiLeakError
from fieldlens.functions.measures import total
from fieldlens.functions.pii import has_email, has_titled_name, hmac_pseudonym
from fieldlens.operators.joins import lookup_join, union_by_name
from fieldlens.operators.masking import MaskingPolicy
from fieldlens.operators.profiling import count_rows, get_string_columns
from fieldlens.operators.sizing import spread
from fieldlens.plans.commercial import MASKING_POLICY, Commercial
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy

SECRET_ENV_VAR = "FIELDLENS_TOKEN_SECRET"

log = logging.getLogger(__name__)


def mask_columns(
    spark: SparkSession,
    source_dir: str,
    roles: Sequence[str] = ("steward", "manager", "analyst", "rep"),
    policy: MaskingPolicy = MASKING_POLICY,
) -> DataFrame:
    """Return each master row once per role, with the masking policy applied for that role."""
    role_views = Commercial(spark, source_dir)["hcp_master"].select(
        explode(lit(list(roles))).alias("viewer_role"),
        "hcp_id",
        "hcp_full_name",
        "email",
        "specialty",
        "territory_id",
    )
    return policy.apply(role_views, col("viewer_role"))


def redact_notes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redact emails, titled names and the prescriber's own names from the text of every note."""
    data = Commercial(spark, source_dir)
    return data.redactor.redact(data.notes, "note_id", "note_text").select(
        "note_id", col("note_text").alias("redacted_text"), "n_pattern", "n_known"
    )


@tidy
def publish_masked_layer(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish pseudonymized prescribers, prescriptions and notes with a token as the join key.

    Rows are checked for emails and titled names before anything is written to the ``masked`` layer.
    Returns each note with the specialty and prescription count for its token. ``secret`` defaults
    to the ``FIELDLENS_TOKEN_SECRET`` environment variable and is never stored.
    """
    data = Commercial(spark, source_dir)
    token = hmac_pseudonym(
        col("hcp_id"),
        secret or os.getenv(SECRET_ENV_VAR) or _generate_ephemeral_secret(),
    )
    notes = data.redactor.redact(data.notes, "note_id", "note_text").drop(
        "n_pattern", "n_known"
    )
    tables = {
        "masked.prescribers": data.profiles.drop(*MASKING_POLICY.columns),
        "masked.prescriptions": spread(data["prescriptions"], "prescription_id"),
        "masked.notes": materialize(notes),
    }
    assert_no_pii({name: df.drop("hcp_id") for name, df in tables.items()})
    stored = Lake(spark, output_dir).replace_all(
        {
            name: df.withColumn("hcp_token", token).drop("hcp_id")
            for name, df in tables.items()
        }
    )
    counts = stored["masked.prescriptions"].groupBy("hcp_token").count()
    token_summary = (
        union_by_name(
            [counts, stored["masked.prescribers"].select("hcp_token", "specialty")]
        )
        .groupBy("hcp_token")
        .agg(
            F.max("specialty").alias("specialty"),
            total("count").alias("n_prescriptions"),
        )
    )
    return (
        lookup_join(
            stored["masked.notes"], token_summary, "hcp_token", row_id="note_id"
        )
        .fillna(0, "n_prescriptions")
        .select("note_id", "hcp_token", "specialty", "n_prescriptions", "note_text")
    )


def assert_no_pii(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`PiiLeakError` if any string column contains an email or a titled name."""
    pii_rows = {}
    for name, df in tables.items():
        combined_text = concat_ws("\n", *get_string_columns(df))
        pii_rows[name] = df.filter(
            has_email(combined_text) | has_titled_name(combined_text)
        )
    counts = count_rows(pii_rows).take(len(pii_rows))
    violations = [
        f"{row_count} rows of {name}" for name, row_count in counts if row_count
    ]
    if violations:
        raise PiiLeakError(
            f"nothing was published: personal data remains in {', '.join(violations)}"
        )


@cache
def _generate_ephemeral_secret() -> str:
    log.warning(
        "%s is not set, so tokens will not match those of other runs", SECRET_ENV_VAR
    )
    return secrets.token_hex(32)
