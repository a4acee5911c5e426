"""Jobs that generate dirty data at source scale or inject defects into the source data.

Generated tables are written to a separate lake in the ``synthetic`` subdirectory of the output,
so they can never overwrite real data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, lower, lpad

from fieldlens.functions.draws import UniformSampler
from fieldlens.operators.defects import (
    Defect,
    inject,
    rows_with_lowest_keys,
    randomize_spellings,
)
from fieldlens.operators.profiling import count_rows
from fieldlens.operators.ranking import add_row_numbers
from fieldlens.operators.survivorship import select_survivors
from fieldlens.plans.commercial import (
    AS_OF,
    HCP_ID,
    LABEL_COLUMNS,
    Commercial,
    profile_order,
)
from fieldlens.plans.synthetic.generators import TableGenerator, prescription_defects
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake, Table

SEED = 42
N_DUPLICATES = 500


def build_raw_layer(
    spark: SparkSession,
    source_dir: str | None = None,
    output_dir: str | None = None,
    n_prescribers: int | None = None,
    n_prescriptions: int | None = None,
    n_notes: int | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate and write all five dirty tables, and return their row counts.

    Omitted sizes default to the size of the corresponding table in ``source_dir``.
    """
    data = Commercial(spark, source_dir)
    if n_prescribers is None:
        n_prescribers = data.prescriber_ids.count()
    if n_prescriptions is None:
        n_prescriptions = data["prescriptions"].count()
    if n_notes is None:
        n_notes = data["field_notes"].count()
    generator = TableGenerator(spark, seed, as_of)
    lake = get_synthetic_lake(spark, output_dir)
    lake.create_layers()

    def write_master_and_notes() -> dict[str, DataFrame]:
        master = _store_with_duplicates(
            generator.prescribers(n_prescribers), lake["raw.hcp_master"]
        )
        hcp_number = HCP_ID.digits(col("hcp_id")).cast("bigint")
        hcps = select_survivors(master, "hcp_id", profile_order()).withColumn(
            "number", hcp_number
        )
        notes = lake["raw.field_notes"].replace(
            generator.notes(n_notes, hcps, n_prescribers)
        )
        return {"raw.hcp_master": master, "raw.field_notes": notes}

    def write_independent_tables() -> dict[str, DataFrame]:
        return lake.replace_all(
            {
                "raw.prescriptions": generator.prescriptions(
                    n_prescriptions, n_prescribers
                ),
                "raw.hcp_targeting": generator.targeting(n_prescribers),
                "raw.territory_performance": generator.territories(),
            }
        )

    hcp_dfs, other_dfs = run_concurrently(
        spark, write_master_and_notes, write_independent_tables
    )
    tables = hcp_dfs | other_dfs
    return count_rows(
        {name.removeprefix("raw.").upper(): df for name, df in tables.items()}
    )


def gen_prescribers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate a prescriber table with PII, null names, inconsistent labels and duplicates."""
    n_prescribers = Commercial(spark, source_dir).prescriber_ids.count()
    df = TableGenerator(spark, seed, as_of).prescribers(n_prescribers)
    return _store_with_duplicates(
        df, get_synthetic_lake(spark, output_dir)["raw.hcp_master"]
    )


def gen_targeting(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate a second prescriber source with inconsistent priorities and conflicting tiers."""
    n_prescribers = Commercial(spark, source_dir).prescriber_ids.count()
    df = TableGenerator(spark, seed, AS_OF).targeting(n_prescribers)
    return get_synthetic_lake(spark, output_dir)["raw.hcp_targeting"].replace(df)


def gen_prescriptions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate prescriptions with null and orphaned prescriber IDs and negative quantities."""
    data = Commercial(spark, source_dir)
    row_counts = run_concurrently(
        spark, data["prescriptions"].count, data.prescriber_ids.count
    )
    df = TableGenerator(spark, seed, as_of).prescriptions(*row_counts)
    return get_synthetic_lake(spark, output_dir)["raw.prescriptions"].replace(df)


def gen_notes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Generate templated field notes that mention prescribers from the source master by name."""
    data = Commercial(spark, source_dir)
    n_notes, n_hcps = run_concurrently(
        spark, data["field_notes"].count, data.prescriber_ids.count
    )
    profiles = data.profiles.select("hcp_id", "hcp_full_name", "specialty")
    hcps = add_row_numbers(profiles, [], ["hcp_id"], "place").withColumn(
        "number", col("place") - 1
    )
    df = TableGenerator(spark, seed, as_of).notes(n_notes, hcps, n_hcps)
    return get_synthetic_lake(spark, output_dir)["raw.field_notes"].replace(df)


def append_duplicate_prescribers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    n: int = N_DUPLICATES,
) -> DataFrame:
    """Write a copy of the master and append duplicates of the rows with the ``n`` lowest IDs."""
    table = get_synthetic_lake(spark, output_dir)["raw.hcp_master_with_copies"]
    return _store_with_duplicates(Commercial(spark, source_dir)["hcp_master"], table, n)


def inject_defects(spark: SparkSession, source_dir: str, seed: int = SEED) -> DataFrame:
    """Inject nulls, orphan keys, negative quantities and case drift into the source prescriptions.

    A flag column per defect marks the affected rows, as ground truth for testing quality rules.
    """
    data = Commercial(spark, source_dir)
    sampler = UniformSampler(seed, "defects", col("prescription_id"))
    # Pad the digits to the full length of the longest real ID so an orphan ID can never match one.
    max_id_length = data["hcp_master"].agg(F.max(length("hcp_id"))).scalar()
    digits = sampler.integer("stranger", 0, 10**HCP_ID.width - 1).cast("string")
    orphan_id = HCP_ID.of(lpad(digits, greatest(max_id_length, lit(HCP_ID.width)), "9"))
    case_drift = Defect("drifted", "product", 0.2, lower("product"))
    df = data["prescriptions"].select(
        "prescription_id", "hcp_id", "product", "quantity"
    )
    return inject(df, [*prescription_defects(sampler, orphan_id), case_drift], sampler)


def inject_label_drift(
    spark: SparkSession, source_dir: str, seed: int = SEED
) -> DataFrame:
    """Replace each profile's country and tier with a randomly sampled known alias.

    The canonical values are unchanged, so jobs that normalize labels must return the same result.
    """
    data = Commercial(spark, source_dir)
    sampler = UniformSampler(seed, "drift", col("hcp_id"))
    profiles = data.profiles
    for column, kind in LABEL_COLUMNS["hcp_master"].items():
        profiles = randomize_spellings(profiles, column, kind, data.labels, sampler)
    return profiles


def get_synthetic_lake(spark: SparkSession, output_dir: str | None = None) -> Lake:
    """Return the lake that holds the generated tables under ``output_dir``."""
    return Lake(spark, (Lake(spark, output_dir).root / "synthetic").path)


def _store_with_duplicates(
    df: DataFrame, table: Table, n: int = N_DUPLICATES
) -> DataFrame:
    table.append(rows_with_lowest_keys(table.replace(df), "hcp_id", n))
    return table.read()
