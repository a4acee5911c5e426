"""Generate a complete synthetic source directory, so that every job can run without real data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    date_add,
    explode,
    get,
    lit,
    make_dt_interval,
    when,
    xxhash64,
)

from fieldlens.functions.draws import UniformSampler
from fieldlens.functions.templates import render_selected_template
from fieldlens.functions.text import tokens
from fieldlens.operators.defects import rows_with_lowest_keys
from fieldlens.operators.embedding import TextEmbedding
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.phrases import matched_concepts
from fieldlens.operators.profiling import count_rows
from fieldlens.plans.commercial import AS_OF, HCP_ID, Commercial
from fieldlens.plans.search.note_index import extract_redacted_terms
from fieldlens.plans.synthetic import vocabulary as words
from fieldlens.plans.synthetic.generators import (
    N_TERRITORIES,
    TERRITORY_ID,
    TableGenerator,
)
from fieldlens.plans.synthetic.jobs import N_DUPLICATES, SEED
from fieldlens.session import run_concurrently
from fieldlens.sources.schemas import EMBEDDING_SIZE, SCHEMAS, schema_ddl
from fieldlens.sources.scratch import materialize

N_USERS = 400
N_SEARCHES = 50


def write_demo_sources(
    spark: SparkSession,
    source_dir: str,
    n_prescribers: int = 5_000,
    n_prescriptions: int = 300_000,
    n_notes: int = 10_000,
    n_questions: int = 2_000,
    seed: int = SEED,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write synthetic versions of all source tables to a new directory and return row counts.

    Existing tables are never overwritten; the job fails instead.
    """
    data = Commercial(spark, source_dir)
    generator = TableGenerator(spark, seed, as_of)

    def write_tables(**tables: DataFrame) -> None:
        writers = {name: df.select(*SCHEMAS[name]).write for name, df in tables.items()}
        paths = {name: data.sources.location(name).path for name in tables}
        run_concurrently(
            spark, *(partial(writers[name].parquet, paths[name]) for name in tables)
        )

    master = generator.prescribers(n_prescribers)
    numbered_prescribers = master.withColumn(
        "number", HCP_ID.digits(col("hcp_id")).cast("bigint")
    )
    prescriptions = generator.prescriptions(n_prescriptions, n_prescribers)
    notes = generator.notes(n_notes, numbered_prescribers, n_prescribers)
    write_tables(
        hcp_master=master.union(rows_with_lowest_keys(master, "hcp_id", N_DUPLICATES)),
        hcp_targeting=generator.targeting(n_prescribers),
        territory_performance=generator.territories(),
        prescriptions=_with_arrival_time(
            prescriptions, "prescription_id", "prescription_date", seed
        ),
        field_notes=_with_arrival_time(notes, "note_id", "note_date", seed),
        hcp_changes=_generate_changes(generator, n_prescribers),
        rep_questions=_generate_questions(generator, n_questions, n_prescribers),
        user_grants=_generate_access_grants(generator),
        search_owners=_generate_search_owners(generator),
        label_aliases=spark.createDataFrame(
            words.aliases(), schema_ddl("label_aliases")
        ).coalesce(1),
        glossary=spark.createDataFrame(
            words.glossary(), schema_ddl("glossary")
        ).coalesce(1),
    )
    terms = materialize(extract_redacted_terms(data["field_notes"], data.redactor))
    model = TextEmbedding.fit(terms, EMBEDDING_SIZE)
    write_tables(
        note_vectors=model.transform(terms),
        saved_searches=model.transform(_generate_searches(generator)),
    )
    write_tables(search_judgments=_generate_relevance_judgments(data))
    return count_rows({table: data[table] for table in SCHEMAS})


def _with_arrival_time(
    df: DataFrame, key_col: str, date_col: str, seed: int
) -> DataFrame:
    """Add ``received_at``: within two days for most rows, and up to four months late for a few."""
    sampler = UniformSampler(seed, "arrivals", col(key_col))
    delay_days = when(
        sampler.chance("late", 0.04), sampler.integer("weeks", 3, 120)
    ).otherwise(1)
    return df.withColumn(
        "received_at",
        _random_time_on_day(date_add(date_col, delay_days.cast("int")), sampler),
    )


def _random_time_on_day(day: Column, sampler: UniformSampler) -> Column:
    return day.cast("timestamp_ntz") + make_dt_interval(
        secs=sampler.integer("time", 0, 86_399)
    )


def _generate_changes(generator: TableGenerator, n_prescribers: int) -> DataFrame:
    """Generate CDC upserts for existing prescribers and 10% as many new ones, and a few deletes."""
    sampler = UniformSampler(generator.seed, "changes", col("change_id"))
    profiles = replace(generator, seed=generator.seed + 1).prescribers(
        n_prescribers // 2
    )
    changes = profiles.withColumn(
        "change_id", HCP_ID.digits(col("hcp_id")).cast("bigint")
    )
    columns = {
        "hcp_id": HCP_ID.of(sampler.integer("prescriber", 0, n_prescribers * 11 // 10)),
        "change_type": when(sampler.chance("delete", 0.05), "delete").otherwise(
            "upsert"
        ),
        "changed_at": _random_time_on_day(
            sampler.day_before("day", generator.as_of, 90), sampler
        ),
    }
    return _with_arrival_time(
        changes.withColumns(columns), "change_id", "changed_at", generator.seed
    )


def _generate_questions(
    generator: TableGenerator, n_rows: int, n_prescribers: int
) -> DataFrame:
    sampler = generator.draws("questions")
    template_index = sampler.integer("wording", 0, len(words.QUESTIONS) - 1)
    context_hcp_id = HCP_ID.of(
        sampler.integer("prescriber", 0, max(n_prescribers - 1, 0))
    )
    return _with_random_subjects(generator.numbers(n_rows), sampler).select(
        col("id").alias("question_id"),
        sampler.integer("user", 0, N_USERS - 1).alias("user_id"),
        when(sampler.chance("on screen", 0.75), context_hcp_id).alias("hcp_id"),
        _random_time_on_day(
            sampler.day_before("day", generator.as_of, 180), sampler
        ).alias("asked_at"),
        render_selected_template(list(words.QUESTIONS), template_index).alias(
            "question_text"
        ),
        get(lit(list(words.QUESTIONS.values())), template_index.cast("int")).alias(
            "expected_tool"
        ),
    )


def _generate_searches(generator: TableGenerator) -> DataFrame:
    sampler = generator.draws("searches")
    null_literal = lit(None)
    query_text = concat_ws(" ", "product", "topic")
    return _with_random_subjects(generator.numbers(N_SEARCHES), sampler).select(
        col("id").alias("search_id"),
        query_text.alias("query_text"),
        null_literal.cast("string").alias("hcp_id"),
        when(
            sampler.chance("by type", 0.3), sampler.pick("type", words.NOTE_TYPES)
        ).alias("doc_type"),
        when(sampler.chance("by region", 0.3), col("region")).alias("region"),
        sampler.day_before("from", generator.as_of, 540).alias("date_from"),
        null_literal.cast("date").alias("date_to"),
        tokens(query_text).alias("terms"),
    )


def _generate_search_owners(generator: TableGenerator) -> DataFrame:
    owner_id = (
        generator.draws("owners").integer("user", 0, N_USERS - 1).alias("user_id")
    )
    return generator.numbers(N_SEARCHES).select(col("id").alias("search_id"), owner_id)


def _generate_relevance_judgments(data: Commercial) -> DataFrame:
    """Grade a note 1 if it matches a search's theme, or 3 if it also matches the product."""

    def extract_concepts(table: str, key_col: str, text_col: str) -> DataFrame:
        matched = data.glossary.with_matches(data[table], key_col, tokens(text_col))
        theme = explode(matched_concepts("theme")).alias("theme")
        return matched.select(
            key_col, theme, matched_concepts("product").alias(f"{table}_products")
        )

    searches = extract_concepts("saved_searches", "search_id", "query_text")
    pairs = lookup_join(
        extract_concepts("field_notes", "note_id", "note_text"),
        searches,
        "theme",
        "inner",
    )
    same_product = arrays_overlap("field_notes_products", "saved_searches_products")
    grade = when(same_product, 3).otherwise(1)
    return pairs.withColumns(
        {"judgment_id": xxhash64("search_id", "note_id"), "grade": grade}
    )


def _generate_access_grants(generator: TableGenerator) -> DataFrame:
    """Grant each rep access to one territory, and every other user access to one region."""
    sampler = generator.draws("grants")
    role = sampler.pick("role", ("rep",) * 7 + ("manager", "analyst", "steward"))
    territory_id = TERRITORY_ID.of(sampler.integer("territory", 1, N_TERRITORIES))
    return generator.numbers(N_USERS).select(
        col("id").alias("user_id"),
        role.alias("user_role"),
        when(role != "rep", sampler.pick("region", words.REGIONS)).alias("region"),
        when(role == "rep", territory_id).alias("territory_id"),
    )


def _with_random_subjects(df: DataFrame, sampler: UniformSampler) -> DataFrame:
    choices_by_column = {
        "product": words.DISCUSSED_PRODUCTS,
        "topic": [theme.phrase for theme in words.THEMES],
        "region": words.REGIONS,
    }
    return df.withColumns(
        {name: sampler.pick(name, values) for name, values in choices_by_column.items()}
    )
