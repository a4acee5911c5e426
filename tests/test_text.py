"""Test text expressions and operators against plain Python. All names and addresses are fictional."""

import hashlib
import hmac
import random
import time
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, explode, sort_array

from fieldlens.functions import pii, text
from fieldlens.operators.labels import LabelNormalizer
from fieldlens.operators.phrases import Glossary
from fieldlens.operators.redaction import Redactor, OwnerWordLookup
from fieldlens.plans.commercial import HCP_ID, Commercial
from tests.support import collect_sorted_tuples

REFERENCE_IDENTIFIER_PATTERN = (
    r"[A-Za-z0-9._+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]|Dr\.( \p{Lu}[\p{L}-]*){1,2}"
)


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame(list(enumerate(values)), "place int, value string")
    return [
        row[0] for row in df.orderBy("place").select(expression(col("value"))).collect()
    ]


def test_tokens_are_runs_of_letters_and_digits(spark):
    samples = ["Nørre-BY, 12x² 🙂𠮷田", "İz ΟΔΟΣ.Α", "", None]
    assert evaluate_expression(spark, text.tokens, samples) == [
        ["nørre", "by", "12x", "𠮷田"],
        ["İz".lower(), "οδος", "α"],
        [],
        [],
    ]


def test_term_counts_match_python_counter(spark):
    rng = random.Random(1)
    samples = [" ".join(rng.choices("abcde", k=size)) for size in (0, 1, 2, 7, 5000)]
    term_counts = evaluate_expression(
        spark, lambda value: text.term_counts(text.tokens(value)), samples
    )
    assert [dict(counts) for counts in term_counts] == [
        Counter(sample.split()) for sample in samples
    ]


@pytest.mark.parametrize("repeats", [1, 256, 50_000])
def test_sentences_have_correct_start_offsets(spark, repeats):
    sample = "🙂 One.  Two?!\n\t7.5 stays.\u00a0So does this! " * repeats
    (sentences,) = evaluate_expression(spark, text.sentences, [sample])
    expected = ["🙂 One.", "Two?!", "7.5 stays.\u00a0So does this!"] * repeats
    assert [s.sentence for s in sentences] == expected
    assert [s.start_offset for s in sentences] == [
        m.start() for m in regex.finditer("[🙂T7]", sample)
    ]


def test_optimized_identifier_pattern_matches_reference(spark):
    rng = random.Random(2)
    fragments = ["a", "Z", "1", "@", "@", ".", "_", "-", "+", " ", "Dr.", "Dr. ", "Å"]
    samples = ["".join(rng.choices(fragments, k=20)) for _ in range(3000)]
    redacted = evaluate_expression(spark, pii.hide_identifiers, samples)
    assert redacted == [
        regex.sub(REFERENCE_IDENTIFIER_PATTERN, "***", sample) for sample in samples
    ]


def test_redaction_runs_in_linear_time_on_long_token(spark):
    start_time = time.monotonic()
    long_token = "a" * 1_000_000
    assert evaluate_expression(
        spark, pii.hide_identifiers, [f"{long_token} b@c.example"]
    ) == [f"{long_token} ***"]
    assert time.monotonic() - start_time < 60


def test_name_redaction_handles_unicode_case_folding(spark):
    people_df = spark.createDataFrame([(1, "Οδος İz")], "owner int, name string")
    note_rows = [
        (1, 1, "ΟΔΟΣ.Α"),
        (2, 1, "see İZ"),
        (3, 1, "a@b.cΟΔΟΣ"),
        (4, 2, "ΟΔΟΣ"),
    ]
    notes_df = spark.createDataFrame(note_rows, "id int, owner int, text string")
    redacted_df = (
        Redactor(people_df, "owner", "name")
        .redact(notes_df, "id", "text")
        .orderBy("id")
    )
    assert [row.text for row in redacted_df.collect()] == [
        "***.Α",
        "see ***",
        "******",
        "ΟΔΟΣ",
    ]


def test_id_pseudonyms_match_standard_hmac(spark):
    # Dummy secret, used only in this test.
    key = hashlib.sha256(b"open sesame").digest()
    pseudonyms = evaluate_expression(
        spark, lambda value: pii.hmac_pseudonym(value, "open sesame"), ["HCP_Å", None]
    )
    assert pseudonyms == [hmac.new(key, "HCP_Å".encode(), "sha256").hexdigest(), None]


def test_key_normalization_is_idempotent(spark):
    raw_ids = ["hcp 42", " 0", "HCP-000000000123456789", "HCP_4 2", None]
    normalized_ids = evaluate_expression(spark, HCP_ID.normalize, raw_ids)
    assert normalized_ids == [
        "HCP_00000042",
        "HCP_00000000",
        "HCP_123456789",
        None,
        None,
    ]
    assert (
        evaluate_expression(spark, HCP_ID.normalize, normalized_ids) == normalized_ids
    )


@pytest.mark.parametrize("kinds", [None, ["theme", "city"], ["no such kind"]])
def test_joined_glossary_matches_inlined_glossary(spark, awkward_dir, kinds):
    data = Commercial(spark, awkward_dir)

    def collect_matches(max_inline):
        glossary = Glossary(data["glossary"], max_inline)
        matches_df = glossary.with_matches(
            data.notes, "note_id", text.tokens("note_text"), kinds
        )
        return collect_sorted_tuples(
            matches_df.select("note_id", sort_array("matches"))
        )

    assert collect_matches(0) == collect_matches(100)


def test_joined_aliases_match_inlined_aliases(spark, awkward_dir):
    data = Commercial(spark, awkward_dir)
    joined_df, inlined_df = (
        LabelNormalizer(data["label_aliases"], limit).standardize(
            data["hcp_master"], "hcp_tier", "tier"
        )
        for limit in (0, 100)
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(inlined_df)


def test_owner_word_lookup_falls_back_to_join_above_limit(
    spark, awkward_dir, without_broadcasts
):
    data = Commercial(spark, awkward_dir)
    words_df = data["hcp_master"].select(
        "hcp_id", explode(text.tokens("hcp_full_name")).alias("word")
    )
    matched_words = sort_array(array_intersect("own_words", text.tokens("note_text")))
    joined_df, inlined_df = (
        OwnerWordLookup(words_df, "hcp_id", limit).attach(
            data["field_notes"], "note_id", col("note_text")
        )
        for limit in (3, 100)
    )
    assert collect_sorted_tuples(
        joined_df.select("note_id", matched_words)
    ) == collect_sorted_tuples(inlined_df.select("note_id", matched_words))
    assert collect_sorted_tuples(
        joined_df.select(F.size("own_words"))
    ) != collect_sorted_tuples(inlined_df.select(F.size("own_words")))


@pytest.mark.parametrize("max_inline", [0, 100])
def test_corrects_only_close_misspellings_of_long_glossary_words(
    spark, awkward_dir, max_inline
):
    glossary = Glossary(Commercial(spark, awkward_dir)["glossary"], max_inline)
    # The misspellings are intentional test data.
    input_words = "volme vloume volumes nausia unit stick valium olumex volme".split()
    df = spark.createDataFrame(
        [(1, input_words), (2, [])], "id int, words array<string>"
    )
    corrected_by_id = dict(glossary.corrected(df, "id", "words").collect())
    assert (
        corrected_by_id[1]
        == "volume volume volume nausea unit stick valium olumex volume".split()
    )
    assert corrected_by_id[2] == []
