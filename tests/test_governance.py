"""Test that masked tables do not leak PII. All people and secrets here are synthetic."""

from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from fieldlens.errors import PiiLeakError
from fieldlens.functions import pii
from fieldlens.operators.masking import MaskingPolicy
from fieldlens.plans import answers, curation, governance, quality, search
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.governance.access import filter_visible_rows
from fieldlens.plans.governance.erasure import ERASURE_ACTIONS, assert_ids_erased
from fieldlens.sources.lake import Lake
from tests.awkward import GLOSSARY
from tests.support import (
    assert_same_rows,
    query,
    make_records,
    read_all_parquet_as_text,
    collect_sorted_tuples,
    write_sources,
)


@pytest.mark.parametrize("source", ["small_dir", "awkward_dir", "empty_dir"])
def test_masked_layer_preserves_join_results(spark, request, source, output_dir):
    source_dir = request.getfixturevalue(source)
    published = governance.publish_masked_layer(
        spark, source_dir, output_dir, "made-up secret"
    )
    expected = query(
        source_dir,
        """
        SELECT note_id, specialty, (SELECT count(*) FROM prescriptions WHERE hcp_id = n.hcp_id),
            redacted_text, n.hcp_id
        FROM redacted_notes n LEFT JOIN profiles USING (hcp_id)
        """,
    )
    assert_same_rows(
        published.drop("hcp_token").collect(), [[*r.values()][:4] for r in expected]
    )
    token_by_note_id = dict(collect_sorted_tuples(published, "note_id", "hcp_token"))
    id_token_pairs = {
        (row["hcp_id"], token_by_note_id[row["note_id"]]) for row in expected
    }
    assert (
        len(id_token_pairs)
        == len(dict(id_token_pairs))
        == len({token for _, token in id_token_pairs})
    )
    assert all((hcp is None) == (token is None) for hcp, token in id_token_pairs)
    for table in ("prescribers", "prescriptions", "notes"):
        stored_df = Lake(spark, output_dir)[f"masked.{table}"].read()
        assert not {"hcp_id", "hcp_full_name", "email"} & set(stored_df.columns)
    files = [path for path in Path(output_dir).rglob("*") if path.is_file()]
    assert not any(b"made-up secret" in path.read_bytes() for path in files)


def test_tokens_are_deterministic_per_secret(
    spark, awkward_dir, output_dir, monkeypatch
):
    def get_token_counts(secret):
        published = governance.publish_masked_layer(
            spark, awkward_dir, output_dir, secret
        )
        return Counter(
            token for (token,) in collect_sorted_tuples(published, "hcp_token") if token
        )

    monkeypatch.setenv("FIELDLENS_TOKEN_SECRET", "first")
    first_counts = get_token_counts("first")
    assert first_counts == get_token_counts(
        None
    ) and not first_counts & get_token_counts("second")


def test_pii_leak_in_any_column_blocks_publishing(spark, tmp_path, output_dir):
    source_dir = write_sources(
        tmp_path, hcp_master=[{"hcp_id": "1", "specialty": "ask ada@x.example"}]
    )
    with pytest.raises(PiiLeakError, match="1 rows of masked.prescribers") as exc_info:
        governance.publish_masked_layer(spark, source_dir, output_dir, "made-up secret")
    assert "ada" not in str(exc_info.value)
    assert not Lake(spark, output_dir)["masked.notes"].exists()
    assert "ada@" not in read_all_parquet_as_text(output_dir)


@pytest.mark.parametrize(
    "job",
    [
        answers.explain_declines,
        answers.declining_prescribers_with_notes,
        quality.find_resent_rows,
        curation.record_lineage,
    ],
)
def test_shared_scratch_dir_contains_no_names_or_emails(
    spark, medium_dir, tmp_path, job
):
    with mock.patch(
        "fieldlens.sources.scratch.shared_folder", return_value=str(tmp_path)
    ):
        assert job(spark, medium_dir).collect()
    scratch_text = read_all_parquet_as_text(tmp_path)
    assert (
        "HCP_" in scratch_text
        and "@" not in scratch_text
        and "Dr. " not in scratch_text
    )


def test_mask_columns_supports_custom_policy_and_roles(spark, tmp_path):
    master = [
        {"hcp_id": "1", "hcp_full_name": "Dr. Ada", "email": "a@b", "specialty": "Skin"}
    ]
    policy = MaskingPolicy(
        {"specialty": {"auditor": pii.clear}, "email": {}}, fallback=pii.nulled
    )
    source_dir = write_sources(tmp_path, hcp_master=master)
    assert collect_sorted_tuples(
        governance.mask_columns(spark, source_dir, ["auditor", "guest"], policy)
    ) == [
        ("auditor", "1", "Dr. Ada", None, "Skin", None),
        ("guest", "1", "Dr. Ada", None, None, None),
    ]


def test_every_lookup_is_audited_without_pii(spark, awkward_dir, output_dir):
    result_df = governance.governed_profile_lookup(spark, awkward_dir, output_dir)
    audit_df = Lake(spark, output_dir)["app.access_audit"].read()
    assert audit_df.columns == [
        "question_id",
        "user_id",
        "hcp_id",
        "access",
        "asked_at",
    ]
    assert collect_sorted_tuples(audit_df.drop("asked_at")) == collect_sorted_tuples(
        result_df, *audit_df.columns[:4]
    )
    assert {access for (access,) in collect_sorted_tuples(audit_df, "access")} == {
        "clear",
        "masked",
        "denied",
    }


def test_visible_row_counts_match_access_report(spark, awkward_dir):
    data = Commercial(spark, awkward_dir)
    for user_id, n_notes in [
        *collect_sorted_tuples(
            governance.row_access(spark, awkward_dir), "user_id", "n_notes"
        )[:3],
        (99, 0),
    ]:
        assert (
            filter_visible_rows(data, data["field_notes"], user_id).count() == n_notes
        )


def write_two_territory_sources(source_dir, grants):
    return write_sources(
        source_dir,
        hcp_master=make_records(
            "hcp_id hcp_full_name territory_id",
            ("north", "Dr. Ada", "T1"),
            ("south", None, "T2"),
        ),
        territory_performance=make_records(
            "territory_id region", ("T1", "Nordics"), ("T2", "Iberia")
        ),
        prescriptions=make_records(
            "prescription_id hcp_id quantity", ("1", "north", 7), ("2", "south", 4_242)
        ),
        field_notes=make_records(
            "note_id hcp_id note_text",
            *[
                ("N1", "north", "Ada sees nausea."),
                ("N2", "south", "Nausea, in confidence."),
            ],
            ("N3", None, "Nausea somewhere."),
        ),
        rep_questions=[
            {
                "question_id": n,
                "user_id": user_id,
                "hcp_id": hcp,
                "question_text": "Units and nausea?",
            }
            for n, (user_id, hcp) in enumerate(
                [(1, "north"), (1, "south"), (1, None), (99, "north")]
            )
        ],
        saved_searches=[{"search_id": n, "query_text": "nausea"} for n in range(3)],
        search_owners=make_records("search_id user_id", (0, 1), (1, 99)),
        user_grants=make_records("user_id region territory_id", *grants),
        glossary=GLOSSARY,
    )


def test_denied_question_is_audited_and_returns_no_data(spark, tmp_path, output_dir):
    overlapping_grants = [
        (1, "Nordics", None),
        (1, None, "T1"),
        (1, "Nordics", "T1"),
        (1, None, None),
    ]
    result_df = answers.governed_answers(
        spark, write_two_territory_sources(tmp_path, overlapping_grants), output_dir
    )
    denied_rows = [(n, False, None, None, None, None) for n in (1, 2, 3)]
    assert collect_sorted_tuples(result_df) == [
        (0, True, "both", 7, "N1", "*** sees nausea."),
        *denied_rows,
    ]
    audit_df = Lake(spark, output_dir)["app.answer_audit"].read().drop("asked_at")
    assert collect_sorted_tuples(audit_df) == [
        (0, 1, "north", True),
        (1, 1, "south", False),
        (2, 1, None, False),
        (3, 99, "north", False),
    ]
    assert not any(
        sensitive_value in read_all_parquet_as_text(output_dir)
        for sensitive_value in ("4242", "N2", "Ada", "Units")
    )


def test_grant_change_updates_search_results_without_reindexing(
    spark, tmp_path, output_dir
):
    search.build_note_index(
        spark, write_two_territory_sources(tmp_path, []), output_dir
    )
    for region, note_id in [("Nordics", "N1"), ("Iberia", "N2")]:
        source_dir = write_two_territory_sources(tmp_path / region, [(1, region, None)])
        hits = search.governed_note_search(
            spark, source_dir, output_dir, index_dir=output_dir
        )
        assert collect_sorted_tuples(hits.drop("score")) == [(0, 1, 1, note_id)]
        audit_df = Lake(spark, output_dir)["app.search_audit"].read()
        assert collect_sorted_tuples(audit_df) == [
            (0, 1, [note_id]),
            (1, 99, []),
            (2, None, []),
        ]


def test_erasure_deletes_unlinks_scrubs_and_is_idempotent(spark, tmp_path, output_dir):
    source_dir = write_sources(
        tmp_path,
        hcp_master=make_records(
            "hcp_id hcp_full_name email",
            ("gone", " dr. ada ek", "ada@x.example"),
            ("back", "", ""),
        ),
        hcp_changes=make_records(
            "change_id hcp_id change_type email",
            *[(1, "gone", "upsert", "old@x.example"), (2, "gone", "delete", None)],
            *[(3, "back", "delete", None), (4, "back", "upsert", None)],
        ),
        field_notes=make_records(
            "note_id hcp_id note_text",
            ("N1", "gone", "Met."),
            (
                "N2",
                "back",
                "Dr. Ada Ek (OLD@x.example) met Dr. Ada Bo, bo@x.example, Dr. Ada Ek",
            ),
        ),
        note_vectors=make_records("note_id", ("N1",), ("N2",)),
        prescriptions=make_records(
            "prescription_id hcp_id quantity", ("1", "gone", 5), ("2", "back", 6)
        ),
    )
    assert collect_sorted_tuples(
        governance.erase_prescribers(spark, source_dir, output_dir)
    ) == [
        ("field_notes", "N1", "deleted", 1, 0),
        ("field_notes", "N2", "scrubbed", 1, 3),
        ("hcp_changes", "1", "deleted", 1, 0),
        ("hcp_master", "gone", "deleted", 1, 0),
        ("note_vectors", "N1", "deleted", 1, 0),
        ("prescriptions", "1", "unlinked", 1, 0),
    ]
    retained_dfs = {
        t: Lake(spark, output_dir)[f"retained.{t}"].read()
        for t in (*ERASURE_ACTIONS, "note_vectors")
    }
    scrubbed_text = "*** (***) met Dr. Ada Bo, bo@x.example, ***"
    assert collect_sorted_tuples(retained_dfs["field_notes"], "note_text") == [
        (scrubbed_text,)
    ]
    assert collect_sorted_tuples(
        retained_dfs["prescriptions"], "quantity", "hcp_id"
    ) == [(5, None), (6, "back")]
    retained_records = {
        table: df.toArrow().to_pylist() for table, df in retained_dfs.items()
    }
    assert governance.erase_prescribers(
        spark, write_sources(tmp_path / "after", **retained_records)
    ).isEmpty()
    with pytest.raises(PiiLeakError, match="prescriptions"):
        assert_ids_erased(retained_dfs, retained_dfs["hcp_master"].select("hcp_id"))


def test_masked_layer_is_readable_without_broadcast_joins(
    spark, tmp_path, without_broadcasts
):
    source_dir = write_sources(
        tmp_path,
        hcp_master=[{"hcp_id": "1", "specialty": "Cardiology"}],
        prescriptions=make_records(
            "prescription_id hcp_id", ("P1", "1"), ("P2", "1"), ("P3", None)
        ),
        field_notes=make_records("note_id hcp_id", ("N1", "1"), ("N2", None)),
    )
    published = governance.publish_masked_layer(
        spark, source_dir, secret="made-up secret"
    )
    actual = collect_sorted_tuples(published, "note_id", "specialty", "n_prescriptions")
    assert actual == [("N1", "Cardiology", 2), ("N2", None, 0)]
