"""Test that the CLI exposes every job and reports expected errors without a traceback."""

from datetime import date

from fieldlens.cli import build_parser, main
from fieldlens.jobs import JOBS


def test_every_job_has_a_subcommand():
    parser = build_parser()
    for name in JOBS:
        assert parser.parse_args([name, "--source-dir", "in"]).source_dir == "in"
    args = parser.parse_args(
        ["latest_notes", "--source-dir", "in", "--as-of", "2025-02-03"]
    )
    assert args.as_of == date(2025, 2, 3)


def test_metric_query_prints_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    request = '{"measures": ["active_reps"], "filters": {"region": "Nordics"}}'
    save_path = str(tmp_path / "answer")
    assert (
        main(
            [
                "metric_query",
                "--source-dir",
                awkward_dir,
                "--request",
                request,
                "--save",
                save_path,
            ]
        )
        == 0
    )
    assert "active_reps" in capsys.readouterr().out
    assert spark.read.parquet(save_path).first().active_reps == 5


def test_show_table_prints_stored_table(spark, awkward_dir, output_dir, capsys):
    show_args = [
        "show_table",
        "--output-dir",
        output_dir,
        "--table",
        "app.quality_alerts",
    ]
    assert (
        main(show_args) == 1 and "no table has been stored" in capsys.readouterr().err
    )
    assert (
        main(
            [
                "quality_monitor",
                "--source-dir",
                awkward_dir,
                "--output-dir",
                output_dir,
                "--show",
                "0",
            ]
        )
        == 0
    )
    assert main(show_args) == 0 and "bad_quantity" in capsys.readouterr().out
