"""Tests for the command-line interface."""

from datetime import date

import pytest

from tablemill import cli
from tests.compare import assert_rows


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in [
            "import_files",
            "store_sales",
            "recommend_from_title",
            "ols_fit_stream",
        ]
    )


def test_parses_options_using_job_parameter_types():
    parser = cli.build_parser()
    args = parser.parse_args(
        "ols_summary data --features apps books --no-intercept --alpha 0.1".split()
    )
    assert (args.features, args.intercept, args.alpha, args.output_dir) == (
        ["apps", "books"],
        False,
        0.1,
        None,
    )
    assert parser.parse_args(
        "author_inventory data --as-of 2030-01-02".split()
    ).as_of == date(2030, 1, 2)


def test_rejects_unknown_dataset_and_feature_names(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="populaton"):
        cli.main(["import_files", str(tmp_path), str(tmp_path), "populaton"])
    with pytest.raises(ValueError, match="aps"):
        cli.main(["ols_summary", odd_dir, "--features", "aps"])


def test_imports_text_files_and_runs_downstream_job(spark, tmp_path):
    (tmp_path / "points.csv").write_text("1,1\n-1,-1\n", encoding="utf-8-sig")
    for _ in range(2):
        cli.main(
            ["import_files", f"{tmp_path}/data", f"{tmp_path}/*.csv", "unlabelled"]
        )
    cli.main(
        [
            "line_side_labelling",
            f"{tmp_path}/data",
            "--slope",
            "0",
            "--save",
            f"{tmp_path}/result",
        ]
    )
    labelled_df = spark.read.parquet(f"{tmp_path}/result").select(
        "file_id", "line_no", "side"
    )
    assert_rows(labelled_df, [(1, 1, 1), (1, 2, 0), (2, 1, 1), (2, 2, 0)])
