"""Tests for the command-line interface."""

import pytest

from factorloom.cli import main
from factorloom.plans.catalog import all_jobs
from factorloom.sources.storage import load_table


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_describe_shows_options_and_defaults(capsys):
    main(["describe", "prepare_model_datasets"])
    assert "--set test_start_year=2020" in capsys.readouterr().out


def test_run_passes_options_and_saves_the_result(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "bounds_sigma",
            "--data",
            tiny_dir,
            "--output",
            str(tmp_path),
            "--set",
            "n=0",
        ]
    )
    bounds_df = load_table(spark, tmp_path, "bounds_sigma")
    assert bounds_df.where("lower_bound = upper_bound").count() == 18


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nothing", "--data", "x"], "unknown job"),
        (
            ["run", "bounds_mad", "--data", "x", "--set", "m=1"],
            "unexpected keyword argument 'm'",
        ),
        (["run", "apply_saved_bounds", "--data", "x"], "bounds_dir"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
