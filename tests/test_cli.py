"""Test the CLI and settings file loading."""

import inspect
import json
from pathlib import Path

import pytest

from holdfast import cli
from holdfast.errors import HoldfastError
from holdfast.settings import DEFAULTS, load_settings
from holdfast.sources.run_log import Run, log_runs
from tests.samples import read_rows


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_required_job_parameters_have_cli_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    help_text = capsys.readouterr().out
    _, *parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    assert all(f"--{name.replace('_', '-')} " in help_text for name in required)


def test_exit_code_distinguishes_success_drift_and_missing_input(
    run, small, out, capsys
):
    drift_command = (
        f"check-drift --reference {small}/train_set.parquet --out {out} --current"
    )
    assert run(f"{drift_command} {out}/skewed_customers.parquet") == 2
    assert "there is no table" in capsys.readouterr().err
    assert run(f"show-drift --results {out}") == 2
    assert run(f"generate --out {out}") == 0
    assert json.loads(capsys.readouterr().out)["row_count"] == 500
    assert run(f"{drift_command} {out}/skewed_customers.parquet") == 1
    assert run(f"show-drift --results {out}") == 1
    assert run(f"{drift_command} {small}/train_set.parquet") == 0
    assert run(f"show-drift --results {out}") == 0


def test_settings_file_is_applied_to_job(run, small, tmp_path, out):
    (tmp_path / "strict.toml").write_text(
        "[data]\ntest_share = 0.5\n[gate]\nmin_f1 = 1"
    )
    strict_args = f"--data {small} --out {out} --settings {tmp_path}/strict.toml"
    assert run(f"check-data --data {small} --out {out}") == 0
    assert run(f"check-data {strict_args}") == 1
    assert (
        run(
            f"evaluate {strict_args} --registry {out}/registry --exported-models {small}"
        )
        == 1
    )


def test_show_commands_report_models_runs_and_metrics(run, spark, small, out, capsys):
    def get_json_output(command: str) -> dict:
        capsys.readouterr()
        assert run(command) == 0
        return json.loads(capsys.readouterr().out)

    assert run(f"show-model --registry {out}") == 1
    run(
        f"evaluate --data {small} --registry {out} --exported-models {small} --out {out}"
    )
    version_no = get_json_output(f"show-metrics --results {out}")["version_no"]
    assert (
        get_json_output(f"show-model --registry {out}")["served"]["version_no"]
        == version_no
    )
    log_runs(
        spark, out, [Run("first", "random_forest", {"trees": "2"}, {"train_auc": 0.8})]
    )
    assert get_json_output(f"show-runs --results {out}")["runs"][0]["metrics"] == {
        "train_auc": 0.8
    }


def test_builtin_query_result_is_saved_under_query_name(run, small, out):
    assert run(f"query --name population_profile --data {small} --out {out}") == 0
    assert len(read_rows(out, "population_profile")) == 3


def test_example_settings_file_matches_defaults():
    assert (
        load_settings(str(Path(__file__).parents[1] / "settings.example.toml"))
        == DEFAULTS
    )


@pytest.mark.parametrize(
    "text",
    [
        "[gate]\nmin_acu = 0.5",
        "[gate]\nmin_auc = 'high'",
        "[data]\ntest_share = 1.5",
        "[features]\nnumeric = ['gender']",
        "[boosted_trees]\nmax_depth = 31",
        "[logistic_regression]\nc = 0",
        "[random_forest]\ntrees = 0",
        "not toml",
    ],
)
def test_invalid_settings_are_rejected(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(HoldfastError):
        load_settings(str(tmp_path / "settings.toml"))
