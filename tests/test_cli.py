"""Tests for the command-line interface."""

from datetime import date

import pytest
from pyspark.sql import SparkSession

from tests.support import values
from tillcast import cli
from tillcast.jobs import all_jobs
from tillcast.models.forecaster import Forecaster
from tillcast.sources.outputs import Table


@pytest.fixture
def run(spark, monkeypatch):
    """Return a CLI runner that reuses the test SparkSession without changing its config."""
    monkeypatch.setattr(cli, "session_builder", lambda name: SparkSession.builder)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("name", all_jobs())
def test_job_help_includes_docstring_summary(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name.replace("_", "-"), "--help"])
    assert all_jobs()[name].__doc__.splitlines()[0] in capsys.readouterr().out


def test_job_that_writes_tables_requires_output_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["validate-sales-history", "--data-dir", "anywhere"])
    assert "--output" in capsys.readouterr().err


def test_validation_reports_success_and_failure(
    spark, run, sample, data_dir, output, caplog
):
    assert run(f"validate-sales-history --data-dir {data_dir} --output {output}") == 1
    assert "failed: The table daily_sales is missing" in caplog.text
    assert run(f"validate-sales-history --data-dir {sample} --output {output}") == 0
    assert Table(spark, f"{output}/report").exists()


def test_passes_options_to_job_and_saves_result(spark, run, sample, output):
    replay_args = "--start 2014-01-01 --end 2014-01-12 --window-days 10"
    assert (
        run(f"replay-window-stats --data-dir {sample} {replay_args} --save-to {output}")
        == 0
    )
    window_ends = sorted(values(Table(spark, output).read(), "window_end"))
    assert window_ends == [date(2014, 1, 11), date(2014, 1, 21)]


def test_scoring_requires_trained_model(spark, run, sample, output):
    path_args = f"--data-dir {sample} --model-dir {output}"
    assert run(f"what-if-forecasts {path_args}") == 1
    assert (
        run(f"train-production-model {path_args} --trees 1 --max-depth 2 --show 0") == 0
    )
    assert Forecaster.load(spark, output).settings.trees == 1
    assert run(f"what-if-forecasts {path_args}") == 0
