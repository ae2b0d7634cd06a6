"""End-to-end tests for the CLI."""

import pytest

from tenorline.cli import COMMANDS, main
from tests import builders
from tests.support import rows


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> dict[str, str]:
    """Write the source tables for each worked example and return their directories by example name."""
    examples = {
        "hedge": builders.build_hedge_sources(spark),
        "capital": builders.build_capital_sources(spark),
    }
    return {
        name: builders.write_tables(sources, tmp_path_factory.mktemp(name))
        for name, sources in examples.items()
    }


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tenorline.cli.build_session", lambda master: spark)


@pytest.mark.parametrize(
    "command", [handler.__name__.replace("_", "-") for handler in COMMANDS]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_hedge_command_prints_report(data, tmp_path, capsys):
    assert (
        main(
            [
                "hedge",
                "--data",
                data["hedge"],
                "--output",
                str(tmp_path),
                "--run-date",
                "2026-05-11",
            ]
        )
        == 0
    )
    assert "1074.9375" in capsys.readouterr().out


def test_publishes_forecast_with_extra_rate(spark, data, tmp_path):
    forecast_args = [
        "forecast",
        "--run-date",
        "2026-05-11",
        "--forecast-date",
        "2026-05-08",
        "--extra-rate",
        "25",
    ]
    assert (
        main([*forecast_args, "--data", data["capital"], "--output", str(tmp_path)])
        == 0
    )
    members_arg = f"dim_members={data['capital']}/dim_members.parquet"
    publish_args = [
        "publish",
        "--table",
        members_arg,
        "--source",
        f"{tmp_path}/capital",
    ]
    assert main([*publish_args, "--output", f"{tmp_path}/facts"]) == 0
    assert rows(
        spark.read.parquet(f"{tmp_path}/facts").select("post_adjusted_amount")
    ) == [(pytest.approx(-80),)]


def test_report_command_writes_parquet(spark, data, tmp_path):
    args = [
        "--data",
        data["hedge"],
        "--output",
        f"{tmp_path}/report",
        "--run-date",
        "2026-05-11",
    ]
    assert main(["report", "unvalued_exposure", *args]) == 0
    assert rows(
        spark.read.parquet(f"{tmp_path}/report").select(
            "security_currency", "no_fx_rate"
        )
    ) == [("JPY", True)]


def test_report_command_rejects_table_option(data, tmp_path, caplog):
    args = [
        "--data",
        data["hedge"],
        "--output",
        f"{tmp_path}/report",
        "--run-date",
        "2026-05-11",
    ]
    assert (
        main(["report", "unvalued_exposure", "--table", "fx_rates=/nowhere", *args])
        == 1
    )
    assert "takes no --table" in caplog.text


def test_close_command_publishes_via_jdbc_with_options_file(spark, data, tmp_path):
    # Derby runs as an in-memory database embedded in the test JVM. It needs create=true to create the database.
    url = "jdbc:derby:memory:closing"
    options_path = tmp_path / "jdbc.json"
    options_path.write_text('{"create": "true"}')
    args = [
        "--data",
        data["capital"],
        "--output",
        str(tmp_path),
        "--run-date",
        "2026-05-11",
    ]
    for _ in range(2):
        assert (
            main(
                ["close", *args, "--jdbc-url", url, "--jdbc-options", str(options_path)]
            )
            == 0
        )
    assert rows(
        spark.read.jdbc(url, "capital_fact").select("post_adjusted_amount")
    ) == [(pytest.approx(-80),)]


def test_validation_failure_returns_exit_code_one(data, tmp_path, caplog):
    assert (
        main(
            [
                "close",
                "--data",
                data["capital"],
                "--output",
                str(tmp_path),
                "--run-date",
                "tomorrow",
            ]
        )
        == 1
    )
    assert "YYYY-MM-DD" in caplog.text
