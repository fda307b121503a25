from datetime import date

import pytest

from panelhouse import cli, jobs
from tests.comparison import assert_rows_equal


@pytest.fixture(autouse=True)
def test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_every_job_has_a_subcommand():
    parser = cli.build_parser()
    for name in jobs.__all__:
        assert parser.parse_args([name, "source"]).job is getattr(jobs, name)


def test_job_options_are_parsed_as_typed_flags():
    options = cli.build_parser().parse_args(
        "full_refresh_run in --strict --no-resume --run-date 2024-03-01".split()
    )
    assert (options.strict, options.resume, options.run_date) == (
        True,
        False,
        date(2024, 3, 1),
    )


def test_conf_flag_can_be_repeated():
    options = cli.build_parser().parse_args(
        "audit_tail in --conf a=1 --conf b=x=y".split()
    )
    assert dict(options.conf) == {"a": "1", "b": "x=y"}


def test_result_is_written_to_parquet_or_printed(spark, source, tmp_path, capsys):
    command = [
        "continent_series",
        source(),
        "--indicator-code",
        "GDP.PC",
        "--country-code",
        "AAAAA",
    ]
    assert cli.main([*command, "--output", str(tmp_path / "result")]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")).select("obs_year"),
        [(2016,), (2017,), (2018,)],
    )
    assert cli.main([*command, "--show", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "2016" in stdout and "2017" not in stdout


def test_invalid_input_is_reported_without_a_traceback(source, caplog):
    assert cli.main(["warehouse_load_run", source(run_parameters=[])]) == 1
    assert "countries, indicators" in caplog.text
