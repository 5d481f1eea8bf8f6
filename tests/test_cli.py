"""Tests for the command-line interface."""

import pytest

from civicmill import cli
from civicmill.catalog import all_jobs
from tests.builders import parse_date
from tests.helpers import read_csv_rows, collect_sorted_tuples


def parse_command_line(line: str):
    return cli.build_parser().parse_args(line.split())


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in all_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_parses_dates_ranges_and_none_values():
    pulls = parse_command_line(
        "moderation_range_reload --output out --pulls ..2026-05-07 2026-05-01..none"
    ).pulls
    assert pulls == [(None, parse_date("2026-05-07")), (parse_date("2026-05-01"), None)]
    assert parse_command_line(
        "member_history --output out --loads-until 2025-01-01 none"
    ).loads_until == [parse_date("2025-01-01"), None]


@pytest.mark.parametrize(
    "options", ["--first-day tomorrow", "--table facts=/somewhere"]
)
def test_rejects_invalid_options(options):
    with pytest.raises(SystemExit, match="2"):
        parse_command_line(f"moderation_load_days --output out {options}")


def test_run_job_passes_options_and_writes_result(spark, odd_data, tmp_path):
    options = f"--table moderation={odd_data}/moderation.parquet --content-since 2025-03-08 --monthly-users Shop=2000000"
    cli.run_job(
        spark, parse_command_line(f"removals_by_platform --output {tmp_path} {options}")
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "results/removals_by_platform"))
    ) == [("Shop", 126, 63, 1)]
    assert [
        row["platform"]
        for row in read_csv_rows(
            tmp_path / "moderation_reports/moderation_actions_by_platform"
        )
    ] == ["Shop"]
