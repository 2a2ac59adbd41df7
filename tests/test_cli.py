"""Test the command-line interface."""

import pytest

from ambulytics.cli import main
from ambulytics.plans.catalog import find_jobs
from ambulytics.sources.releases import Releases
from tests.made_up import day


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_published_report_respects_as_of_date(spark, sample_warehouse, tmp_path):
    job = "no_pcp_cohort_backfill"
    main(
        [
            job,
            "--warehouse",
            sample_warehouse,
            "--as-of",
            "2024-06-15",
            "--output",
            str(tmp_path),
        ]
    )
    published_df = Releases.open(spark, str(tmp_path), job).latest(job)
    assert max(row.as_of for row in published_df.collect()) == day("2024-06-01")


@pytest.mark.usefixtures("spark")
def test_sql_command_registers_reports_and_business_days_function(
    sample_warehouse, capsys
):
    query = """SELECT concat('days=', business_days(month_end, last_day(month_end)))
               FROM monthly_access WHERE year_month = '2024_04'"""
    main(["sql", "--warehouse", sample_warehouse, "--query", query])
    assert "days=22" in capsys.readouterr().out


def test_load_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        main(["nightly_refresh", "--warehouse", "tables", "--drop-folder", "drop"])
    assert "--output" in capsys.readouterr().err
