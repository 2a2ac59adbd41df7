"""CLI with one subcommand per job, plus ``sql``. Options are derived from job parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from ambulytics.plans.archive import ACTIVE_SINCE
from ambulytics.plans.catalog import find_jobs
from ambulytics.plans.lasting import DATABASE
from ambulytics.plans.views import query_reports
from ambulytics.session import build_session
from ambulytics.sources.releases import publish_table

_OPTIONS = {
    "warehouse": {
        "required": True,
        "help": "folder with the <table>.parquet files or folders",
    },
    "drop_folder": {
        "required": True,
        "help": "folder in which files arrive, as <day>/<file>",
    },
    "file": {"required": True, "help": "path of the file to load"},
    "encoding": {
        "default": "utf-8",
        "help": "of the files: utf-8, or a code page such as cp1252",
    },
    "database": {
        "default": DATABASE,
        "help": f"to keep the definitions in (default: {DATABASE})",
    },
    "query": {
        "required": True,
        "help": "Spark SQL over the tables and the standard reports",
    },
    "as_of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "the day to treat as today, as yyyy-mm-dd (default: today)",
    },
    "active_since": {
        "type": date.fromisoformat,
        "default": ACTIVE_SINCE,
        "help": f"archive the people without activity from this day on (default: {ACTIVE_SINCE})",
    },
    "secret": {
        "type": lambda path: Path(path).read_text(encoding="utf-8").strip(),
        "required": True,
        "metavar": "FILE",
        "help": "local file that holds the study's secret",
    },
    "interval": {
        "help": "keep running and look for input this often, such as '10 minutes'"
    },
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job and publish its result to ``--output``, or print a preview if that is omitted."""
    jobs = {**find_jobs(), "sql": query_reports}
    options = vars(_build_parser(jobs).parse_args(arguments))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ambulytics").setLevel(logging.INFO)

    job = jobs[options["job"]]
    result = job(
        build_session(), **{name: options[name] for name in _get_job_parameters(job)}
    )
    if options["output"] is None:
        result.show(truncate=False)
    elif "output" not in _get_job_parameters(job):
        publish_table(options["job"], result, options["output"])


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ambulytics", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=summary)
        writes_output = "output" in _get_job_parameters(job)
        command.add_argument(
            "--output", required=writes_output, help="folder to publish in"
        )
        for parameter in _get_job_parameters(job):
            if parameter != "output":
                command.add_argument(
                    f"--{parameter.replace('_', '-')}", **_OPTIONS[parameter]
                )
    return parser


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[str]:
    """Return the job's parameter names, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters)[1:]
