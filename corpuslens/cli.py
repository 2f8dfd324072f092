"""Command-line interface for running the study on raw files or a single job on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from corpuslens.functions.dates import EVENT_DATE_PATTERN
from corpuslens.operators.events import WINDOW_DAYS
from corpuslens.operators.topics.settings import STUDY_SETTINGS, TopicSettings
from corpuslens.plans import (
    components,
    counts,
    divergence,
    estimates,
    events,
    loading,
    reports,
    streams,
    topics,
)
from corpuslens.plans.common import STUDIED_SOURCES
from corpuslens.session import build_session
from corpuslens.study import StudySettings, run_study

_JOB_MODULES = (
    loading,
    reports,
    counts,
    events,
    components,
    divergence,
    topics,
    estimates,
    streams,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("corpuslens").setLevel(logging.INFO)
    options.command(options)


def add_job_subcommands(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> None:
    """Add a subcommand for each job, with its handler set as ``command`` on the parsed options."""
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="corpuslens", description="Compare how sources write."
    )
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run one job on a folder of tables")
    add_job_subcommands(run_parser, discover_jobs())

    study_parser = subparsers.add_parser(
        "study",
        help="run the whole study on two raw files",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    study_parser.add_argument(
        "article_file", help="the article export: a file or a folder of files"
    )
    study_parser.add_argument("event_file", help="the event list")
    study_parser.add_argument("output", help="the folder for the reports")
    study_parser.add_argument(
        "--sources", nargs="+", default=STUDIED_SOURCES, help="sources to study"
    )
    study_parser.add_argument(
        "--topics", type=int, default=STUDY_SETTINGS.topics, help="topics per source"
    )
    study_parser.add_argument(
        "--iterations",
        type=int,
        default=STUDY_SETTINGS.iterations,
        help="of a topic fit",
    )
    study_parser.add_argument(
        "--event-days", type=int, default=WINDOW_DAYS, help="days on each side"
    )
    study_parser.add_argument(
        "--event-dates", default=EVENT_DATE_PATTERN, help="their date pattern"
    )
    study_parser.add_argument(
        "--quoted", action="store_true", help="let quotes protect semicolons"
    )
    study_parser.set_defaults(command=_study)
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Expose each job-specific parameter as a command-line option of the same name."""
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument(
        "--result", help="a new folder for the result as Parquet; else it is shown"
    )
    params = list(inspect.signature(job).parameters.values())[2:]
    for param in params:
        flag = f"--{param.name.replace('_', '-')}"
        default = param.default
        if param.name == "output":
            parser.add_argument(
                flag, required=True, help="the folder for reports, models or state"
            )
        elif default is None:
            parser.add_argument(flag)
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            is_list = isinstance(default, tuple)
            type_kwargs = (
                {"type": type(default[0]), "nargs": "+"}
                if is_list
                else {"type": type(default)}
            )
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **type_kwargs
            )
    parser.set_defaults(command=_run, job=job, passed=[param.name for param in params])


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job_kwargs = {name: getattr(options, name) for name in options.passed}
    result_df = options.job(build_session(), options.data_dir, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=60)


def _study(options: argparse.Namespace) -> None:
    settings = StudySettings(
        sources=options.sources,
        topics=TopicSettings.for_topics(options.topics, options.iterations),
        event_days=options.event_days,
        event_date_pattern=options.event_dates,
        quoted=options.quoted,
    )
    paths = options.article_file, options.event_file, options.output
    run_study(build_session(), *paths, settings).show(truncate=False)
