"""Command-line interface to list, describe and run jobs."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from typing import Any

from factorloom.plans.catalog import Job, jobs_by_topic
from factorloom.session import build_session
from factorloom.sources.storage import save_table


def main(
    argv: Sequence[str] | None = None,
    topics: Mapping[str, Mapping[str, Job]] | None = None,
) -> None:
    """Run the command in ``argv`` (default: the process arguments), looking up jobs in ``topics``."""
    topics = topics or jobs_by_topic()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs(topics)
        return
    job = next((jobs[args.job] for jobs in topics.values() if args.job in jobs), None)
    if job is None:
        parser.error(f"unknown job {args.job!r}; 'list' shows them all")
    if args.command == "describe":
        _print_job_help(job)
        return
    job_options = dict(args.set)
    if args.output and "output_dir" in inspect.signature(job).parameters:
        job_options["output_dir"] = args.output
    try:
        inspect.signature(job).bind(None, args.data, **job_options)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result = job(build_session(args.master), args.data, **job_options)
    if args.output and "output_dir" not in job_options:
        result = save_table(result, args.output, args.job)
    result.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factorloom", description="Panel analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs by topic")
    subparsers.add_parser(
        "describe", help="explain a job and its options"
    ).add_argument("job")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument("--output", help="folder for what the job stores")
    run_parser.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="number of result rows to print"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="OPTION=VALUE",
        help="a job option",
    )
    return parser


def _parse_option(text: str) -> tuple[str, Any]:
    """Split ``OPTION=VALUE`` into a name and value. Parse the value as JSON, falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected OPTION=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _print_jobs(topics: Mapping[str, Mapping[str, Job]]) -> None:
    for topic, jobs in topics.items():
        print(topic)
        for name, job in jobs.items():
            print(f"  {name:34}{inspect.getdoc(job).splitlines()[0]}")


def _print_job_help(job: Job) -> None:
    print(inspect.getdoc(job), end="\n\n")
    for option in inspect.signature(job).parameters.values():
        if option.kind is option.KEYWORD_ONLY and option.name != "output_dir":
            default = (
                "(required)"
                if option.default is option.empty
                else json.dumps(option.default)
            )
            print(f"  --set {option.name}={default}")
