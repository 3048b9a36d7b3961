"""Command-line entry point: ``python -m factorloom JOB --data DIR --out DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from factorloom.plans.catalog import JOBS
from factorloom.session import build_session
from factorloom.sources.tables import OutputFolder


def _get_default_settings(job: Callable):
    parameter = inspect.signature(job).parameters.get("settings")
    return parameter and parameter.default


def _add_settings_arguments(parser: argparse.ArgumentParser, defaults) -> None:
    kwargs_by_type = {
        tuple: {"nargs": "+"},
        date: {"type": date.fromisoformat},
        int: {"type": int},
        str: {},
    }
    kwargs_by_type[bool] = {"action": argparse.BooleanOptionalAction}
    for setting in fields(defaults):
        default = getattr(defaults, setting.name)
        choices = setting.metadata["choices"]
        default_text = " ".join(default) if isinstance(default, tuple) else default
        help_text = f"{setting.metadata['meaning']} (default: {default_text})"
        flag = f"--{setting.name.replace('_', '-')}"
        parser.add_argument(
            flag,
            help=help_text,
            **({"choices": choices} if choices else kwargs_by_type[type(default)]),
        )


def _resolve_settings(defaults, args: argparse.Namespace):
    overrides = {
        setting.name: getattr(args, setting.name) for setting in fields(defaults)
    }
    overrides = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in overrides.items()
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables or vendor files"
    )
    common_parser.add_argument(
        "--out", required=True, help="folder for the job's tables and its result"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser = argparse.ArgumentParser(
        "factorloom", description="Monthly equity factor research on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], description=description, help=summary
        )
        if defaults := _get_default_settings(job):
            _add_settings_arguments(job_parser, defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its output to the ``result`` table, and show the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    if defaults := _get_default_settings(job):
        try:
            job_kwargs["settings"] = _resolve_settings(defaults, args)
        except ValueError as error:
            parser.error(str(error))
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    OutputFolder.at(spark, args.out).write(
        "result", job(spark, args.data, **job_kwargs)
    ).show()


if __name__ == "__main__":
    main()
