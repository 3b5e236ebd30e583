"""Run one job from the command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace

from tripclock.jobs import JOBS
from tripclock.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job, and show or write its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        options = parse_job_options(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    if args.out and "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = args.out

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripclock").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.data, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(args.rows, truncate=False)


def parse_job_options(job: Callable, overrides: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` and ``name.field=value`` into keyword arguments that override the job's defaults.

    Values are parsed as JSON, falling back to plain strings.
    """
    parameters = list(inspect.signature(job).parameters.values())[2:]
    options = {parameter.name: parameter.default for parameter in parameters}
    for override in overrides:
        path, separator, raw_value = override.partition("=")
        if not separator:
            raise ValueError(f"expected NAME=VALUE, got {override!r}")
        try:
            value = json.loads(raw_value)
        except ValueError:
            value = raw_value
        options |= _apply_override(
            options, path.split("."), tuple(value) if isinstance(value, list) else value
        )
    return options


def _apply_override(
    options: dict[str, object], path: Sequence[str], value: object
) -> dict[str, object]:
    name, *rest = path
    if name not in options:
        raise ValueError(
            f"unknown setting {name!r}; choose from: {', '.join(options) or 'none'}"
        )
    if not rest:
        return {name: value}
    nested_settings = options[name]
    if not is_dataclass(nested_settings):
        raise ValueError(f"the setting {name!r} has no fields")
    return {
        name: replace(
            nested_settings, **_apply_override(vars(nested_settings), rest, value)
        )
    }


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tripclock",
        description="Clean, profile, model and monitor taxi trips on Spark.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--out", help="folder for stages, models, logs and stream progress"
    )
    parser.add_argument(
        "--result", help="new folder for the result as Parquet, instead of showing it"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="rows of the result to show"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of the job's arguments, such as limits.max_miles=30; may be repeated",
    )
    return parser
