"""Command-line interface: ``python -m featurekiln list`` and ``python -m featurekiln run JOB INPUT_DIR OUTPUT_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from featurekiln import plans, streaming
from featurekiln.session import build_session
from featurekiln.sources.files import join_path
from featurekiln.sources.runs import Run


def _is_job(name: str, func: Callable) -> bool:
    leading_params = list(inspect.signature(func).parameters)[:2]
    has_job_signature = leading_params in [
        ["spark", dir_param] for dir_param in ("input_dir", "inbox_dir", "model_dir")
    ]
    return has_job_signature and not name.startswith(("_", "read_"))


def _import_job_modules() -> list[ModuleType]:
    return [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
    ]


def find_jobs(
    modules: Sequence[ModuleType] = (),
) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in ``modules``, keyed by ``<module>.<function>``. Defaults to all batch and streaming modules."""
    return {
        f"{module.__name__.rpartition('.')[2]}.{name}": func
        for module in modules or _import_job_modules()
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_job(name, func)
    }


def _option(text: str) -> tuple[str, object]:
    """Parse a NAME=VALUE option, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="featurekiln",
        description="Run feature, text and evaluation jobs on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser(
        "run", help="run one job and keep its result under OUTPUT_DIR/result"
    )
    run_parser.add_argument("job")
    run_parser.add_argument(
        "input_dir",
        help="the folder of the input tables or saved model, or the inbox of a streaming job",
    )
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="NAME=VALUE",
        help="further arguments of the job",
    )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    jobs = find_jobs(modules)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; see 'featurekiln list'")

    job, options = jobs[args.job], dict(args.options)
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        options["output_dir"] = args.output_dir
    try:
        signature.bind(None, args.input_dir, **options)
    except TypeError as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("featurekiln").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.input_dir, **options)
    with Run.start(spark, join_path(args.output_dir, "result")) as run:
        run.save("rows", result_df).show(10, truncate=40)
        print(f"The result is in {run.path('rows')}")
