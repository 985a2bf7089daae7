"""Run any query or job by name: ``python -m cartlens JOB DATA_DIR [--output DIR] [--models DIR]``."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from cartlens import plans
from cartlens.session import build_session
from cartlens.sources.store import Store


def find_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Find public functions whose first parameters are ``spark`` and ``data_dir``. Searches ``plans`` by default."""
    plan_modules = pkgutil.iter_modules(plans.__path__, "cartlens.plans.")
    modules = modules or [
        importlib.import_module(module_info.name) for module_info in plan_modules
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:32}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        "cartlens",
        description=__doc__,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir",
        metavar="DATA_DIR",
        help="the input folder, or an earlier job's output",
    )
    parser.add_argument(
        "--output",
        metavar="DIR",
        help="where to store the job's tables, or else its result",
    )
    parser.add_argument(
        "--models",
        metavar="DIR",
        help="the folder of a stored model, to forecast or score with",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="an option, such as steps=2016",
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job named on the command line, then print its first rows and any stored metadata."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    signature = inspect.signature(jobs[args.job])
    job_writes_output = "output_dir" in signature.parameters
    try:
        options = {
            name: json.loads(value)
            for name, value in (option.split("=", 1) for option in args.set)
        }
        options |= (
            {"output_dir": args.output} if args.output and job_writes_output else {}
        )
        options |= {"model_dir": args.models} if args.models else {}
        signature.bind(None, args.data_dir, **options)
    except (TypeError, ValueError) as error:
        parser.error(f"bad options for {args.job}: {error}")

    spark = build_session()
    result_df = job(spark, args.data_dir, **options)
    if args.output and not job_writes_output:
        result_df = Store(spark, args.output).replace(args.job, result_df)
    result_df.show()
    if args.output and (metadata := Store(spark, args.output).notes):
        print(json.dumps(metadata))


if __name__ == "__main__":
    main()
