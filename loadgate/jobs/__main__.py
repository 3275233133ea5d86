"""Run a built-in job and write its result as Parquet. If no job is given, list all jobs."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from loadgate import jobs
from loadgate.session import session_builder


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take ``spark`` and ``folder``, by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "folder"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = discover_jobs()
    parser = argparse.ArgumentParser(prog="loadgate.jobs", description=__doc__)
    parser.add_argument("job", nargs="?", choices=jobs_by_name, metavar="job")
    parser.add_argument("--register", help="the folder of the register's tables")
    parser.add_argument(
        "--result", help="a new folder for the rows that the job returns"
    )
    parser.add_argument(
        "--output", help="the warehouse or report folder of a job that writes"
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs_by_name.items():
            print(f"{name:<28}{job.__doc__.splitlines()[0]}")
        return

    job = jobs_by_name[args.job]
    if not (args.register and args.result):
        parser.error("a job needs --register and --result")
    if args.output and "output" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} writes nothing but its result")
    job_kwargs = {"output": args.output} if args.output else {}
    job(session_builder().getOrCreate(), args.register, **job_kwargs).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
