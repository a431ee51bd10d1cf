"""Run one job over a folder of tables and print its result: python -m tariffwise JOB TABLES_DIR."""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from tariffwise import jobs
from tariffwise.session import local_session, session_on


#: How a parameter's text is read, by the type in the job's signature.
READ_AS = {"dt.date": date.fromisoformat, "int": int, "str": str}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def named_value(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tariffwise", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--set", type=named_value, action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as supplier")
    parser.add_argument("--master", help="Spark master; by default all local cores")
    parser.add_argument("--conf", type=named_value, action="append", default=[], metavar="NAME=VALUE", help="a Spark setting, with --master")
    args = parser.parse_args(arguments)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables_dir:
        parser.error("name a job of --list and the folder of its tables")
    if args.conf and not args.master:
        parser.error("--conf needs --master")
    job = getattr(jobs, args.job)
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    parameters = {}
    for name, value in args.set:
        if name not in known:
            parser.error(f"{args.job} has no parameter {name}")
        try:
            parameters[name] = READ_AS[known[name].annotation.split(" | ")[0]](value)
        except ValueError as error:
            parser.error(f"{name}: {error}")
    spark = session_on(args.master, dict(args.conf)) if args.master else local_session()
    spark.sparkContext.setLogLevel("ERROR")
    job(spark, args.tables_dir, **parameters).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
