"""Command-line runner: ``python -m batchworks <job> <data_dir> [--set NAME=VALUE ...] [--show N]``.

Runs one job on the Parquet tables in ``data_dir`` and prints its first rows; what the job
writes goes below the session's ``spark.checkpoint.dir``. ``--set`` changes a parameter of the job, such as
the length of a top list. ``python -m batchworks --list`` names every job with its parameters.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from batchworks.jobs import links, pagerank, posts, streams, trips, visits, words

MODULES = (trips, words, links, pagerank, posts, visits, streams)


def available_jobs() -> dict[str, object]:
    """Every public (spark, data_dir) function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def parameters(job: object) -> dict[str, object]:
    """The parameters of a job that the command line can set, with their defaults."""
    return {name: p.default for name, p in list(inspect.signature(job).parameters.items())[2:]}


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m batchworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            settings = ", ".join(f"{key}={value}" for key, value in parameters(jobs[name]).items())
            print(f"{name:36} {doc[0] if doc else ''}{f' [{settings}]' if settings else ''}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    known, chosen = parameters(jobs[args.job]), {}
    for setting in args.set:
        name, _, value = setting.partition("=")
        if name not in known:
            parser.error(f"{args.job} has no parameter {name!r}")
        try:
            chosen[name] = type(known[name])(value)
        except ValueError:
            parser.error(f"{name} must be like {known[name]!r}")
    spark = SparkSession.builder.appName(f"batchworks {args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir, **chosen).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
