"""Command-line runner for the jobs in ``daybook.plans``.

    python -m daybook list
    python -m daybook run daily_app_hours --tables /data/tables --out /data/out/daily_app_hours

A job is any public function of a plan module whose first two parameters are
``(spark, tables)``. ``run`` writes the job's result as Parquet (or shows the
first rows with ``--show``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import daybook.plans


def discover_jobs() -> dict:
    jobs = {}
    for info in pkgutil.iter_modules(daybook.plans.__path__):
        module = importlib.import_module(f"daybook.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    jobs = discover_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from daybook.session import build_session
    spark = build_session(f"daybook-{args.job}", args.master, args.shuffle_partitions)
    result = jobs[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        parser.error("give --out or --show")
    return 0
