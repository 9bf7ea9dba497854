"""Run one table job from the command line.

    python -m larchmere top_districts_per_year /data/tables --show 20
    python -m larchmere county_year_leaderboards /data/tables --out /data/reports/leaderboards

A job is any function of ``(spark, root)`` in ``larchmere.plans``; ``root`` is
the folder of Parquet tables. With ``--out`` the result is written as Parquet,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from larchmere.plans import detections, frames, housing, leaderboards
from larchmere.session import build_session


def table_jobs() -> dict:
    """Every plan function whose parameters are exactly ``(spark, root)`` plus defaults."""
    jobs = {}
    for module in (leaderboards, housing, detections, frames):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = table_jobs()
    parser = argparse.ArgumentParser(prog="python -m larchmere", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="one of: " + ", ".join(sorted(jobs)))
    parser.add_argument("root", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
