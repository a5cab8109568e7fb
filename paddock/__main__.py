"""Command line: run one analytic over a folder of tables.

    python -m paddock --list
    python -m paddock driver_standings /data/flat [--limit 20]
    python -m paddock refresh_marts /data/flat --out /data/processed
    python -m paddock season_standings /data/flat --season 2021 --save /data/views/season_standings
    python -m paddock best_circuits /data/flat --driver "Ada Alder"
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import functions as F

from paddock import commands


def available() -> dict:
    return {name: fn for name, fn in vars(commands).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == commands.__name__}


def describe(name: str) -> str:
    """First line of the analytic's own description, wherever it is defined."""
    from paddock.plans import dashboard, ingest, jobs, marts, models, quality, records, rollups

    for module in (commands, rollups, marts, dashboard, records, quality, ingest, models, jobs):
        fn = getattr(module, name, None)
        if fn is not None and fn.__doc__:
            return fn.__doc__.strip().splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m paddock", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("analytic", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="output folder of a job that writes datasets")
    parser.add_argument("--save", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--driver", help="only this driver, by the name the result shows")
    parser.add_argument("--team", help="only this team, by the name the result shows")
    parser.add_argument("--season", type=int, dest="year", help="only this season")
    parser.add_argument("--finished", nargs="+", help="texts of a status that count as finished (dashboard_pages)")
    parser.add_argument("--limit", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the analytics")
    args = parser.parse_args(argv)
    funcs = available()
    if args.list or not args.analytic:
        width = max(len(n) for n in funcs)
        print("\n".join(f"{n:<{width}}  {describe(n)}" for n in sorted(funcs)))
        return 0
    if args.analytic not in funcs or not args.folder:
        parser.error("give a known analytic and the folder holding its tables")
    from paddock.session import build_session

    spark = build_session(args.master)
    fn = funcs[args.analytic]
    takes = inspect.signature(fn).parameters
    kwargs = {name: getattr(args, name) for name in ("out", "driver", "team", "year", "finished")
              if name in takes and getattr(args, name) is not None}
    df = fn(spark, args.folder, **kwargs)
    for column in ("driver", "team", "year"):
        chosen = getattr(args, column)
        if chosen is not None and column not in kwargs:
            if column not in df.columns:
                parser.error(f"{args.analytic} has no column {column} to select by")
            df = df.where(F.col(column) == chosen)  # Spark moves it below the aggregates, to the scan
    if args.save:
        df.write.mode("overwrite").parquet(args.save)
    else:
        df.show(args.limit, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
