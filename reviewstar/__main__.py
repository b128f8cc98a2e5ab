"""Run one named job from the command line.

    python -m reviewstar top_categories_by_month /data/raw --show 20
    python -m reviewstar dim_product /data/raw --output /data/out/dim_product
    python -m reviewstar --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewstar import queries
from reviewstar.session import build_session


def jobs() -> dict:
    """Every public function of ``reviewstar.queries`` taking (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and print, write or count its result."""
    parser = argparse.ArgumentParser(prog="python -m reviewstar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw Parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:45s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=80)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
