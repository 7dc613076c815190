"""Command line: run one job over a folder of tables.

    python -m ratecraft list
    python -m ratecraft run dynamic_prices --tables /data/portfolio --as-of 2024-07-01 --output /data/out/prices
    python -m ratecraft run pricing_run --tables /data/portfolio --as-of 2024-07-01 --work-dir /data/pricing

A job's result is written as Parquet to the new folder ``--output`` (or shown when omitted). Jobs that
keep a history, a serving table or stream state keep it in ``--work-dir`` and go on from there next time.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratecraft import jobs
from ratecraft.session import build_session


def _jobs() -> dict:
    return {name: getattr(jobs, name) for name in jobs.__all__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ratecraft", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(_jobs()))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--as-of", help="the run's as-of date (YYYY-MM-DD); required by jobs that depend on it")
    run.add_argument("--work-dir", help="folder that the job writes to; required by jobs that keep tables or state")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    fn = _jobs()[args.job]
    params = inspect.signature(fn).parameters
    folder = next((name for name in params if name.endswith("_dir") and name != "tables_dir"), None)
    kwargs = {}
    for option, name, value in (("--as-of", "as_of", args.as_of), ("--work-dir", folder, args.work_dir)):
        if name in params:
            if not value:
                parser.error(f"{args.job} needs {option}")
            kwargs[name] = value
        elif value:
            parser.error(f"{args.job} takes no {option}")
    result = fn(build_session(master=args.master), args.tables, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
