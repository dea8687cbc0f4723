"""Command line: run any job over a data directory and write its result.

    python -m changeflow list
    python -m changeflow run city_stats --data /data/cdc --out /tables/city_stats

Batch jobs are computed and written as parquet; jobs on streams run until the
landed records are drained, then their result is written the same way.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from changeflow.plans import behaviour, decoding, delivery, enrichment, erasure, exports, history, loading, reconcile, state
from changeflow.session import build_session
from changeflow.streams import jobs

MODULES = [decoding, enrichment, state, delivery, exports, behaviour, history, loading, reconcile, erasure, jobs]


def available_jobs() -> dict:
    """Public functions of the plan and job modules that need (spark, data_dir) only."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(inspect.unwrap(fn)).parameters
            more = list(params.values())[2:]
            if list(params)[:2] == ["spark", "data_dir"] and all(p.default is not p.empty for p in more):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding the landed tables")
    run.add_argument("--out", required=True, help="where to write the result (parquet)")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.command == "list":
        for name, fn in sorted(found.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.name not in found:
        print(f"unknown job {args.name!r}; see 'python -m changeflow list'", file=sys.stderr)
        return 2
    # An already running session (e.g. inside a notebook) is used as it is.
    spark = SparkSession.getActiveSession() or build_session(f"changeflow-{args.name}", args.master)
    found[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
