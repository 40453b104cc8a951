"""Run a carebase job from the command line.

    python -m carebase list
    python -m carebase run top_departments --input /data/extract --show 20
    python -m carebase run patient_profile --input /data/extract --output /data/out/profile
    python -m carebase run upcoming_appointments --input /data/extract --param doctor_id=7 --param as_of=2026-07-01

Parameters are passed as ``name=value``; integers and comma-separated lists are
recognised. ``--output`` writes the result as a new version of table ``<job>``
under that folder (read it back with ``carebase.sources.read_latest``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from carebase.catalog import JOBS
from carebase.session import build_session
from carebase.sources.sinks import new_run_id, write_version


def _value(text: str):
    if "," in text:
        return [_value(t) for t in text.split(",") if t]
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carebase")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and their parameters")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--input", required=True, help="folder holding <table>.parquet for every table")
    run.add_argument("--output", help="write the result as a new version under this folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            params = [p for p in inspect.signature(JOBS[name]).parameters if p not in ("spark", "base_dir")]
            print(f"{name}({', '.join(params)})")
        return 0

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"carebase-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.input, **{k: _value(v) for k, v in params.items()})
    if args.output:
        print(write_version(result, args.output, args.job, new_run_id()))
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
