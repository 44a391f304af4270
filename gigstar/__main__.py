"""Command line: ``python -m gigstar <job> <tables_dir> [--out DIR] [--rows N]``."""

from __future__ import annotations

import argparse
import inspect
import sys

from gigstar import jobs

HELPERS = {"raw_tables", "star", "etl_run", "standardize_aliases_job", "trim_text_job"}
JOBS = {
    name: fn for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and name not in HELPERS
    and getattr(fn, "__module__", "") == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] in (["spark", "tables_dir"], ["spark", "files_dir"])
}
JOBS.update({"standardize_aliases": jobs.standardize_aliases_job, "trim_text": jobs.trim_text_job})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="gigstar", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="output folder for jobs that write (default: under spark.checkpoint.dir)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error("give a job name from --list and the tables folder")

    from gigstar.session import build_session

    spark = build_session(master=args.master)
    fn = JOBS[args.job]
    kwargs = {"out_dir": args.out} if "out_dir" in inspect.signature(fn).parameters and args.out else {}
    df = fn(spark, args.tables_dir, **kwargs)
    df.show(args.rows, truncate=False)
    if args.job == "warehouse_load" and df.filter("status <> 'SUCCESS'").count() > 0:
        print("load refused: see error_message", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
