"""Run one job from the command line and print or save its result.

    python -m cabflow <job> --data-dir <folder with the input tables> [--out <folder>] [--master local[8]]
    python -m cabflow --list
"""

from __future__ import annotations

import argparse
import sys

from cabflow import jobs
from cabflow.sources.landing import LandingFailed, LandingResult


def _job_names() -> list[str]:
    return sorted(
        n
        for n in dir(jobs)
        if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
        and n not in {"table", "raw_trips", "processed_trips"}
    )


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="cabflow")
    ap.add_argument("job", nargs="?")
    ap.add_argument("--data-dir")
    ap.add_argument("--out", help="write the result as Parquet here instead of printing it")
    ap.add_argument("--master", default=None)
    ap.add_argument("--rows", type=int, default=50)
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return 0
    if args.job not in _job_names():
        print(f"unknown job {args.job!r}; use --list", file=sys.stderr)
        return 2
    if not args.data_dir:
        print("--data-dir is required", file=sys.stderr)
        return 2
    from cabflow.session import build_session

    spark = build_session(args.master)
    try:
        df = getattr(jobs, args.job)(spark, args.data_dir)
    except LandingFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    if args.job == "land_new_files":
        try:
            LandingResult(df, "").raise_if_failed()
        except LandingFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
