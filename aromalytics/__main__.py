"""Run one job over a data folder and print or save its result.

    python -m aromalytics list
    python -m aromalytics run category_market_summary --data /path/to/tables [--show 20] [--out result_dir]

Imports are absolute, so the file can also be given to spark-submit with the
package shipped as ``--py-files``.
"""

from __future__ import annotations

import argparse
import sys

from aromalytics.jobs import JOBS
from aromalytics.session import build_session
from aromalytics.sources.sinks import write_parquet


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aromalytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="also write the result as Parquet to this folder")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(JOBS.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data)
    if args.out:
        print(f"written to {write_parquet(result, args.out)}")
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
