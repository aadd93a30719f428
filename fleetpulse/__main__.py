"""Run one named job from the command line.

    python -m fleetpulse list
    python -m fleetpulse run alert_metrics_batch /data/telemetry --out /data/out/metrics
    python -m fleetpulse run busiest_message_keys /data/telemetry --show 20

Without ``--out`` the first ``--show`` rows are printed. The session comes
from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    from fleetpulse.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="fleetpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"fleetpulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
