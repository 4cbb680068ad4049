"""Command line: run the daily safety job or any single job.

    python -m fleetrisk daily --data DIR --warehouse DIR --run-date 2025-06-01 [--jsonl]
    python -m fleetrisk job NAME --data DIR --out DIR

`daily` reads the uploads either from a folder of staging Parquet tables or,
with --jsonl, from a landing folder of JSON-lines files, and runs the whole
idempotent daily job into the warehouse. `job` runs one function of
`fleetrisk.jobs` and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt

from fleetrisk import jobs
from fleetrisk.plans.daily_run import daily_safety_run
from fleetrisk.session import build_session
from fleetrisk.sources.landing import read_landing_folder
from fleetrisk.sources.tables import Telemetry

LOOKUP_TABLES = ("vehicle_updates", "upload_manifests", "metric_targets", "regression_windows")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetrisk")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run the daily safety job")
    daily.add_argument("--data", required=True, help="folder of staging and lookup tables")
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    daily.add_argument("--jsonl", help="landing folder of JSON-lines uploads (else staging Parquet)")
    one = sub.add_parser("job", help="run one job and write its result")
    one.add_argument("name")
    one.add_argument("--data", required=True)
    one.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily":
        tables = Telemetry(spark, args.data)
        landed = read_landing_folder(spark, args.jsonl) if args.jsonl else tables.staging()
        lookups = {name: tables.table(name) for name in LOOKUP_TABLES}
        daily_safety_run(spark, landed, lookups, args.warehouse, args.run_date).show(truncate=False)
    else:
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            raise SystemExit(f"unknown job: {args.name}")
        job(spark, args.data).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
