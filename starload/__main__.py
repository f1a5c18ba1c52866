"""Command line: run the daily load, replay it, or apply file retention.

    python -m starload run --data /data/feeds --root /warehouse --date 2024-03-01
    python -m starload replay --data /data/feeds --root /warehouse
    python -m starload land --landing s3://bucket/branch/sftp-landing/ --root /warehouse --date 2024-03-01
    python -m starload retention --zone s3://bucket/branch/sftp-landing/ --zone s3://bucket/branch/bronze/

``run``, ``replay`` and ``land`` print the gate report rows and exit with status 1 when
a gate stopped the last run; ``land`` and ``retention`` exit with status 1 when
a zone still holds more than one file of a feed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from starload.session import configure
from starload.sources.deliveries import FIRST_RUN_DATE, LAST_RUN_DATE


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starload")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("run", "replay"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder with the feed tables")
        p.add_argument("--root", required=True, help="warehouse folder")
        p.add_argument("--first", type=dt.date.fromisoformat, default=FIRST_RUN_DATE, help="date of the first run ever")
        if name == "run":
            p.add_argument("--date", required=True, help="run date, yyyy-MM-dd")
        else:
            p.add_argument("--until", help="last run date to replay, yyyy-MM-dd")
    p = sub.add_parser("land")
    p.add_argument("--landing", required=True, help="folder of CSV deliveries")
    p.add_argument("--root", required=True, help="warehouse folder")
    p.add_argument("--date", required=True, help="run date, yyyy-MM-dd")
    p.add_argument("--zone", action="append", default=[], help="other folder to apply retention to (repeatable)")
    r = sub.add_parser("retention")
    r.add_argument("--zone", action="append", required=True, help="zone folder URI (repeatable)")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"starload-{args.command}")).getOrCreate()
    from starload.operators.retention import RetentionFailed

    if args.command == "retention":
        from starload.plans.retention_jobs import run_retention

        zones = spark.createDataFrame([(z,) for z in args.zone], "zone string")
        try:
            _, _, audit = run_retention(spark, zones)
        except RetentionFailed as exc:
            print(exc, file=sys.stderr)
            return 1
        for row in audit.collect():
            print(json.dumps(row.asDict()))
        return 0

    from starload.plans.daily import DailyLoad, LandingLoad

    if args.command == "land":
        try:
            results = [LandingLoad(spark, args.landing, args.root, tuple(args.zone)).run_date(args.date)]
        except RetentionFailed as exc:
            print(exc, file=sys.stderr)
            return 1
    else:
        last = (args.date if args.command == "run" else args.until) or str(LAST_RUN_DATE)
        load = DailyLoad(spark, args.data, args.root, first=args.first, last=dt.date.fromisoformat(last))
        results = [load.run_date(args.date)] if args.command == "run" else load.replay(upto=args.until)
    for res in results:
        for row in res.report:
            print(json.dumps({"run_date": str(res.run_date), **row}))
    return 0 if results and results[-1].stopped_at is None else 1


if __name__ == "__main__":
    sys.exit(main())
