"""Command line: run one job over a folder of extracts.

    python -m sitepulse JOB PATH [--out FOLDER] [--show N]

JOB is a name from ``sitepulse.plans.jobs`` or one of nightly_rebuild,
publish_csv_marts, quality_report (which exits 1 when a check fails) and
ingest_events_quarantine.  Results are written with --out (Parquet), or
shown with --show.
"""

from __future__ import annotations

import argparse
import sys

from sitepulse.plans import jobs, publish
from sitepulse.session import local_session

PUBLISHING = {
    "nightly_rebuild": publish.nightly_rebuild,
    "publish_csv_marts": publish.publish_csv_marts,
    "quality_report": publish.quality_report,
    "ingest_events_quarantine": publish.ingest_events_quarantine,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sitepulse")
    parser.add_argument("job")
    parser.add_argument("path")
    parser.add_argument("--out", default=None, help="folder for the job's tables or result")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--local-cores", type=int, default=None, help="run on a local session with N cores")
    args = parser.parse_args(argv)

    if args.local_cores:
        spark = local_session(args.local_cores)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"sitepulse-{args.job}").getOrCreate()

    if args.job in PUBLISHING:
        result = PUBLISHING[args.job](spark, args.path, args.out)
        result.show(args.show, truncate=False)
        if args.job == "quality_report":
            try:
                publish.enforce_quality(result)
            except publish.QualityFailure as exc:
                print(exc, file=sys.stderr)
                return 1
        return 0

    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job!r}")
    result = job(spark, args.path)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
