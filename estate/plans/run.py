"""Command-line runner: run one report job, or the whole report set, and write the result.

    python -m estate.plans.run --job directory_rollup --tables /data/captures --out /data/reports/rollup
    spark-submit --py-files estate.zip estate/plans/run.py --job all --tables /data/captures --out /data/reports

``--job`` names any ``<name>_job`` function of :mod:`estate.plans.jobs`; ``all``
builds every report of :func:`estate.plans.jobs.discovery_reports` and writes
one folder per report under ``--out``, partitioned by cluster. Output folders
must not exist yet: the runner never replaces earlier output.
"""

from __future__ import annotations

import argparse
import sys

from estate.plans import jobs
from estate.session import build_session
from estate.sources import sinks


def job_names() -> list[str]:
    """Names accepted by ``--job`` (besides ``all``)."""
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job") and callable(getattr(jobs, n)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run an estate report job over a folder of captured tables.")
    parser.add_argument("--job", required=True, help="job name, or 'all' for the whole report set")
    parser.add_argument("--tables", required=True, help="folder holding one <table>.parquet dataset per captured table")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    names = job_names()
    if args.job != "all" and args.job not in names:
        parser.error(f"unknown job {args.job!r}; choose 'all' or one of: {', '.join(names)}")
    spark = build_session(master=args.master, app_name=f"estate-{args.job}")
    if args.job == "all":
        sinks.write_reports(jobs.discovery_reports(spark, args.tables), args.out, fmt=args.format)
    else:
        df = getattr(jobs, f"{args.job}_job")(spark, args.tables)
        writer = df.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
