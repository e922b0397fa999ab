"""Command line: ``python -m roadhealth``.

``run`` goes from raw CSV files to the silver layer to the three reports and writes the reports as
Parquet; ``job`` runs one job over a folder of project tables and writes its result.

    python -m roadhealth run --raw s3://bucket/raw --silver s3://bucket/silver --out s3://bucket/reports
    python -m roadhealth job admissions_vs_fleet_national --tables s3://bucket/tables --out s3://bucket/r
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from roadhealth.config import ALL_STATES, DEFAULT
from roadhealth.plans import jobs
from roadhealth.plans.run import RawLayout, run_reports


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadhealth", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="raw CSV files to silver tables to the three reports")
    run.add_argument("--raw", required=True, help="root folder of the raw files")
    run.add_argument("--silver", required=True, help="root folder of the silver tables")
    run.add_argument("--out", required=True, help="folder for the three reports")
    run.add_argument("--nationwide", action="store_true", help="every municipality and state")
    run.add_argument("--states", nargs="*", help=f"states to load (default {' '.join(DEFAULT.state_list)})")
    run.add_argument("--municipalities", nargs="*", type=int, help="7-digit municipality codes")
    run.add_argument("--years", nargs=2, type=int, metavar=("FIRST", "LAST"), help="admission years")
    run.add_argument("--sep", default=",", help="CSV delimiter")
    run.add_argument("--encoding", default="UTF-8", help="CSV encoding")

    job = sub.add_parser("job", help="one job over a folder of project tables")
    job.add_argument("name", choices=_job_names())
    job.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    job.add_argument("--out", required=True, help="folder for the result")

    for command in (run, job):
        command.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")

    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"roadhealth-{args.command}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )

    if args.command == "run":
        cfg = DEFAULT.nationwide() if args.nationwide else DEFAULT
        if args.states:
            unknown = set(args.states) - set(ALL_STATES)
            if unknown:
                parser.error(f"unknown states: {sorted(unknown)}")
            cfg = cfg.with_(states=tuple(args.states))
        if args.municipalities:
            cfg = cfg.with_(municipalities=tuple(args.municipalities))
        if args.years:
            cfg = cfg.with_(admission_years=tuple(range(args.years[0], args.years[1] + 1)))
        layout = RawLayout(sep=args.sep, encoding=args.encoding)
        reports = run_reports(spark, args.raw, args.silver, cfg, layout)
        out = args.out.rstrip("/")
        reports.admissions_vs_fleet.write.mode("overwrite").parquet(f"{out}/admissions_vs_fleet")
        reports.accidents_vs_fleet.write.mode("overwrite").parquet(f"{out}/accidents_vs_fleet")
        reports.admissions_vs_works.write.mode("overwrite").parquet(f"{out}/admissions_vs_works")
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
