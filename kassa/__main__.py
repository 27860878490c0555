"""Command line: run one batch job over a folder of tables and write or show its result.

    python -m kassa list
    python -m kassa run sales_per_day /data/shop --out /data/reports/sales_per_day
    python -m kassa run decode_rejects /data/shop --show 20
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from kassa.plans import jobs


def job_names() -> list[str]:
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kassa")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir", help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"kassa-{args.job}").getOrCreate()
    df = getattr(jobs, f"{args.job}_job")(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
