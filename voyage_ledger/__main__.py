"""Command line: run a job on a landing folder.

    python -m voyage_ledger clean   --input LANDING --output CLEANED
    python -m voyage_ledger build   --input LANDING --output MART [--version V] [--lenient]
    python -m voyage_ledger reports --input LANDING --output REPORTS
    python -m voyage_ledger checks  --input LANDING --output CHECK_REPORT

Uses the active Spark configuration (spark-submit or defaults); set
spark.checkpoint.dir to a folder shared by the cluster.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from voyage_ledger.plans import jobs
from voyage_ledger.session import configure


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="voyage_ledger")
    parser.add_argument("job", choices=["clean", "build", "reports", "checks"])
    parser.add_argument("--input", required=True, help="landing folder holding <table>.parquet, or a folder of exports")
    parser.add_argument("--output", required=True, help="output folder of the job")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="csv: land <table>.csv, *.xlsx and *.jsonl exports first")
    parser.add_argument("--version", default=None, help="mart version name (build)")
    parser.add_argument("--lenient", action="store_true", help="publish the mart even if a fact gate fails")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"voyage-ledger-{args.job}")).getOrCreate()
    if args.job == "clean":
        result = jobs.clean_all(spark, args.input, args.output, args.format)
    elif args.job == "build":
        result = jobs.build_mart(spark, args.input, args.output, args.format, strict=not args.lenient,
                                 version=args.version)
    elif args.job == "reports":
        result = jobs.voyage_reports(spark, jobs.landed(spark, args.input, args.format, args.output), args.output)
    else:
        result = jobs.quality_gates(spark, jobs.landed(spark, args.input, args.format, args.output), args.output)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
