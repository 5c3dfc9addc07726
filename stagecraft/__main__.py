"""Run one named job over a folder of Parquet tables.

    spark-submit --py-files stagecraft.zip stagecraft/__main__.py JOB SOURCE_DIR --output PATH
    python -m stagecraft JOB SOURCE_DIR [--output PATH] [--format parquet|csv] [--show N]

The session comes from ``spark-submit`` (or a local one when run with plain ``python``);
``spark.checkpoint.dir`` should name a shared folder for the jobs' intermediate tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stagecraft.jobs import JOBS
from stagecraft.sources.files import write_csv


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stagecraft", description="Run one stagecraft job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here (overwritten)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"stagecraft {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.source_dir)
    if args.output:
        if args.format == "csv":
            write_csv(result, args.output)
        else:
            result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
