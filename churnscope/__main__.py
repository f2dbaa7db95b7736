"""Run one job from the command line.

    python -m churnscope plans.reports:churn_rate_by_channel <data_dir> [--out <path>] [--show N]

The job is any function of (spark, data_dir) returning a DataFrame.  With
``--out`` the result is written as Parquet (overwriting); otherwise the first
rows are shown.  Session settings come from ``spark-submit`` or the
environment, as for any Spark application.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(spec: str):
    module, _, name = spec.partition(":")
    if not name:
        raise SystemExit("job must look like module:function, e.g. plans.reports:churn_rate_by_channel")
    return getattr(importlib.import_module(f"churnscope.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnscope")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"churnscope {args.job}").getOrCreate()
    df = resolve(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
