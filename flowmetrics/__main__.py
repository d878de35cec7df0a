"""Run one job from the command line, e.g. with spark-submit.

    python -m flowmetrics refresh_marts /data/tracker --location /warehouse/marts --as-of 2026-01-05T06:00:00+00:00
    python -m flowmetrics stats_median /data/tracker --output /reports/stats_median

Jobs that publish tables write them under --location; any other job's result
is written as Parquet to --output, or shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import json
from datetime import datetime

from pyspark.sql import SparkSession

from flowmetrics.plans import jobs
from flowmetrics.rules import DEFAULT_RULES, Rules


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowmetrics", description="Tracker delivery-metrics jobs on Spark.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder with issues.parquet, changelog.parquet, ...")
    parser.add_argument("--rules", help="JSON file with rule values to replace, e.g. teams or lookback_days")
    parser.add_argument("--as-of", help="reporting instant, ISO 8601 with a zone")
    parser.add_argument("--project", help="project key in scope")
    parser.add_argument("--location", help="where publishing jobs write their tables")
    parser.add_argument("--output", help="write the result as Parquet here")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"flowmetrics-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if "rules" in params:
        rules = DEFAULT_RULES
        if args.rules:
            with open(args.rules, encoding="utf-8") as fh:
                rules = Rules.from_mapping(json.load(fh))
        if args.as_of:
            rules = rules.with_(as_of=datetime.fromisoformat(args.as_of))
        if args.project:
            rules = rules.with_(project=args.project)
        kwargs["rules"] = rules
    if args.location and "location" in params:
        kwargs["location"] = args.location
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
