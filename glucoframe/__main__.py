"""Run one job from the command line.

    python -m glucoframe compare_models /data/survey --show 10
    python -m glucoframe metrics_by_region /data/survey --out /data/reports/metrics_by_region

The job's result is shown, or written as Parquet with ``--out``. The session comes from
``spark-submit`` (or a local session when run directly); set ``spark.checkpoint.dir`` to a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from glucoframe.plans import evaluation, ingestion, preparation, profiling, quality, training
from glucoframe.streaming import jobs as streaming

MODULES = (profiling, quality, evaluation, ingestion, preparation, training, streaming)


def jobs() -> dict:
    """Every public job: functions of (spark, tables_dir, ...) returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="glucoframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"glucoframe-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
