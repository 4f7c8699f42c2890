"""Command line: run one named query or job and write its result as Parquet.

    python -m riskmart family_ranking /data/delivery /data/out/family_ranking
    spark-submit --py-files riskmart.zip riskmart/cli.py full_build_job /data/delivery /data/out/build

The session comes from ``SparkSession.builder.getOrCreate()``, so the master, memory and
``spark.checkpoint.dir`` are whatever the launcher sets. The output folder must not exist.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from riskmart.plans import build, changes, cleaning, delivered, history, streams, warehouse

_MODULES = (cleaning, delivered, warehouse, changes, streams, build, history)


def runnable() -> dict:
    """Every public function of the plans that takes (spark, data_dir, ...) and returns a
    DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if params[:2] == ["spark", "data_dir"] and returns in (DataFrame, "DataFrame"):
                found[name] = fn
    found["risk_flag"] = warehouse.risk_flags
    return found


def run(spark: SparkSession, name: str, data_dir: str, out_dir: str) -> DataFrame:
    """Run ``name`` on ``data_dir`` and write its result to ``out_dir``."""
    jobs = runnable()
    if name not in jobs:
        raise SystemExit(f"unknown query {name!r}; choose one of: {', '.join(sorted(jobs))}")
    result = jobs[name](spark, data_dir)
    result.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="query or job name, e.g. family_ranking or full_build_job")
    parser.add_argument("data_dir", help="folder holding the delivered tables as <name>.parquet")
    parser.add_argument("out_dir", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"riskmart-{args.query}").getOrCreate()
    run(spark, args.query, args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()
