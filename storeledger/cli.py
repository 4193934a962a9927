"""Command-line runner: ``python -m storeledger <job> <folder> [--out DIR] [--param k=v ...]``.

Runs one job over a folder of tables and writes its result as Parquet to
``--out`` (or prints the first rows). Works the same under ``spark-submit``,
where the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from storeledger.plans import baskets, changes, fulfilment, layout, quality, reports, rollup, sketches, store_day
from storeledger.streaming import jobs as streams

MODULES = (reports, quality, changes, baskets, fulfilment, sketches, rollup, layout, store_day, streams)


def available_jobs() -> dict:
    """Job name -> function, for every public ``(spark, folder, ...)`` job."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "folder"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            if runnable and signature.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def _parse_params(pairs):
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="storeledger", description="Run a storeledger job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result to this Parquet path")
    parser.add_argument("--param", action="append", help="job parameter as key=value")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"storeledger-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder, **_parse_params(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
