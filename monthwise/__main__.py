"""Run one named job from the command line.

    python -m monthwise <job> <data_dir> [--out PATH] [--show N]

``data_dir`` holds one ``<table>.parquet`` per raw table. The result is shown, or written as Parquet
to ``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from monthwise import streaming
from monthwise.plans import queries


def named_jobs() -> dict:
    jobs = {}
    for module in (queries, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    jobs = named_jobs()
    parser = argparse.ArgumentParser(prog="python -m monthwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"monthwise-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
