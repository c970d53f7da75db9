"""Run one job over a folder of tables and write its result as Parquet.

    python -m quotelake <job> <table folder> <output folder> [--mode overwrite]
    python -m quotelake --list

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
(master, executors, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quotelake.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.tables or not args.output:
        parser.error("give a job from --list, a table folder and an output folder")
    spark = SparkSession.builder.appName(f"quotelake-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
