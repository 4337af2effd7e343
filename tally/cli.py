"""Command line: run a batch job over a folder of input tables.

    python -m tally list
    python -m tally run visits_by_month --tables /data/tables --show 20
    zip -r tally.zip tally
    spark-submit --py-files tally.zip tally/cli.py run top_countries \
        --tables /data/tables --output /out/top_countries

The tables folder holds ``visit_log.parquet``, ``vacancies.parquet``,
``posts.parquet`` and ``device_messages.parquet``. The session's master comes
from ``spark-submit`` (or defaults to local when run with ``python -m``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tally.plans import answers, devices, salary_model, tag_suggestions, tags, vacancies, visits
from tally.session import RECOMMENDED_CONF

JOB_MODULES = (visits, vacancies, salary_model, tags, answers, tag_suggestions, devices)


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<name>(spark, tables_dir)`` job of the plan modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[name[len("run_"):]] = fn
    return jobs


def _summary(name: str, job: Callable) -> str:
    """First docstring line of the job, or of the transform it runs."""
    module = inspect.getmodule(job)
    doc = inspect.getdoc(job) or inspect.getdoc(getattr(module, name, None)) or ""
    return doc.splitlines()[0] if doc else ""


def _session(app_name: str) -> SparkSession:
    """The active session unchanged, or a new one with the recommended settings."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the batch jobs")
    run = commands.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    out = run.add_mutually_exclusive_group(required=True)
    out.add_argument("--output", help="write the result here as Parquet (must not exist)")
    out.add_argument("--show", type=int, metavar="N", help="print the first N rows instead")
    args = parser.parse_args(argv)

    jobs = batch_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name}\t{_summary(name, jobs[name])}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'tally list'")
    spark = _session(f"tally-{args.job}")
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
