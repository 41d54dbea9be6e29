"""Run one creditflow job from the command line.

    python -m creditflow <job> <data_dir> [--warehouse PATH] [--show N] [--output PATH]

``job`` is the name of any job function in ``creditflow.plans`` (for example
``report_top_approval_months`` or ``merge_landing_into_fact``). The result is
shown, or written as Parquet to ``--output``. Merge, mart, repair and report jobs
work on the lasting warehouse at ``--warehouse``, so each sees what earlier runs
committed. ``merge_landing_strict`` exits with status 1 when a rule is broken. Set ``spark.checkpoint.dir`` to
a shared folder (``--conf spark.checkpoint.dir=...``) when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from creditflow.plans import audits, decisions, loads, messages, models, reports, streams
from creditflow.session import build_session

_MODULES = (reports, messages, loads, models, streams, audits, decisions)


def job_names() -> list[str]:
    """Every job: public plan functions of (spark, data_dir) that return a DataFrame."""
    names = []
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(signature.parameters)[:2] == ["spark", "data_dir"]
                    and signature.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
                names.append(name)
    return sorted(names)


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in job_names():
            return fn
    raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(job_names())}")


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m creditflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name; omit to list the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--warehouse", help="lasting warehouse to work on")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the result as Parquet here instead")
    parser.add_argument("--master", help="Spark master URL, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="KEY=VALUE Spark setting")
    args = parser.parse_args(arguments)
    if not args.job:
        print("\n".join(job_names()))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    job = find_job(args.job)
    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if options and "warehouse" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --warehouse")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if job is loads.merge_landing_strict and result.where("violations > 0").count():
        raise SystemExit(1)


if __name__ == "__main__":
    main()
