"""Command line: run one job on a folder of tables and write its result.

    python -m sanitas JOB TABLES_DIR OUTPUT_DIR [--format parquet|csv]

JOB is any job name listed by ``python -m sanitas --list``.  The job reads
``TABLES_DIR/NAME.parquet`` tables; its result is written to OUTPUT_DIR.
Jobs that write their own outputs (such as ``lab_report`` and
``register_load``) place them under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sanitas.plans import (
    audit_history, lab, lab_flags, nowcast, register, register_store, research, statements, survey,
)


def jobs() -> dict:
    """Every job taking ``(spark, tables_dir)``, by name."""
    out = {}
    for module in (survey, register, register_store, audit_history, statements, nowcast, research, lab, lab_flags):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                out[name] = fn
    return out


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="sanitas", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not (args.tables_dir and args.output_dir):
        parser.error("give a known JOB, TABLES_DIR and OUTPUT_DIR")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"sanitas-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output_dir)
    else:
        writer.parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
