"""Command line: run a named job over a folder of tables.

    python -m docshift list
    python -m docshift run build_documents /data/snapshot --out /data/built
    python -m docshift reconcile /data/snapshot /data/report

``run`` writes the job's rows as Parquet to ``--out`` (or prints up to 20 rows);
``reconcile`` writes the JSON report and exits 0 (pass), 1 (mismatch) or 2
(unreadable input).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from docshift import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docshift")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("base")
    run.add_argument("--out")
    rec = sub.add_parser("reconcile")
    rec.add_argument("base")
    rec.add_argument("report")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"docshift-{args.command}").getOrCreate()
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.base)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0
    from docshift.plans.reconcile import run_reconciliation

    base = args.base.rstrip("/")
    return run_reconciliation(
        spark,
        f"{base}/shop_orders.parquet",
        f"{base}/order_items.parquet",
        f"{base}/order_documents.parquet",
        args.report,
    )


if __name__ == "__main__":
    sys.exit(main())
