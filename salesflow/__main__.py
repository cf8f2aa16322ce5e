"""Run one report from the command line.

    python -m salesflow billing_report /data/erp/company-a --output /data/reports/billing
    python -m salesflow sales_trace /data/erp/company-a --conf salesflow.as_of="2026-07-01 00:00:00" --show 20

The report is written as Parquet to ``--output`` (replacing what is there), or its
first rows are printed with ``--show``. ``--conf key=value`` sets session settings,
including the report parameters listed in :mod:`salesflow.jobs`.
"""

from __future__ import annotations

import argparse
import sys

from salesflow import jobs
from salesflow.session import build_session


def report_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and name not in {"report_as_of", "print_run_invoices", "recall_list"}
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesflow", description="Run one salesflow report.")
    parser.add_argument("report", choices=report_names())
    parser.add_argument("root", help="the company's data root holding the thirteen extracts")
    parser.add_argument("--output", help="write the report here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, conf=conf)
    df = getattr(jobs, args.report)(spark, args.root)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
