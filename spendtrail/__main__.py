"""Command line: run the whole load from archives, or one report over raw tables.

    python -m spendtrail run --archives DIR --root DIR [--database NAME]
    python -m spendtrail report NAME --folder DIR [--out DIR]
    python -m spendtrail list
"""

from __future__ import annotations

import argparse
import sys

from spendtrail.plans import approx, audits, gold, legs, load, payments, quality, questions, tickets, trips, upsert

MODULES = (audits, gold, questions, load, trips, payments, legs, tickets, quality, approx, upsert)


def report_names() -> list[str]:
    names = set()
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code and code.co_varnames[:2] == ("spark", "folder") and returns in ("DataFrame", None):
                    names.add(name)
    return sorted(names)


def report(name: str):
    for module in MODULES:
        if name in report_names() and hasattr(module, name):
            return getattr(module, name)
    raise SystemExit(f"unknown report {name!r}; see 'python -m spendtrail list'")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendtrail")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="archives -> raw -> silver -> gold table and view")
    run.add_argument("--archives", required=True, help="folder holding the export zip archives")
    run.add_argument("--root", required=True, help="folder where tables are published")
    run.add_argument("--database", default="viagens")
    run.add_argument("--year", type=int, default=2025)
    rep = sub.add_parser("report", help="run one report over raw tables stored as Parquet, or over published tables")
    rep.add_argument("name")
    source = rep.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder holding {table}.parquet, to be validated by the report")
    source.add_argument("--root", help="folder where a run has published its tables")
    rep.add_argument("--database", default="viagens")
    rep.add_argument("--out", help="write the result as Parquet here instead of printing it")
    sub.add_parser("list", help="list the reports")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(report_names()))
        return 0
    from spendtrail.session import build_session
    spark = build_session()
    if args.command == "run":
        from spendtrail.plans.pipeline import run_pipeline
        from spendtrail.sinks.tables import TableStore
        from spendtrail.sources.zipcsv import list_archives
        store = TableStore(spark, root=args.root, database=args.database)
        run_pipeline(spark, list_archives(spark, args.archives), store, year=args.year).show(truncate=False)
    else:
        from spendtrail.sinks.tables import TableStore
        df = report(args.name)(spark, args.folder or TableStore(spark, root=args.root, database=args.database))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
